-- The mean of each day's longest negative run per period and node.
WITH periods AS (
  SELECT 'reference' AS period, TIMESTAMP '2024-01-01' AS opens, TIMESTAMP '2024-06-30' AS closes
  UNION ALL
  SELECT 'current', TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-30'
),
prices AS (
  SELECT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time,
         intervalstarttime AS instant, if(isnan(lmp), NULL, lmp) AS lmp
  FROM energy_prices
  WHERE market_run_id IN ('DAM', 'RTM')
),
period_prices AS (
  SELECT period, prices.*, local_time::DATE AS day
  FROM prices JOIN periods ON local_time BETWEEN opens AND closes
),
period_days AS (
  SELECT period, market, node,
         unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM period_prices
  GROUP BY period, market, node
),
numbered AS (
  SELECT period, market, node, day, lmp,
         count(*) FILTER (lmp IS NULL OR lmp >= 0) OVER (
             PARTITION BY period, market, node, local_time::DATE
             ORDER BY local_time, instant, lmp NULLS LAST ROWS UNBOUNDED PRECEDING
         ) AS breaks
  FROM period_prices
),
runs AS (
  SELECT period, market, node, day, breaks, count(*) FILTER (lmp < 0) AS run_length
  FROM numbered
  GROUP BY ALL
),
streaks AS (
  SELECT period, market, node, day, coalesce(max(run_length), 0) AS streak
  FROM period_days LEFT JOIN runs USING (period, market, node, day)
  GROUP BY ALL
)
SELECT period, market, node,
       avg(streak) / CASE market WHEN 'da' THEN 1 ELSE 12 END AS average_duration_hours
FROM streaks
GROUP BY period, market, node
