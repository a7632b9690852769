-- The mean daily four-hour spread per period and node.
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
day_spreads AS (
  SELECT period, market, node, day, CASE market WHEN 'da' THEN 4 ELSE 48 END AS n,
         CASE WHEN count(lmp) < count(*) THEN NULL
              WHEN count(*) <= n THEN 0
              ELSE list_sum(list_sort(list(lmp))[-n:]) - list_sum(list_sort(list(lmp))[:n])
         END AS spread
  FROM period_prices
  GROUP BY period, market, node, day
)
SELECT period, market, node, avg(CASE WHEN n IS NULL THEN 0 ELSE spread END) AS tb4_spread
FROM period_days LEFT JOIN day_spreads USING (period, market, node, day)
GROUP BY ALL
