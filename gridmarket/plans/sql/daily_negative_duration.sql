-- Each node's longest daily run of negative prices.
WITH prices AS (
  SELECT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time,
         intervalstarttime AS instant, if(isnan(lmp), NULL, lmp) AS lmp
  FROM energy_prices
  WHERE market_run_id IN ('DAM', 'RTM')
),
numbered AS (
  SELECT market, node, local_time::DATE AS local_date, lmp,
         count(*) FILTER (lmp IS NULL OR lmp >= 0) OVER (
             PARTITION BY market, node, local_time::DATE
             ORDER BY local_time, instant, lmp NULLS LAST ROWS UNBOUNDED PRECEDING
         ) AS breaks
  FROM prices
),
runs AS (
  SELECT market, node, local_date, breaks, count(*) AS n, count(*) FILTER (lmp < 0) AS run_length
  FROM numbered
  GROUP BY ALL
),
days AS (
  SELECT market, node, local_date, sum(n)::BIGINT AS n_rows,
         sum(run_length)::BIGINT AS n_negative, max(run_length) AS longest_run
  FROM runs
  GROUP BY ALL
),
calendar AS (
  SELECT market, node,
         unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
             AS local_date
  FROM days
  GROUP BY market, node
)
SELECT market, node, local_date, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_negative, 0) AS n_negative, coalesce(longest_run, 0) AS longest_run
FROM calendar LEFT JOIN days USING (market, node, local_date)
