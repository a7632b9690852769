-- Negatively priced hours and their mean price per period and node.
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
)
SELECT period, market, node,
       count(*) FILTER (lmp < 0) / CASE market WHEN 'da' THEN 1 ELSE 12 END AS negative_hours,
       avg(lmp) FILTER (lmp < 0) AS average_negative_price
FROM period_prices
GROUP BY period, market, node
