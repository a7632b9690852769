-- Mean, median and negative share of each node's prices by quarter and clock hour.
WITH prices AS (
  SELECT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time,
         intervalstarttime AS instant, if(isnan(lmp), NULL, lmp) AS lmp
  FROM energy_prices
  WHERE market_run_id IN ('DAM', 'RTM')
)
SELECT market, node, date_trunc('quarter', local_time)::DATE AS quarter_start,
       hour(local_time)::INT AS clock_hour, count(*) AS n_prices, avg(lmp) AS mean_lmp,
       median(lmp) AS median_lmp, avg((lmp < 0)::INT) AS negative_share
FROM prices
WHERE lmp IS NOT NULL
GROUP BY ALL
