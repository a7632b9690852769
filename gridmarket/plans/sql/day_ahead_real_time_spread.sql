-- Monthly differences between hourly day-ahead and real-time prices.
WITH hours AS (
  SELECT node, date_trunc('hour', timezone('UTC', intervalstarttime)) AS hour_start,
         date_trunc('month', timezone('America/Los_Angeles', intervalstarttime))::DATE
             AS month_start,
         avg(lmp) FILTER (market_run_id = 'DAM') AS da,
         avg(lmp) FILTER (market_run_id = 'RTM') AS rt
  FROM energy_prices
  WHERE NOT isnan(lmp)
  GROUP BY ALL
)
SELECT node, month_start, count(*) AS n_hours, avg(da) AS mean_da, avg(rt) AS mean_rt,
       avg(abs(da - rt)) AS mean_abs_spread, max(rt - da) AS max_rt_premium
FROM hours
WHERE da IS NOT NULL AND rt IS NOT NULL
GROUP BY ALL
