-- The least-squares line of each node's price on the main area's net load.
WITH plausible_prices AS (
  SELECT node, timezone('UTC', intervalstarttime) AS ts_utc,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time, avg(lmp) AS price
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp) AND lmp BETWEEN -150 AND 2000
  GROUP BY node, intervalstarttime
),
demand AS (
  SELECT date_trunc('hour', timezone('UTC', interval_start_utc)) AS hour_start,
         avg(if(isnan("load"), NULL, "load")) AS load_mw
  FROM area_load
  WHERE baa_id = 'MAIN'
  GROUP BY ALL
),
supply AS (
  SELECT date_trunc('hour', timezone('UTC', interval_start_utc)) AS hour_start,
         avg(if(isnan(solar), NULL, solar)) AS solar, avg(if(isnan(wind), NULL, wind)) AS wind
  FROM fuel_mix
  WHERE baa_id = 'MAIN'
  GROUP BY ALL
),
net AS (
  SELECT hour_start, (load_mw - solar - wind) / 1000 AS gw
  FROM demand JOIN supply USING (hour_start)
)
SELECT node, count(*) AS n_hours,
       CASE WHEN max(gw) - min(gw) > 1e-10 THEN regr_slope(price, gw) END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(price, gw) END AS intercept,
       CASE WHEN slope IS NOT NULL AND max(price) - min(price) > 1e-10
            THEN regr_r2(price, gw) END AS r_squared
FROM plausible_prices JOIN net ON date_trunc('hour', ts_utc) = hour_start
WHERE gw IS NOT NULL
GROUP BY node
