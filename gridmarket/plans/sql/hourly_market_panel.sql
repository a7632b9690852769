-- Each node's hourly prices beside load, solar, wind, regulation prices and the revenue index.
WITH nodes AS (
  SELECT node, date_trunc('hour', timezone('UTC', intervalstarttime)) AS hour_start,
         avg(lmp) FILTER (market_run_id = 'DAM' AND NOT isnan(lmp)) AS da_lmp,
         avg(congestion_price) FILTER (market_run_id = 'DAM' AND NOT isnan(congestion_price))
             AS da_congestion,
         avg(lmp) FILTER (market_run_id = 'RTM' AND NOT isnan(lmp)) AS rt_lmp
  FROM energy_prices
  WHERE market_run_id IN ('DAM', 'RTM')
  GROUP BY ALL
),
demand AS (
  SELECT date_trunc('hour', timezone('UTC', interval_start_utc)) AS hour_start,
         avg("load") FILTER (NOT isnan("load")) AS load_mw
  FROM area_load WHERE baa_id = 'MAIN' GROUP BY ALL
),
fuels AS (
  SELECT date_trunc('hour', timezone('UTC', interval_start_utc)) AS hour_start,
         avg(solar) FILTER (NOT isnan(solar)) AS solar_mw,
         avg(wind) FILTER (NOT isnan(wind)) AS wind_mw
  FROM fuel_mix WHERE baa_id = 'MAIN' GROUP BY ALL
),
regulation AS (
  SELECT date_trunc('hour', timezone('UTC', intervalstarttime)) AS hour_start,
         avg(reg_up) FILTER (NOT isnan(reg_up)) AS reg_up,
         avg(reg_down) FILTER (NOT isnan(reg_down)) AS reg_down
  FROM as_prices WHERE market_run_id = 'DAM' AND anc_region = 'AS_SYSTEM_EXP' GROUP BY ALL
),
earnings AS (
  SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start,
         sum(revenue) FILTER (NOT isnan(revenue)) AS revenue
  FROM index_revenue GROUP BY ALL
),
hours AS (
  SELECT *, timezone('America/Los_Angeles', timezone('UTC', hour_start)) AS local_time FROM nodes
)
SELECT node, hour_start, local_time, da_lmp, da_congestion, rt_lmp, load_mw, solar_mw, wind_mw,
       reg_up, reg_down,
       revenue / nullif(if(isnan(mw_capacity), NULL, mw_capacity), 0) AS revenue_per_mw
FROM hours LEFT JOIN demand USING (hour_start) LEFT JOIN fuels USING (hour_start)
LEFT JOIN regulation USING (hour_start) LEFT JOIN earnings USING (hour_start)
LEFT JOIN index_capacity ON local_time::DATE = index_capacity.date
