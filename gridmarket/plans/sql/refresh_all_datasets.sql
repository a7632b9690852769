-- Rows and time range of every cleaned interval table per local month.
WITH written(dataset, instant) AS (
  SELECT 'energy_prices_da', intervalstarttime FROM energy_prices
  WHERE market_run_id = 'DAM'
  UNION ALL
  SELECT 'energy_prices_rt', intervalstarttime FROM energy_prices
  WHERE market_run_id = 'RTM'
  UNION ALL
  SELECT 'as_prices_da', intervalstarttime FROM as_prices
  WHERE market_run_id = 'DAM'
  UNION ALL
  SELECT 'as_prices_rt', intervalstarttime FROM as_prices
  WHERE market_run_id = 'RTM'
  UNION ALL
  SELECT 'index_revenue', "timestamp" FROM index_revenue
  UNION ALL
  SELECT 'index_price', "timestamp" FROM index_price
  UNION ALL
  SELECT 'index_volume', "timestamp" FROM index_volume
  UNION ALL
  SELECT 'contracted_volumes', "timestamp" FROM index_volume
  WHERE coalesce(market, '') NOT IN ('ifm nr', 'fmm nr')
  UNION ALL
  SELECT 'area_load', interval_start_utc FROM area_load
  UNION ALL
  SELECT 'fuel_mix', interval_start_utc FROM fuel_mix
)
SELECT dataset, date_trunc('month', local_time)::DATE AS month_start, count(*) AS n_rows,
       min(local_time) AS first_time, max(local_time) AS last_time
FROM (SELECT dataset, timezone('America/Los_Angeles', instant) AS local_time FROM written)
GROUP BY ALL
