-- Daily control totals of the nine raw datasets for the first half of 2025.
WITH markets(market_run_id, suffix) AS (VALUES ('DAM', '_da'), ('RTM', '_rt')),
measures(dataset, data_date, measure) AS (
  SELECT 'energy_prices' || suffix, opr_dt, lmp
  FROM energy_prices JOIN markets USING (market_run_id)
  UNION ALL
  SELECT 'as_prices' || suffix, opr_dt, reg_up FROM as_prices JOIN markets USING (market_run_id)
  UNION ALL SELECT 'index_capacity', "date", mw_capacity FROM index_capacity
  UNION ALL SELECT 'contracted_volumes', "date", volume_mw FROM index_volume
  UNION ALL SELECT 'index_price', timezone('UTC', "timestamp")::DATE, price FROM index_price
  UNION ALL SELECT 'index_revenue', timezone('UTC', "timestamp")::DATE, revenue FROM index_revenue
  UNION ALL SELECT 'index_volume', timezone('UTC', "timestamp")::DATE, volume_mw FROM index_volume
),
known AS (SELECT dataset, data_date, if(isnan(measure), NULL, measure) AS measure FROM measures)
SELECT dataset, data_date, count(*) AS n_rows, count(*) - count(measure) AS n_missing,
       min(measure) AS measure_min, max(measure) AS measure_max, sum(measure) AS measure_sum
FROM known
WHERE data_date >= DATE '2025-01-01' AND data_date < DATE '2025-07-01'
GROUP BY ALL
