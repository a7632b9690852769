-- The solar-weighted day-ahead price of each node and month.
WITH node_prices AS (
  SELECT node, timezone('UTC', intervalstarttime) AS ts_utc,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time, avg(lmp) AS price
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp)
  GROUP BY node, intervalstarttime
),
sunshine AS (
  SELECT date_trunc('hour', timezone('UTC', interval_start_utc)) AS hour_start,
         greatest(avg(solar), 0) AS weight
  FROM fuel_mix
  WHERE baa_id = 'MAIN' AND NOT isnan(solar)
  GROUP BY ALL
)
SELECT node, date_trunc('month', local_time)::DATE AS month_start, count(*) AS n_hours,
       avg(price) AS mean_price, sum(price * weight) / nullif(sum(weight), 0) AS capture_price,
       capture_price / nullif(mean_price, 0) AS capture_rate
FROM node_prices JOIN sunshine ON date_trunc('hour', ts_utc) = hour_start
GROUP BY node, month_start
