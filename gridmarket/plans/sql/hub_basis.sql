-- Each node's monthly day-ahead price difference to the trading hub.
WITH node_prices AS (
  SELECT node, timezone('UTC', intervalstarttime) AS ts_utc,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time, avg(lmp) AS price
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp)
  GROUP BY node, intervalstarttime
),
bases AS (
  SELECT own.node, own.local_time, own.price - hub.price AS basis
  FROM node_prices AS own JOIN node_prices AS hub USING (ts_utc)
  WHERE hub.node = 'TH_MIDVALE_GEN-APND' AND own.node <> hub.node
)
SELECT node, date_trunc('month', local_time)::DATE AS month_start, count(*) AS n_intervals,
       avg(basis) AS mean_basis, stddev_samp(basis) AS stddev_basis,
       min(basis) AS min_basis, max(basis) AS max_basis
FROM bases
GROUP BY ALL
