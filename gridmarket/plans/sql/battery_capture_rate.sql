-- Each resource's energy revenue against capacity times the spread at its nodes.
WITH node_prices AS (
  SELECT node, timezone('UTC', intervalstarttime) AS ts_utc,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time, avg(lmp) AS price
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp)
  GROUP BY node, intervalstarttime
),
spreads AS (
  SELECT node, local_time::DATE AS local_date,
         list_sum(list_sort(list(price))[-4:]) - list_sum(list_sort(list(price))[:4]) AS spread
  FROM node_prices
  GROUP BY ALL
  HAVING count(*) >= 8
),
capacities AS (
  SELECT resource_id, if(isnan(net_dependable_capacity), NULL, net_dependable_capacity) AS capacity
  FROM master_list
  WHERE snapshot_date = DATE '2025-06-30'
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY row_no) = 1
),
links AS (
  SELECT DISTINCT resource_id, node_id AS node
  FROM resource_nodes
  WHERE snapshot_date = DATE '2025-06-30'
),
benchmarks AS (
  SELECT resource_id, local_date, capacity * avg(spread) AS benchmark
  FROM capacities JOIN links USING (resource_id) JOIN spreads USING (node)
  WHERE capacity > 0
  GROUP BY resource_id, local_date, capacity
),
earned AS (
  SELECT resource_id, date AS local_date,
         sum(coalesce(if(isnan(revenue), NULL, revenue), 0)) AS revenue
  FROM index_revenue
  WHERE ends_with(market, ' energy')
  GROUP BY ALL
)
SELECT resource_id, count(*) AS n_days, sum(revenue) AS energy_revenue,
       sum(benchmark) AS benchmark_revenue, sum(revenue) / nullif(sum(benchmark), 0) AS capture_rate
FROM benchmarks JOIN earned USING (resource_id, local_date)
GROUP BY ALL
