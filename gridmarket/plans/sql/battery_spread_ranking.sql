-- Each month's ten battery nodes with the widest mean four-hour spread.
WITH battery_ids AS (
  SELECT resource_id
  FROM master_list
  WHERE snapshot_date = DATE '2025-06-30'
    AND resource_agg_type = 'N' AND energy_source = 'LESR' AND cod IS NOT NULL
),
battery_nodes AS (
  SELECT node_id AS node, count(DISTINCT resource_id) AS n_batteries
  FROM resource_nodes
  WHERE snapshot_date = DATE '2025-06-30' AND resource_id IN (FROM battery_ids)
  GROUP BY ALL
),
node_prices AS (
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
months AS (
  SELECT node, date_trunc('month', local_date)::DATE AS month_start,
         avg(spread) AS mean_tb4, count(*) AS n_days
  FROM spreads
  GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (
           PARTITION BY month_start ORDER BY round(mean_tb4 * 2 ^ 33) DESC, node
       )::INT AS node_rank,
       node, mean_tb4, n_days, n_batteries
FROM months JOIN battery_nodes USING (node)
QUALIFY node_rank <= 10
