-- Prices at the nodes that have a stand-alone battery.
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
)
SELECT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
       timezone('America/Los_Angeles', intervalstarttime) AS local_time,
       timezone('UTC', intervalstarttime) AS ts_utc,
       if(isnan(lmp), NULL, lmp) AS lmp,
       if(isnan(congestion_price), NULL, congestion_price) AS congestion_price
FROM energy_prices
WHERE market_run_id IN ('DAM', 'RTM') AND node IN (SELECT node FROM battery_nodes)
  AND opr_dt >= DATE '2024-01-01' AND opr_dt < DATE '2025-07-01'
