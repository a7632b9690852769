-- Day-ahead prices at battery nodes and solar nodes.
WITH resources AS (
  SELECT resource_id FROM unit_capabilities WHERE energy_source = 'LESR'
  UNION
  SELECT resource_id
  FROM master_list WHERE snapshot_date = DATE '2025-06-30' AND energy_source = 'SUN'
),
nodes AS (
  SELECT node_id
  FROM resource_nodes
  WHERE snapshot_date = DATE '2025-06-30' AND resource_id IN (FROM resources)
)
SELECT node, timezone('UTC', intervalstarttime) AS intervalstarttime, opr_dt,
       if(isnan(lmp), NULL, lmp) AS lmp,
       if(isnan(congestion_price), NULL, congestion_price) AS congestion_price
FROM energy_prices
WHERE market_run_id = 'DAM' AND opr_dt >= DATE '2025-01-01' AND opr_dt < DATE '2025-07-01'
  AND node IN (FROM nodes)
