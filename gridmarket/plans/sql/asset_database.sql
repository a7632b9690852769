-- Each battery with each of its node mappings.
WITH batteries AS (
  SELECT resource_id, gen_unit_name,
         if(isnan(net_dependable_capacity), NULL, net_dependable_capacity)
             AS net_dependable_capacity,
         if(isnan(nameplate_capacity), NULL, nameplate_capacity) AS nameplate_capacity,
         owner_or_qf, energy_source, zone, pto_area, cod, baa_id, udc
  FROM master_list
  WHERE snapshot_date = DATE '2025-06-30'
    AND resource_agg_type = 'N' AND energy_source = 'LESR' AND cod IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY row_no) = 1
)
SELECT batteries.*, node_id
FROM batteries LEFT JOIN resource_nodes
  ON batteries.resource_id = resource_nodes.resource_id AND snapshot_date = DATE '2025-06-30'
