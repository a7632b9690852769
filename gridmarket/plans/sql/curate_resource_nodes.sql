-- One day's resource-to-node map.
SELECT resource_id, node_id, snapshot_date
FROM resource_nodes
WHERE snapshot_date = DATE '2025-06-30'
