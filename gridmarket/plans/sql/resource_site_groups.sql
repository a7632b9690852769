-- Groups of resources that are chained together by shared nodes.
WITH RECURSIVE links AS (
  SELECT DISTINCT resource_id, node_id FROM resource_nodes
),
neighbours AS (
  SELECT DISTINCT a.resource_id AS near, b.resource_id AS far
  FROM links AS a JOIN links AS b USING (node_id)
),
reachable(resource_id, other) AS (
  SELECT resource_id, resource_id FROM links
  UNION
  SELECT resource_id, far FROM reachable JOIN neighbours ON other = near
),
members AS (
  SELECT resource_id, min(other) AS group_id FROM reachable GROUP BY ALL
),
sizes AS (
  SELECT group_id, count(DISTINCT resource_id) AS n_resources, count(DISTINCT node_id) AS n_nodes
  FROM members JOIN links USING (resource_id)
  GROUP BY ALL
)
SELECT resource_id, group_id, n_resources, n_nodes
FROM members JOIN sizes USING (group_id)
