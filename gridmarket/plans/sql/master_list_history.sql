-- Runs of successive snapshots in which a resource is unchanged.
WITH snapshots AS (
  SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM master_list)
),
states AS (
  SELECT resource_id, snapshot_date, energy_source, owner_or_qf,
         if(isnan(net_dependable_capacity), NULL, net_dependable_capacity)
             AS net_dependable_capacity
  FROM master_list
  QUALIFY row_number() OVER (PARTITION BY resource_id, snapshot_date ORDER BY row_no) = 1
),
compared AS (
  SELECT *,
         (snapshot_date IS DISTINCT FROM lag(next_date) OVER by_date)
         OR (energy_source IS DISTINCT FROM lag(energy_source) OVER by_date)
         OR (net_dependable_capacity IS DISTINCT FROM lag(net_dependable_capacity) OVER by_date)
         OR (owner_or_qf IS DISTINCT FROM lag(owner_or_qf) OVER by_date) AS is_new
  FROM states JOIN snapshots USING (snapshot_date)
  WINDOW by_date AS (PARTITION BY resource_id ORDER BY snapshot_date)
),
numbered AS (
  SELECT *, sum(is_new::INT) OVER (PARTITION BY resource_id ORDER BY snapshot_date) AS version_no
  FROM compared
)
SELECT resource_id, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to,
       energy_source, net_dependable_capacity, owner_or_qf, count(*) AS n_snapshots
FROM numbered
GROUP BY resource_id, version_no, energy_source, net_dependable_capacity, owner_or_qf
