-- Yearly revenue by owner, by zone and in total.
WITH ownership AS (
  SELECT resource_id, snapshot_date, zone, owner_or_qf
  FROM master_list
  QUALIFY row_number() OVER (PARTITION BY resource_id, snapshot_date ORDER BY row_no) = 1
),
owned AS (
  SELECT year(date)::INT AS revenue_year, r.resource_id, coalesce(zone, 'unknown') AS zone,
         coalesce(owner_or_qf, 'unknown') AS owner_or_qf,
         coalesce(if(isnan(revenue), NULL, revenue), 0) AS revenue
  FROM index_revenue AS r ASOF LEFT JOIN ownership AS o
    ON r.resource_id = o.resource_id AND r.date >= o.snapshot_date
)
SELECT revenue_year, 'owner' AS rollup_level, zone, owner_or_qf, sum(revenue) AS revenue,
       count(DISTINCT resource_id) AS n_resources
FROM owned
GROUP BY revenue_year, zone, owner_or_qf
UNION ALL
SELECT revenue_year, 'zone', zone, 'ALL', sum(revenue), count(DISTINCT resource_id)
FROM owned
GROUP BY revenue_year, zone
UNION ALL
SELECT revenue_year, 'total', 'ALL', 'ALL', sum(revenue), count(DISTINCT resource_id)
FROM owned
GROUP BY revenue_year
