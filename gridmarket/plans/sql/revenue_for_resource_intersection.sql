-- Revenue of the main area's batteries in the southern zone.
WITH resources AS (
  SELECT resource_id FROM unit_capabilities WHERE energy_source = 'LESR' AND baa_id = 'MAIN'
  INTERSECT
  SELECT resource_id FROM master_list WHERE snapshot_date = DATE '2025-06-30' AND zone = 'SOUTH'
)
SELECT timezone('UTC', "timestamp") AS ts_utc, resource_id, market,
       if(isnan(revenue), NULL, revenue) AS revenue
FROM index_revenue
WHERE "timestamp" >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND resource_id IN (FROM resources)
