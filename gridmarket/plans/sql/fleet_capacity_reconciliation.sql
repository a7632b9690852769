-- Registered battery capacity beside the index's, day by day.
WITH versions AS (
  SELECT resource_id, baa_id,
         if(isnan(net_dependable_capacity), NULL, net_dependable_capacity) AS capacity,
         TRY_CAST(regexp_extract(cod, '^\d{4}-\d\d-\d\d') AS DATE) AS cod,
         TRY_CAST(regexp_extract(valid_from, '^\d{4}-\d\d-\d\d') AS DATE) AS valid_from,
         TRY_CAST(regexp_extract(valid_to, '^\d{4}-\d\d-\d\d') AS DATE) AS valid_to
  FROM unit_capabilities
  WHERE energy_source = 'LESR'
),
days AS (
  SELECT midnight::DATE AS day
  FROM range(DATE '2021-01-01', DATE '2025-07-01', INTERVAL 1 DAY) AS calendar(midnight)
),
in_force AS (
  SELECT day, resource_id, capacity
  FROM days JOIN versions
    ON cod <= day AND valid_from <= day AND coalesce(valid_to, DATE '9999-12-31') > day
  QUALIFY row_number()
      OVER (PARTITION BY day, resource_id ORDER BY valid_from, capacity NULLS LAST) = 1
),
totals AS (
  SELECT day, count(resource_id) AS n_batteries, coalesce(sum(capacity), 0) AS registry_mw
  FROM days LEFT JOIN in_force USING (day)
  GROUP BY ALL
)
SELECT day AS local_date, n_batteries, registry_mw,
       if(isnan(mw_capacity), NULL, mw_capacity) AS index_mw,
       index_mw / nullif(registry_mw, 0) AS index_share
FROM totals LEFT JOIN index_capacity ON day = index_capacity.date
