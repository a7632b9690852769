-- Existing and new registered battery capacity at month and quarter ends.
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
  SELECT last_day(first_day) AS day
  FROM range(DATE '2021-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS months(first_day)
),
in_force AS (
  SELECT day, resource_id, capacity
  FROM days JOIN versions
    ON cod <= day AND valid_from <= day AND coalesce(valid_to, DATE '9999-12-31') > day
  QUALIFY row_number()
      OVER (PARTITION BY day, resource_id ORDER BY valid_from, capacity NULLS LAST) = 1
),
month_ends AS (
  SELECT day AS period_end, coalesce(sum(capacity), 0) AS total
  FROM days LEFT JOIN in_force USING (day)
  GROUP BY ALL
),
totals AS (
  SELECT 'month' AS freq, * FROM month_ends
  UNION ALL
  SELECT 'quarter', * FROM month_ends WHERE month(period_end) IN (3, 6, 9, 12)
)
SELECT freq, period_end,
       CASE row_number() OVER by_date WHEN 1 THEN total ELSE lag(total) OVER by_date END
           AS existing_capacity,
       total - lag(total) OVER by_date AS new_capacity
FROM totals
WINDOW by_date AS (PARTITION BY freq ORDER BY period_end)
