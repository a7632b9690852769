-- Batteries ranked each month by revenue per kW of registered capacity.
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
  SELECT DISTINCT date AS day FROM index_revenue
),
in_force AS (
  SELECT day, resource_id, capacity
  FROM days JOIN versions
    ON cod <= day AND valid_from <= day AND coalesce(valid_to, DATE '9999-12-31') > day
  QUALIFY row_number()
      OVER (PARTITION BY day, resource_id ORDER BY valid_from, capacity NULLS LAST) = 1
),
months AS (
  SELECT date_trunc('month', day)::DATE AS month_start, in_force.resource_id,
         sum(revenue) AS revenue,
         sum((revenue / capacity / 1000)::DECIMAL(38, 20))::DOUBLE AS revenue_per_kw
  FROM index_revenue JOIN in_force
    ON index_revenue.resource_id = in_force.resource_id AND date = day
  WHERE NOT isnan(revenue) AND capacity > 0
  GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY month_start ORDER BY round(revenue_per_kw * 2 ^ 33) DESC, resource_id
)::INT AS league_rank
FROM months
