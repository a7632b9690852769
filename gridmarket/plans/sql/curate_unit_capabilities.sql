-- The plant registry with typed dates.
WITH registry AS (
  SELECT *, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(Z|[+-]\d\d(:?\d\d)?)?)?' AS pattern
  FROM unit_capabilities
)
SELECT resource_id, energy_source,
       if(isnan(net_dependable_capacity), NULL, net_dependable_capacity) AS net_dependable_capacity,
       CASE WHEN regexp_full_match(trim(cod, ' '), pattern)
            THEN TRY_CAST(left(trim(cod, ' '), 19) AS TIMESTAMP) END AS cod,
       CASE WHEN regexp_full_match(trim(valid_from, ' '), pattern)
            THEN TRY_CAST(left(trim(valid_from, ' '), 19) AS TIMESTAMP) END AS valid_from,
       CASE WHEN regexp_full_match(trim(valid_to, ' '), pattern)
            THEN TRY_CAST(left(trim(valid_to, ' '), 19) AS TIMESTAMP) END AS valid_to,
       baa_id
FROM registry
