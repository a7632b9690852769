-- Registry versions of all batteries with a commissioning date.
WITH versions AS (
  SELECT resource_id, baa_id,
         if(isnan(net_dependable_capacity), NULL, net_dependable_capacity) AS capacity,
         TRY_CAST(regexp_extract(cod, '^\d{4}-\d\d-\d\d') AS DATE) AS cod,
         TRY_CAST(regexp_extract(valid_from, '^\d{4}-\d\d-\d\d') AS DATE) AS valid_from,
         TRY_CAST(regexp_extract(valid_to, '^\d{4}-\d\d-\d\d') AS DATE) AS valid_to
  FROM unit_capabilities
  WHERE energy_source = 'LESR'
)
SELECT resource_id, 'LESR' AS energy_source, capacity AS net_dependable_capacity,
       cod, valid_from, valid_to, baa_id
FROM versions
WHERE cod IS NOT NULL
