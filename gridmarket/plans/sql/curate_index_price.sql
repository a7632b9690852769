-- Prices paid to batteries, by instant.
SELECT timezone('America/Los_Angeles', "timestamp") AS local_time,
       timezone('UTC', "timestamp") AS ts_utc,
       resource_id, market, if(isnan(price), NULL, price) AS price, price_unit
FROM index_price
WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2025-07-01 00:00:00+00'
