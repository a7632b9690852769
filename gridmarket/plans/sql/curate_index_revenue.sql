-- Battery revenues by instant.
SELECT timezone('America/Los_Angeles', "timestamp") AS local_time,
       timezone('UTC', "timestamp") AS ts_utc,
       resource_id, market, if(isnan(revenue), NULL, revenue) AS revenue,
       timezone('UTC', ingested_at) AS ingested_at
FROM index_revenue
WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2025-07-01 00:00:00+00'
