-- Awarded volumes by instant, under every label.
SELECT timezone('America/Los_Angeles', "timestamp") AS local_time,
       timezone('UTC', "timestamp") AS ts_utc,
       resource_id, market, if(isnan(volume_mw), NULL, volume_mw) AS volume_mw
FROM index_volume
WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2025-07-01 00:00:00+00'
