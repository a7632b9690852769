-- Awarded volumes by operating day, without the mislabelled reserves.
SELECT timezone('America/Los_Angeles', "timestamp") AS local_time,
       timezone('UTC', "timestamp") AS ts_utc,
       resource_id, market, if(isnan(volume_mw), NULL, volume_mw) AS volume_mw
FROM index_volume
WHERE date >= DATE '2024-01-01' AND date < DATE '2025-07-01'
  AND coalesce(market, '') NOT IN ('fmm nr', 'ifm nr')
