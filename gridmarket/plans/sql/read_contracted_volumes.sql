-- Raw awarded volumes of the operating days from 2025 until yesterday.
SELECT timezone('UTC', "timestamp") AS "timestamp", date, resource_id, market,
       if(isnan(volume_mw), NULL, volume_mw) AS volume_mw, period_length
FROM index_volume
WHERE date >= DATE '2025-01-01'
  AND date < timezone('America/Los_Angeles', now())::DATE
