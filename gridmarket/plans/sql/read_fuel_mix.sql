-- Raw output by fuel of the UTC days from 2025 until yesterday.
SELECT baa_id, interval_start_local, timezone('UTC', interval_start_utc) AS interval_start_utc,
       interval_end_local, timezone('UTC', interval_end_utc) AS interval_end_utc,
       if(isnan(solar), NULL, solar) AS solar, if(isnan(wind), NULL, wind) AS wind,
       if(isnan(natural_gas), NULL, natural_gas) AS natural_gas
FROM fuel_mix
WHERE timezone('UTC', fuel_mix.interval_start_utc) >= DATE '2025-01-01'
  AND timezone('UTC', fuel_mix.interval_start_utc) < timezone('America/Los_Angeles', now())::DATE
