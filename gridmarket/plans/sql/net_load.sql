-- Load minus solar and wind for every pair of readings at one wall-clock time.
WITH demand AS (
  SELECT baa_id, timezone('America/Los_Angeles', interval_start_utc) AS local_time,
         if(isnan("load"), NULL, "load") AS load_mw
  FROM area_load
),
supply AS (
  SELECT baa_id, timezone('America/Los_Angeles', interval_start_utc) AS local_time,
         if(isnan(solar), NULL, solar) AS solar,
         coalesce(if(isnan(solar), NULL, solar), 0) + coalesce(if(isnan(wind), NULL, wind), 0)
             AS solar_wind
  FROM fuel_mix
)
SELECT baa_id, local_time, load_mw - solar_wind AS net_load
FROM demand JOIN supply USING (baa_id, local_time)
