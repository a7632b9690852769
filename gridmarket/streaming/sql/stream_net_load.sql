-- Net load for every pair of readings of one area and instant.
SELECT baa_id, timezone('UTC', interval_start_utc) AS ts_utc,
       if(isnan("load"), NULL, "load") AS load_mw,
       coalesce(if(isnan(solar), NULL, solar), 0) + coalesce(if(isnan(wind), NULL, wind), 0)
           AS solar_wind_mw,
       load_mw - solar_wind_mw AS net_load
FROM area_load JOIN fuel_mix USING (baa_id, interval_start_utc)
