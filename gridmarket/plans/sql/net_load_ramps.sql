-- Each area's daily net-load extremes and steepest three-hour rise.
WITH demand AS (
  SELECT baa_id, interval_start_utc, avg(if(isnan("load"), NULL, "load")) AS load_mw
  FROM area_load
  GROUP BY ALL
),
supply AS (
  SELECT baa_id, interval_start_utc, coalesce(avg(if(isnan(solar), NULL, solar)), 0) AS solar,
         coalesce(avg(if(isnan(wind), NULL, wind)), 0) AS wind
  FROM fuel_mix
  GROUP BY ALL
),
net_loads AS (
  SELECT baa_id, timezone('UTC', interval_start_utc) AS ts_utc, load_mw - solar - wind AS net,
         timezone('America/Los_Angeles', interval_start_utc)::DATE AS local_date
  FROM demand JOIN supply USING (baa_id, interval_start_utc)
  WHERE load_mw IS NOT NULL
)
SELECT earlier.baa_id, earlier.local_date, min(earlier.net) AS min_net_load,
       max(earlier.net) AS max_net_load, max(later.net - earlier.net) AS max_ramp
FROM net_loads AS earlier LEFT JOIN net_loads AS later
  ON earlier.baa_id = later.baa_id AND later.ts_utc = earlier.ts_utc + INTERVAL 3 HOUR
GROUP BY ALL
