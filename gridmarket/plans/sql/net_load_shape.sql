-- Mean load and net load by area, quarter and clock hour.
WITH demand AS (
  SELECT baa_id, interval_start_utc, avg("load") AS load_mw,
         timezone('America/Los_Angeles', interval_start_utc) AS local_time
  FROM area_load
  WHERE NOT isnan("load")
  GROUP BY ALL
),
supply AS (
  SELECT baa_id, interval_start_utc,
         coalesce(avg(solar) FILTER (NOT isnan(solar)), 0) AS solar,
         coalesce(avg(wind) FILTER (NOT isnan(wind)), 0) AS wind
  FROM fuel_mix
  GROUP BY ALL
)
SELECT baa_id, date_trunc('quarter', local_time)::DATE AS quarter_start,
       hour(local_time)::INT AS clock_hour, count(*) AS n_intervals, avg(load_mw) AS mean_load,
       avg(load_mw - solar - wind) AS mean_net_load
FROM demand JOIN supply USING (baa_id, interval_start_utc)
GROUP BY ALL
