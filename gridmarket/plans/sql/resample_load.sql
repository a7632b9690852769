-- Load by hour, day, month and quarter, with empty bins.
WITH demand AS (
  SELECT baa_id, timezone('America/Los_Angeles', interval_start_utc) AS local_time,
         if(isnan("load"), NULL, "load") AS load_mw
  FROM area_load
),
repeated AS (
  SELECT *, unnest(['hour', 'day', 'month', 'quarter']) AS freq,
         unnest([INTERVAL 1 HOUR, INTERVAL 1 DAY, INTERVAL 1 MONTH, INTERVAL 3 MONTH]) AS width
  FROM demand
),
binned AS (
  SELECT baa_id, freq, width, date_trunc(freq, local_time) AS bin_start, load_mw FROM repeated
),
calendar AS (
  SELECT baa_id, freq, width,
         unnest(generate_series(min(bin_start), max(bin_start), width)) AS bin_start
  FROM binned
  GROUP BY baa_id, freq, width
)
SELECT baa_id, freq,
       CASE WHEN freq IN ('hour', 'day') THEN bin_start
            ELSE bin_start + calendar.width - INTERVAL 1 DAY END AS bin_label,
       count(load_mw) AS n_values, coalesce(sum(load_mw), 0) AS load_sum,
       avg(load_mw) AS load_mean, min(load_mw) AS load_min, max(load_mw) AS load_max
FROM calendar LEFT JOIN binned USING (baa_id, freq, bin_start)
GROUP BY ALL
