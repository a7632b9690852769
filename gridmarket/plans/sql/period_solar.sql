-- Solar energy and the mean daily solar peak per period and area.
WITH periods AS (
  SELECT 'reference' AS period, TIMESTAMP '2024-01-01' AS opens, TIMESTAMP '2024-06-30' AS closes
  UNION ALL
  SELECT 'current', TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-30'
),
supply AS (
  SELECT baa_id, timezone('America/Los_Angeles', interval_start_utc) AS local_time,
         if(isnan(solar), NULL, solar) AS solar,
         coalesce(if(isnan(solar), NULL, solar), 0) + coalesce(if(isnan(wind), NULL, wind), 0)
             AS solar_wind
  FROM fuel_mix
),
solar_hours AS (
  SELECT period, baa_id, date_trunc('hour', local_time) AS hour_start, avg(solar) AS mw
  FROM supply JOIN periods ON local_time BETWEEN opens AND closes
  GROUP BY ALL
),
solar_days AS (
  SELECT period, baa_id, hour_start::DATE AS day, sum(mw) AS mwh, max(mw) AS peak
  FROM solar_hours
  GROUP BY ALL
)
SELECT period, baa_id, coalesce(sum(mwh), 0) / 1e6 AS solar_twh, avg(peak) / 1000 AS solar_peak_gw
FROM solar_days
GROUP BY ALL
