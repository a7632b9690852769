-- Daily discharged and charged energy from each battery's net five-minute position.
WITH awards AS (
  SELECT *, coalesce(NOT isnan(volume_mw) AND period_length > 0, false) AS is_usable
  FROM index_volume
  WHERE market IN ('ifm energy', 'fmm energy', 'rtd energy')
),
slices AS (
  SELECT resource_id, "timestamp", period_length, is_usable, if(is_usable, volume_mw, NULL) AS mw,
         unnest(range(0, if(is_usable, period_length, 1), 5)) AS minutes_in
  FROM awards
),
positions AS (
  SELECT resource_id, "timestamp" + to_minutes(minutes_in) AS instant,
         coalesce(sum(mw * least(period_length - minutes_in, 5) / 60), 0) AS mwh,
         count(*) FILTER (NOT is_usable) AS n_unusable
  FROM slices
  GROUP BY ALL
),
days AS (
  SELECT timezone('America/Los_Angeles', instant)::DATE AS local_date,
         sum(greatest(mwh, 0)) AS discharged_mwh, sum(greatest(-mwh, 0)) AS charged_mwh,
         sum(n_unusable)::BIGINT AS n_unusable
  FROM positions
  GROUP BY ALL
)
SELECT days.*, discharged_mwh / nullif(if(isnan(mwh_capacity), NULL, mwh_capacity), 0) AS cycles
FROM days LEFT JOIN index_capacity ON local_date = index_capacity.date
