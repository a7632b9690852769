-- Overlapping pairs and uncovered days among each resource's validity spans.
WITH dated AS (
  SELECT resource_id,
         TRY_CAST(regexp_extract(valid_from, '^\d{4}-\d\d-\d\d') AS DATE) AS valid_from,
         TRY_CAST(regexp_extract(valid_to, '^\d{4}-\d\d-\d\d') AS DATE) AS valid_to
  FROM unit_capabilities
),
spans AS (
  SELECT DISTINCT resource_id, valid_from AS opens, coalesce(valid_to, DATE '99999-01-01') AS closes
  FROM dated
  WHERE closes > opens
),
pairs AS (
  SELECT resource_id, count(*) AS n_pairs
  FROM spans AS a JOIN spans AS b USING (resource_id)
  WHERE (a.opens, a.closes) < (b.opens, b.closes) AND a.opens < b.closes AND b.opens < a.closes
  GROUP BY ALL
),
reached AS (
  SELECT *, max(closes) OVER (
      PARTITION BY resource_id ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS reach
  FROM spans
),
coverage AS (
  SELECT resource_id, count(*) AS n_spans, sum(greatest(opens - reach, 0))::BIGINT AS gap_days
  FROM reached
  GROUP BY ALL
)
SELECT resource_id, coalesce(n_spans, 0) AS n_spans, coalesce(n_pairs, 0) AS overlapping_pairs,
       coalesce(gap_days, 0) AS gap_days
FROM (SELECT DISTINCT resource_id FROM unit_capabilities)
LEFT JOIN coverage USING (resource_id)
LEFT JOIN pairs USING (resource_id)
