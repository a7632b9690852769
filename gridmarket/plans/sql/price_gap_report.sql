-- The stretches between a node's successive priced intervals.
WITH instants AS (
  SELECT DISTINCT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
         timezone('UTC', intervalstarttime) AS ts_utc
  FROM energy_prices
  WHERE market_run_id IN ('DAM', 'RTM') AND NOT isnan(lmp)
),
successions AS (
  SELECT *, lead(ts_utc) OVER (PARTITION BY market, node ORDER BY ts_utc) AS next_utc,
         to_minutes(CASE market WHEN 'da' THEN 60 ELSE 5 END) AS step
  FROM instants
)
SELECT market, node, ts_utc + step AS gap_start, next_utc AS gap_end,
       ceil(epoch(gap_end - gap_start) / epoch(step))::BIGINT AS missing_intervals
FROM successions
WHERE next_utc > ts_utc + step
