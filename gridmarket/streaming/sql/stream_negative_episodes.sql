-- Unbroken chains of negatively priced real-time intervals.
WITH instants AS (
  SELECT node, timezone('UTC', intervalstarttime) AS ts_utc, min(lmp) AS lowest
  FROM energy_prices
  WHERE market_run_id = 'RTM' AND lmp < 0
  GROUP BY ALL
),
compared AS (
  SELECT *,
         ts_utc > lag(ts_utc) OVER (PARTITION BY node ORDER BY ts_utc) + INTERVAL 5 MINUTE AS opens
  FROM instants
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY node ORDER BY ts_utc) AS episode
  FROM compared
)
SELECT node, min(ts_utc) AS episode_start, max(ts_utc) + INTERVAL 5 MINUTE AS episode_end,
       count(*) AS n_intervals, min(lowest) AS min_lmp
FROM numbered
GROUP BY node, episode
