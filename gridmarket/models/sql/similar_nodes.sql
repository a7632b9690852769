-- Each node's five closest peers by mean hourly profile, from all pairs.
WITH plausible_prices AS (
  SELECT node, timezone('UTC', intervalstarttime) AS ts_utc,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time, avg(lmp) AS price
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp) AND lmp BETWEEN -150 AND 2000
  GROUP BY node, intervalstarttime
),
hours AS (
  SELECT node, hour(local_time) AS clock_hour, avg(price) AS price
  FROM plausible_prices GROUP BY ALL
),
pairs AS (
  SELECT a.node, b.node AS neighbour, sqrt(sum((a.price - b.price) ^ 2)) AS distance
  FROM hours AS a JOIN hours AS b USING (clock_hour)
  WHERE a.node <> b.node
  GROUP BY ALL
  HAVING count(*) = 24
)
SELECT node,
       row_number() OVER (PARTITION BY node ORDER BY distance, neighbour)::INT AS neighbour_rank,
       neighbour, distance
FROM pairs
QUALIFY neighbour_rank <= 5
