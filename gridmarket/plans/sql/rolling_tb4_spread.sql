-- Each node's daily four-hour spread with its 30-day mean and peak.
WITH node_prices AS (
  SELECT node, timezone('UTC', intervalstarttime) AS ts_utc,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time, avg(lmp) AS price
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp)
  GROUP BY node, intervalstarttime
),
spreads AS (
  SELECT node, local_time::DATE AS local_date,
         list_sum(list_sort(list(price))[-4:]) - list_sum(list_sort(list(price))[:4]) AS spread
  FROM node_prices
  GROUP BY ALL
  HAVING count(*) >= 8
)
SELECT today.node, today.local_date, today.spread AS tb4, count(*) AS n_days,
       avg(past.spread) AS mean_30d, max(past.spread) AS max_30d
FROM spreads AS today JOIN spreads AS past
  ON today.node = past.node AND today.local_date - past.local_date BETWEEN 0 AND 29
GROUP BY ALL
