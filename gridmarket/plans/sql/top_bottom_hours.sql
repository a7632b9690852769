-- Each node's four dearest and four cheapest day-ahead rows per day.
WITH hours AS (
  SELECT node, timezone('America/Los_Angeles', intervalstarttime)::DATE AS local_date,
         timezone('UTC', intervalstarttime) AS ts_utc, lmp
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp)
)
SELECT node, local_date, 'top' AS side,
       row_number() OVER (PARTITION BY node, local_date ORDER BY lmp DESC, ts_utc)::INT
           AS price_rank,
       ts_utc, lmp
FROM hours
QUALIFY price_rank <= 4
UNION ALL
SELECT node, local_date, 'bottom' AS side,
       row_number() OVER (PARTITION BY node, local_date ORDER BY lmp, ts_utc)::INT AS price_rank,
       ts_utc, lmp
FROM hours
QUALIFY price_rank <= 4
