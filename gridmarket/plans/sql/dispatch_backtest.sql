-- Each node's daily spread from hours chosen on its last seven profiles, beside the best possible.
WITH prices AS (
  SELECT node, timezone('America/Los_Angeles', intervalstarttime) AS local_time, avg(lmp) AS lmp
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp) AND lmp BETWEEN -150 AND 2000
  GROUP BY node, intervalstarttime
),
hours AS (
  SELECT node, local_time::DATE AS local_date, hour(local_time) AS clock_hour, avg(lmp) AS lmp
  FROM prices
  GROUP BY ALL
),
profiles AS (FROM hours QUALIFY count(*) OVER (PARTITION BY node, local_date) = 24),
histories AS (
  SELECT *, count(*) OVER past AS n_history, avg(lmp) OVER past AS expected
  FROM profiles
  WINDOW past AS (
    PARTITION BY node, clock_hour ORDER BY local_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
  )
),
ranked AS (
  SELECT node, local_date, own.n_history, own.lmp,
         count(*) FILTER (
           if(abs(other.expected - own.expected) <= 1e-9,
              other.clock_hour < own.clock_hour, other.expected < own.expected)
         ) AS planned,
         count(*) FILTER ((other.lmp, other.clock_hour) < (own.lmp, own.clock_hour)) AS actual
  FROM histories own JOIN histories other USING (node, local_date)
  WHERE own.n_history > 0
  GROUP BY node, local_date, own.n_history, own.lmp, own.clock_hour
),
days AS (
  SELECT node, local_date, n_history::INT AS n_history,
         sum(lmp) FILTER (planned >= 20) - sum(lmp) FILTER (planned < 4) AS achieved_spread,
         sum(lmp) FILTER (actual >= 20) - sum(lmp) FILTER (actual < 4) AS best_spread
  FROM ranked
  GROUP BY ALL
)
SELECT *,
       sum(achieved_spread) OVER so_far / nullif(sum(best_spread) OVER so_far, 0) AS capture_to_date
FROM days
WINDOW so_far AS (PARTITION BY node ORDER BY local_date)
