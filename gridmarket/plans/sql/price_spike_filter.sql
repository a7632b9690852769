-- Repeated three-sigma trimming of each node's real-time prices.
WITH RECURSIVE passes(node, pass, kept, mean, deviation) AS (
  SELECT node, 0, list(lmp), avg(lmp), stddev_pop(lmp)
  FROM energy_prices
  WHERE market_run_id = 'RTM' AND NOT isnan(lmp)
  GROUP BY node
  UNION ALL
  SELECT node, pass + 1, trimmed, list_avg(trimmed), list_stddev_pop(trimmed)
  FROM (
    SELECT *, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation + 1e-10] AS trimmed FROM passes
  )
  WHERE len(trimmed) < len(kept)
)
SELECT node, max(len(kept)) AS n_prices, max(len(kept)) - min(len(kept)) AS n_spikes,
       max(pass) AS n_rounds, arg_max(mean, pass) AS base_mean,
       arg_max(deviation, pass) AS base_stddev
FROM passes
GROUP BY ALL
