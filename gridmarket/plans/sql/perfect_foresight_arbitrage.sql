-- The best daily profit of a four-hour battery; cN is the best cash with N MWh stored.
WITH RECURSIVE node_prices AS (
  SELECT node, timezone('UTC', intervalstarttime) AS ts_utc,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time, avg(lmp) AS price
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp)
  GROUP BY node, intervalstarttime
),
steps AS (
  SELECT node, local_time::DATE AS local_date, price,
         row_number() OVER (PARTITION BY node, local_time::DATE ORDER BY ts_utc) AS step
  FROM node_prices
),
best(node, local_date, step, c0, c1, c2, c3, c4) AS (
  SELECT DISTINCT node, local_date, 0::BIGINT, 0::DOUBLE,
         '-inf'::DOUBLE, '-inf'::DOUBLE, '-inf'::DOUBLE, '-inf'::DOUBLE
  FROM steps
  UNION ALL
  SELECT steps.node, steps.local_date, steps.step,
         greatest(c0, c1 + 0.85 * price),
         greatest(c1, c0 - price, c2 + 0.85 * price),
         greatest(c2, c1 - price, c3 + 0.85 * price),
         greatest(c3, c2 - price, c4 + 0.85 * price),
         greatest(c4, c3 - price)
  FROM best JOIN steps
    ON best.node = steps.node AND best.local_date = steps.local_date AND best.step + 1 = steps.step
)
SELECT node, local_date, max(step)::BIGINT AS n_hours, arg_max(c0, step) AS profit
FROM best
GROUP BY ALL
