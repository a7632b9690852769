-- Each battery's daily revenue regressed on the hub spread and the regulation price.
WITH node_prices AS (
  SELECT node, timezone('UTC', intervalstarttime) AS ts_utc,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time, avg(lmp) AS price
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND NOT isnan(lmp) AND node = 'DGAP_CISO-APND'
  GROUP BY node, intervalstarttime
),
spreads AS (
  SELECT node, local_time::DATE AS local_date,
         list_sum(list_sort(list(price))[-4:]) - list_sum(list_sort(list(price))[:4]) AS spread
  FROM node_prices
  GROUP BY ALL
  HAVING count(*) >= 8
),
regulation AS (
  SELECT opr_dt AS local_date, avg(if(isnan(reg_up + reg_down), NULL, reg_up + reg_down)) AS reg
  FROM as_prices
  WHERE market_run_id = 'DAM' AND anc_region = 'AS_SYSTEM_EXP'
  GROUP BY ALL
),
earned AS (
  SELECT resource_id, date AS local_date, sum(revenue) AS y
  FROM index_revenue
  WHERE resource_id IS NOT NULL AND NOT isnan(revenue)
  GROUP BY ALL
),
moments AS (
  SELECT resource_id, count(*) AS n_days, avg(y) AS mean_y, avg(spread) AS mean_s,
         avg(reg) AS mean_r,
         var_pop(spread) AS ss, var_pop(reg) AS rr, covar_pop(spread, reg) AS sr,
         covar_pop(spread, y) AS sy, covar_pop(reg, y) AS ry
  FROM earned JOIN spreads USING (local_date) JOIN regulation USING (local_date)
  WHERE reg IS NOT NULL
  GROUP BY ALL
),
coefficients AS (
  SELECT *,
         CASE WHEN n_days >= 5 AND ss * rr - sr * sr > 1e-12 * ss * rr
              THEN ss * rr - sr * sr END AS det,
         (sy * rr - ry * sr) / det AS b_s, (ry * ss - sy * sr) / det AS b_r
  FROM moments
)
SELECT resource_id, n_days, mean_y - b_s * mean_s - b_r * mean_r AS intercept,
       b_s AS spread_coef, b_r AS regulation_coef
FROM coefficients
