-- Each node's lowest and highest day-ahead price per day.
WITH prices AS (
  SELECT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time,
         intervalstarttime AS instant, if(isnan(lmp), NULL, lmp) AS lmp
  FROM energy_prices
  WHERE market_run_id IN ('DAM', 'RTM')
),
days AS (
  SELECT node, local_time::DATE AS local_date, min(lmp) AS daily_minimum, max(lmp) AS daily_maximum
  FROM prices
  WHERE market = 'da'
  GROUP BY ALL
),
calendar AS (
  SELECT node,
         unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
             AS local_date
  FROM days
  GROUP BY node
)
SELECT node, local_date, daily_minimum, daily_maximum
FROM calendar LEFT JOIN days USING (node, local_date)
