-- Existing and new capacity from each period's latest index capacity.
WITH readings AS (
  SELECT date, if(isnan(mw_capacity), NULL, mw_capacity) AS capacity
  FROM index_capacity
  WHERE date >= DATE '2021-01-01'
),
days AS (
  SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM readings
),
bins AS (
  SELECT date, 'month' AS freq, last_day(date) AS period_end FROM days
  UNION ALL
  SELECT date, 'quarter', last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) FROM days
),
totals AS (
  SELECT freq, period_end, arg_max(capacity, date) FILTER (capacity IS NOT NULL) AS total
  FROM bins LEFT JOIN readings USING (date)
  GROUP BY ALL
)
SELECT freq, period_end,
       CASE row_number() OVER by_date WHEN 1 THEN total ELSE lag(total) OVER by_date END
           AS existing_capacity,
       total - lag(total) OVER by_date AS new_capacity
FROM totals
WINDOW by_date AS (PARTITION BY freq ORDER BY period_end)
