-- Settled revenue beside volume times price, per battery, label and day.
WITH award_prices AS (
  SELECT "timestamp", resource_id, market, avg(if(isnan(price), NULL, price)) AS price
  FROM index_price
  GROUP BY ALL
),
valued AS (
  SELECT resource_id, market, date,
         if(isnan(volume_mw), NULL, volume_mw) * price * period_length / 60 AS worth
  FROM index_volume LEFT JOIN award_prices USING ("timestamp", resource_id, market)
),
expected AS (
  SELECT resource_id, market, date, sum(worth) AS expected_revenue, count(*) AS n_awards,
         count(*) - count(worth) AS n_unvalued
  FROM valued
  GROUP BY ALL
),
settled AS (
  SELECT resource_id, market, date, sum(if(isnan(revenue), NULL, revenue)) AS settled_revenue
  FROM index_revenue
  GROUP BY ALL
)
SELECT resource_id, market, date AS local_date, expected_revenue, settled_revenue,
       coalesce(n_awards, 0) AS n_awards, coalesce(n_unvalued, 0) AS n_unvalued
FROM expected FULL JOIN settled USING (resource_id, market, date)
WHERE resource_id IS NOT NULL AND market IS NOT NULL
