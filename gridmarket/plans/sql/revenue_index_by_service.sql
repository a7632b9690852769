-- Revenue per MW for every interval and every service in use.
WITH settlements AS (
  SELECT timezone('UTC', "timestamp") AS ts_utc,
         timezone('America/Los_Angeles', "timestamp") AS local_time,
         split_part(market, ' ', 1) AS run,
         CASE WHEN strpos(market, ' ') > 0 THEN substr(market, strpos(market, ' ') + 1) ELSE '' END
             AS rest,
         coalesce(if(isnan(revenue), NULL, revenue), 0) AS revenue
  FROM index_revenue
),
coded AS (
  SELECT local_time, revenue, CASE rest WHEN 'energy' THEN run || '_energy' ELSE rest END AS service
  FROM settlements
),
sums AS (
  SELECT local_time, service, sum(revenue) AS revenue FROM coded GROUP BY ALL
),
cells AS (
  SELECT local_time, unnest((SELECT list(DISTINCT service) FROM sums)) AS service
  FROM (SELECT DISTINCT local_time FROM sums)
)
SELECT local_time, service,
       coalesce(revenue, 0) / nullif(if(isnan(mw_capacity), NULL, mw_capacity), 0) AS revenue_per_mw
FROM cells
LEFT JOIN sums USING (local_time, service)
LEFT JOIN index_capacity ON local_time::DATE = index_capacity.date
