-- The index summed over each period and annualised.
WITH periods AS (
  SELECT 'reference' AS period, TIMESTAMP '2024-01-01' AS opens, TIMESTAMP '2024-06-30' AS closes
  UNION ALL
  SELECT 'current', TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-30'
),
settlements AS (
  SELECT timezone('UTC', "timestamp") AS ts_utc,
         timezone('America/Los_Angeles', "timestamp") AS local_time,
         split_part(market, ' ', 1) AS run,
         CASE WHEN strpos(market, ' ') > 0 THEN substr(market, strpos(market, ' ') + 1) ELSE '' END
             AS rest,
         coalesce(if(isnan(revenue), NULL, revenue), 0) AS revenue
  FROM index_revenue
),
earnings AS (
  SELECT ts_utc, local_time, revenue,
         CASE WHEN rest <> 'energy' THEN 'as' WHEN run = 'ifm' THEN 'da_energy' ELSE 'rt_energy' END
             AS service,
         nullif(if(isnan(mw_capacity), NULL, mw_capacity), 0) AS capacity
  FROM settlements LEFT JOIN index_capacity ON local_time::DATE = index_capacity.date
)
SELECT period, date_diff('day', opens, closes)::INT AS elapsed_days,
       coalesce(sum(revenue / capacity), 0) AS revenue_per_mw,
       revenue_per_mw * 365 / elapsed_days / 1000 AS revenue_per_kw_year
FROM periods LEFT JOIN earnings ON local_time BETWEEN opens AND closes
GROUP BY period, opens, closes
