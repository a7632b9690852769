-- The change in the index between two half-years, service by service.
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
worth AS (
  SELECT service, local_time,
         revenue / nullif(if(isnan(mw_capacity), NULL, mw_capacity), 0) AS worth
  FROM coded LEFT JOIN index_capacity ON local_time::DATE = index_capacity.date
  WHERE service <> 'ruc_energy'
),
services AS (
  SELECT service,
         coalesce(sum(worth) FILTER (local_time BETWEEN '2024-01-01' AND '2024-06-30'), 0)
             AS earlier,
         coalesce(sum(worth) FILTER (local_time BETWEEN '2025-01-01' AND '2025-06-30'), 0) AS later
  FROM worth
  GROUP BY ALL
)
SELECT 1 AS position, 'Jan 01, 2024 to Jun 30, 2024' AS label, coalesce(sum(earlier), 0) AS revenues
FROM services
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY service))::INT,
       array_to_string([
           CASE word
               WHEN 'ifm' THEN 'Integrated Forward Market'
               WHEN 'fmm' THEN '15-Minute Market'
               WHEN 'rtd' THEN 'Real-Time Dispatch'
               WHEN 'ruc' THEN 'Residual Unit Committment'
               WHEN 'energy' THEN 'Energy'
               WHEN 'sr' THEN 'Spinning Reserve'
               WHEN 'nsr' THEN 'Non-Spinning Reserve'
               WHEN 'rd' THEN 'Regulation Down'
               WHEN 'ru' THEN 'Regulation Up'
               ELSE word
           END
           FOR word IN string_split(regexp_replace(service, '[\s;._-]', ' ', 'g'), ' ')
       ], ' '),
       later - earlier
FROM services
UNION ALL
SELECT (count(*) + 2)::INT, 'Jan 01, 2025 to Jun 30, 2025', NULL
FROM services
