-- The monthly index with its six-month block averages.
WITH settlements AS (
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
),
months AS (
  SELECT date_trunc('month', local_time)::DATE AS month_start,
         sum(CASE service WHEN 'da_energy' THEN revenue / capacity ELSE 0 END) AS da_energy,
         sum(CASE service WHEN 'rt_energy' THEN revenue / capacity ELSE 0 END) AS rt_energy,
         sum(CASE service WHEN 'as' THEN revenue / capacity ELSE 0 END) AS ancillary
  FROM earnings
  WHERE local_time >= TIMESTAMP '2024-01-01'
  GROUP BY ALL
),
calendar AS (
  SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
             AS month_start
  FROM months
),
filled AS (
  SELECT month_start, coalesce(da_energy, 0) AS da_energy, coalesce(rt_energy, 0) AS rt_energy,
         coalesce(ancillary, 0) AS ancillary,
         (row_number() OVER (ORDER BY month_start) - 1) // 6 AS block
  FROM calendar LEFT JOIN months USING (month_start)
)
SELECT last_day(month_start) AS month_end, da_energy, rt_energy, ancillary,
       avg(da_energy + rt_energy + ancillary) OVER (PARTITION BY block) AS average
FROM filled
