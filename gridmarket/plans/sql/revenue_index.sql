-- Revenue per MW by wall-clock interval and service group.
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
)
SELECT local_time,
       sum(CASE service WHEN 'da_energy' THEN revenue ELSE 0 END) / capacity AS da_energy,
       sum(CASE service WHEN 'rt_energy' THEN revenue ELSE 0 END) / capacity AS rt_energy,
       sum(CASE service WHEN 'as' THEN revenue ELSE 0 END) / capacity AS ancillary
FROM earnings
GROUP BY local_time, capacity
