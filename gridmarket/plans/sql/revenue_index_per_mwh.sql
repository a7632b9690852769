-- Revenue per MWh of storage, split into energy and ancillary services.
WITH settlements AS (
  SELECT timezone('UTC', "timestamp") AS ts_utc,
         timezone('America/Los_Angeles', "timestamp") AS local_time,
         split_part(market, ' ', 1) AS run,
         CASE WHEN strpos(market, ' ') > 0 THEN substr(market, strpos(market, ' ') + 1) ELSE '' END
             AS rest,
         coalesce(if(isnan(revenue), NULL, revenue), 0) AS revenue
  FROM index_revenue
),
storage AS (
  SELECT date, nullif(if(isnan(mwh_capacity), NULL, mwh_capacity), 0) AS capacity
  FROM index_capacity
)
SELECT local_time,
       sum(CASE rest WHEN 'energy' THEN revenue ELSE 0 END) / capacity AS energy,
       sum(CASE rest WHEN 'energy' THEN 0 ELSE revenue END) / capacity AS ancillary
FROM settlements LEFT JOIN storage ON local_time::DATE = storage.date
GROUP BY local_time, capacity
