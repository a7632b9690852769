-- The change in the worth of awards per MW between two periods, as price and volume effects.
WITH award_prices AS (
  SELECT "timestamp", resource_id, market, avg(price) AS price
  FROM index_price
  WHERE NOT isnan(price)
  GROUP BY ALL
),
trades AS (
  SELECT market, if(volume_mw > 0, 'sell', 'buy') AS side, price,
         timezone('America/Los_Angeles', "timestamp") AS local_time,
         volume_mw * period_length / 60 AS mwh
  FROM index_volume JOIN award_prices USING ("timestamp", resource_id, market)
  WHERE NOT isnan(volume_mw) AND volume_mw <> 0 AND period_length > 0
    AND market NOT IN ('ifm nr', 'fmm nr', 'ruc energy')
),
kept AS (
  SELECT market, side, price, mwh / mw_capacity AS quantity,
         local_time BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30' AS in_ref,
         local_time BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-30' AS in_curr
  FROM trades JOIN index_capacity ON local_time::DATE = index_capacity.date
  WHERE NOT isnan(mw_capacity) AND mw_capacity > 0
)
SELECT market, side, coalesce(sum(quantity) FILTER (in_ref), 0) AS ref_quantity,
       coalesce(sum(quantity) FILTER (in_curr), 0) AS curr_quantity,
       sum(quantity * price) FILTER (in_ref) / ref_quantity AS ref_price,
       sum(quantity * price) FILTER (in_curr) / curr_quantity AS curr_price,
       sum(quantity * price * (in_curr::INT - in_ref::INT)) AS value_change,
       coalesce((curr_price - ref_price) * curr_quantity, 0) AS price_effect,
       value_change - price_effect AS volume_effect
FROM kept
WHERE in_ref OR in_curr
GROUP BY market, side
