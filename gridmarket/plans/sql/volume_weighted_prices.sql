-- Monthly volume-weighted selling and buying prices per label.
WITH award_prices AS (
  SELECT "timestamp", resource_id, market, avg(if(isnan(price), NULL, price)) AS price
  FROM index_price
  GROUP BY ALL
),
trades AS (
  SELECT date_trunc('month', date)::DATE AS month_start, market, price,
         CASE WHEN volume_mw > 0 THEN 'sell' ELSE 'buy' END AS side,
         abs(volume_mw) * period_length / 60 AS mwh
  FROM index_volume JOIN award_prices USING ("timestamp", resource_id, market)
  WHERE price IS NOT NULL AND NOT isnan(volume_mw) AND volume_mw <> 0 AND period_length > 0
    AND market NOT IN ('ifm nr', 'fmm nr')
)
SELECT month_start, market, side, sum(mwh) AS volume_mwh,
       sum(mwh * price) / sum(mwh) AS weighted_price
FROM trades
GROUP BY ALL
