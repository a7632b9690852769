-- The latest delivered price of every run, node and interval.
WITH deliveries AS (
  SELECT market_run_id, node, timezone('UTC', intervalstarttime) AS ts_utc,
         if(isnan(lmp), NULL, lmp) AS lmp,
         if(isnan(congestion_price), NULL, congestion_price) AS congestion_price,
         timezone('UTC', ingested_at) AS ingested_at
  FROM energy_prices
)
SELECT *
FROM deliveries
QUALIFY row_number() OVER (
    PARTITION BY market_run_id, node, ts_utc
    ORDER BY ingested_at DESC, lmp DESC NULLS LAST, congestion_price DESC NULLS LAST
) = 1
