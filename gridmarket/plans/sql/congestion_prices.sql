-- Day-ahead congestion prices over a closed period.
SELECT node, timezone('America/Los_Angeles', intervalstarttime) AS local_time,
       timezone('UTC', intervalstarttime) AS ts_utc,
       if(isnan(congestion_price), NULL, congestion_price) AS congestion_price
FROM energy_prices
WHERE market_run_id = 'DAM'
  AND local_time BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-06-30'
