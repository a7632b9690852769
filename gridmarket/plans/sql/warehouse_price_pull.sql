-- The system hub's prices for the first half of 2025.
SELECT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
       timezone('America/Los_Angeles', intervalstarttime) AS local_time,
       timezone('UTC', intervalstarttime) AS ts_utc,
       if(isnan(lmp), NULL, lmp) AS lmp,
       if(isnan(congestion_price), NULL, congestion_price) AS congestion_price
FROM energy_prices
WHERE market_run_id IN ('DAM', 'RTM') AND node = 'DGAP_CISO-APND'
  AND opr_dt >= DATE '2025-01-01' AND opr_dt < DATE '2025-07-01'
