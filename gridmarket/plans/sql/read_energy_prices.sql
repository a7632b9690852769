-- Raw day-ahead prices from 2025 until yesterday.
SELECT node, market_run_id, timezone('UTC', intervalstarttime) AS intervalstarttime,
       timezone('UTC', intervalendtime) AS intervalendtime, opr_dt, opr_hr, opr_interval,
       if(isnan(lmp), NULL, lmp) AS lmp,
       if(isnan(congestion_price), NULL, congestion_price) AS congestion_price, price_unit,
       timezone('UTC', ingested_at) AS ingested_at
FROM energy_prices
WHERE market_run_id = 'DAM' AND opr_dt >= DATE '2025-01-01'
  AND opr_dt < timezone('America/Los_Angeles', now())::DATE
