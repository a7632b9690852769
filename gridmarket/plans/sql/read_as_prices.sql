-- Raw day-ahead ancillary prices from 2025 until yesterday.
SELECT anc_region, market_run_id, timezone('UTC', intervalstarttime) AS intervalstarttime,
       timezone('UTC', intervalendtime) AS intervalendtime, opr_dt, opr_hr, opr_interval, opr_type,
       if(isnan(reg_up), NULL, reg_up) AS reg_up, if(isnan(reg_down), NULL, reg_down) AS reg_down,
       price_unit
FROM as_prices
WHERE market_run_id = 'DAM' AND opr_dt >= DATE '2025-01-01'
  AND opr_dt < timezone('America/Los_Angeles', now())::DATE
