-- Regulation prices in local time, by operating day.
SELECT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, anc_region,
       timezone('America/Los_Angeles', intervalstarttime) AS local_time,
       timezone('UTC', intervalstarttime) AS ts_utc,
       if(isnan(reg_up), NULL, reg_up) AS reg_up, if(isnan(reg_down), NULL, reg_down) AS reg_down
FROM as_prices
WHERE market_run_id IN ('DAM', 'RTM') AND opr_dt >= DATE '2024-01-01' AND opr_dt < DATE '2025-07-01'
