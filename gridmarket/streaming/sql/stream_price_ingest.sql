-- Each distinct cleaned price.
SELECT DISTINCT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
       timezone('UTC', intervalstarttime) AS ts_utc,
       timezone('America/Los_Angeles', intervalstarttime) AS local_time,
       if(isnan(lmp), NULL, lmp) AS lmp,
       if(isnan(congestion_price), NULL, congestion_price) AS congestion_price
FROM energy_prices
WHERE market_run_id IN ('DAM', 'RTM')
