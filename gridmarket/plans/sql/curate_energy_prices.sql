-- All day-ahead and real-time prices in local time.
SELECT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
       timezone('America/Los_Angeles', intervalstarttime) AS local_time,
       timezone('UTC', intervalstarttime) AS ts_utc,
       if(isnan(lmp), NULL, lmp) AS lmp,
       if(isnan(congestion_price), NULL, congestion_price) AS congestion_price,
       timezone('UTC', ingested_at) AS ingested_at
FROM energy_prices
WHERE market_run_id IN ('DAM', 'RTM')
