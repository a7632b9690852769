-- Each distinct price row with its number of copies and first arrival.
SELECT node, market_run_id, timezone('UTC', intervalstarttime) AS intervalstarttime,
       timezone('UTC', intervalendtime) AS intervalendtime, opr_dt, opr_hr, opr_interval,
       if(isnan(lmp), NULL, lmp) AS lmp,
       if(isnan(congestion_price), NULL, congestion_price) AS congestion_price, price_unit,
       count(*) AS copies, timezone('UTC', min(ingested_at)) AS first_ingested_at
FROM energy_prices
GROUP BY ALL
