-- Hourly open, high, low, close and mean of real-time prices.
SELECT node, date_trunc('hour', timezone('UTC', intervalstarttime)) AS hour_start,
       count(*) AS n_prices, first(lmp ORDER BY intervalstarttime, ingested_at, lmp) AS open_lmp,
       max(lmp) AS high_lmp, min(lmp) AS low_lmp,
       last(lmp ORDER BY intervalstarttime, ingested_at, lmp) AS close_lmp, avg(lmp) AS mean_lmp
FROM energy_prices
WHERE market_run_id = 'RTM' AND NOT isnan(lmp)
GROUP BY ALL
