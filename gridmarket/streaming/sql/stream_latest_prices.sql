-- The newest price of every run and node.
SELECT market_run_id, node, timezone('UTC', intervalstarttime) AS ts_utc, lmp,
       timezone('UTC', ingested_at) AS ingested_at,
       count(*) OVER (PARTITION BY market_run_id, node) AS n_seen
FROM energy_prices
WHERE NOT isnan(lmp)
QUALIFY row_number() OVER (
    PARTITION BY market_run_id, node ORDER BY intervalstarttime DESC, ingested_at DESC, lmp DESC
) = 1
