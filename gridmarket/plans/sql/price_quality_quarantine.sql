-- The price rows that break a rule, with the first rule broken.
SELECT node, market_run_id, timezone('UTC', intervalstarttime) AS ts_utc, opr_dt,
       if(isnan(lmp), NULL, lmp) AS lmp, timezone('UTC', ingested_at) AS ingested_at,
       CASE WHEN market_run_id NOT IN ('DAM', 'RTM') THEN 'unknown_market'
            WHEN epoch_us(intervalendtime) - epoch_us(intervalstarttime) IS DISTINCT FROM
                 CASE market_run_id WHEN 'DAM' THEN 3600000000 ELSE 300000000 END
                      THEN 'bad_interval'
            WHEN opr_dt <> timezone('America/Los_Angeles', intervalstarttime)::DATE
                 THEN 'wrong_date'
            WHEN lmp IS NULL OR isnan(lmp) THEN 'missing_price'
            WHEN lmp < -150 OR lmp > 2000 THEN 'out_of_range'
       END AS reason
FROM energy_prices
WHERE reason IS NOT NULL
