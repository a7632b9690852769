-- Regulation prices blended by the fleet's day-ahead awards.
WITH periods AS (
  SELECT 'reference' AS period, TIMESTAMP '2024-01-01' AS opens, TIMESTAMP '2024-06-30' AS closes
  UNION ALL
  SELECT 'current', TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-30'
),
regulation_means AS (
  SELECT period, CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market,
         avg(if(isnan(reg_up), NULL, reg_up)) AS reg_up,
         avg(if(isnan(reg_down), NULL, reg_down)) AS reg_down
  FROM as_prices JOIN periods
    ON timezone('America/Los_Angeles', intervalstarttime) BETWEEN opens AND closes
  WHERE market_run_id = 'RTM' OR (market_run_id = 'DAM' AND anc_region = 'AS_SYSTEM_EXP')
  GROUP BY ALL
),
awards AS (
  SELECT period, unnest(['da', 'rt']) AS market,
         coalesce(sum(if(isnan(volume_mw), NULL, volume_mw)) FILTER (v.market = 'ifm ru'), 0)
             AS up_volume,
         coalesce(sum(if(isnan(volume_mw), NULL, volume_mw)) FILTER (v.market = 'ifm rd'), 0)
             AS down_volume
  FROM periods LEFT JOIN index_volume AS v
    ON timezone('America/Los_Angeles', "timestamp") BETWEEN opens AND closes
  GROUP BY period
)
SELECT period, market, reg_up, reg_down, up_volume, down_volume,
       (reg_up * up_volume + reg_down * down_volume) / nullif(up_volume + down_volume, 0)
           AS regulation_price
FROM awards LEFT JOIN regulation_means USING (period, market)
