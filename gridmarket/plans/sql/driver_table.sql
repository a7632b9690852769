-- The ten key drivers of battery revenue for two half-years.
WITH periods AS (
  SELECT 'reference' AS period, TIMESTAMP '2024-01-01' AS opens, TIMESTAMP '2024-06-30' AS closes
  UNION ALL
  SELECT 'current', TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-30'
),
settlements AS (
  SELECT timezone('UTC', "timestamp") AS ts_utc,
         timezone('America/Los_Angeles', "timestamp") AS local_time,
         split_part(market, ' ', 1) AS run,
         CASE WHEN strpos(market, ' ') > 0 THEN substr(market, strpos(market, ' ') + 1) ELSE '' END
             AS rest,
         coalesce(if(isnan(revenue), NULL, revenue), 0) AS revenue
  FROM index_revenue
),
earnings AS (
  SELECT ts_utc, local_time, revenue,
         CASE WHEN rest <> 'energy' THEN 'as' WHEN run = 'ifm' THEN 'da_energy' ELSE 'rt_energy' END
             AS service,
         nullif(if(isnan(mw_capacity), NULL, mw_capacity), 0) AS capacity
  FROM settlements LEFT JOIN index_capacity ON local_time::DATE = index_capacity.date
),
revenues AS (
  SELECT period, date_diff('day', opens, closes)::INT AS elapsed_days,
         coalesce(sum(revenue / capacity), 0) AS revenue_per_mw,
         revenue_per_mw * 365 / elapsed_days / 1000 AS revenue_per_kw_year
  FROM periods LEFT JOIN earnings ON local_time BETWEEN opens AND closes
  GROUP BY period, opens, closes
),
prices AS (
  SELECT 'da' AS market, node,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time,
         intervalstarttime AS instant, if(isnan(lmp), NULL, lmp) AS lmp
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND node = 'DGAP_CISO-APND'
),
period_prices AS (
  SELECT period, prices.*, local_time::DATE AS day
  FROM prices JOIN periods ON local_time BETWEEN opens AND closes
),
period_days AS (
  SELECT period, market, node,
         unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM period_prices
  GROUP BY period, market, node
),
day_spreads AS (
  SELECT period, market, node, day, CASE market WHEN 'da' THEN 4 ELSE 48 END AS n,
         CASE WHEN count(lmp) < count(*) THEN NULL
              WHEN count(*) <= n THEN 0
              ELSE list_sum(list_sort(list(lmp))[-n:]) - list_sum(list_sort(list(lmp))[:n])
         END AS spread
  FROM period_prices
  GROUP BY period, market, node, day
),
mean_spreads AS (
  SELECT period, market, node, avg(CASE WHEN n IS NULL THEN 0 ELSE spread END) AS tb4_spread
  FROM period_days LEFT JOIN day_spreads USING (period, market, node, day)
  GROUP BY ALL
),
negatives AS (
  SELECT period, market, node,
         count(*) FILTER (lmp < 0) / CASE market WHEN 'da' THEN 1 ELSE 12 END AS negative_hours,
         avg(lmp) FILTER (lmp < 0) AS average_negative_price
  FROM period_prices
  GROUP BY period, market, node
),
numbered AS (
  SELECT period, market, node, day, lmp,
         count(*) FILTER (lmp IS NULL OR lmp >= 0) OVER (
             PARTITION BY period, market, node, local_time::DATE
             ORDER BY local_time, instant, lmp NULLS LAST ROWS UNBOUNDED PRECEDING
         ) AS breaks
  FROM period_prices
),
runs AS (
  SELECT period, market, node, day, breaks, count(*) FILTER (lmp < 0) AS run_length
  FROM numbered
  GROUP BY ALL
),
streaks AS (
  SELECT period, market, node, day, coalesce(max(run_length), 0) AS streak
  FROM period_days LEFT JOIN runs USING (period, market, node, day)
  GROUP BY ALL
),
durations AS (
  SELECT period, market, node,
         avg(streak) / CASE market WHEN 'da' THEN 1 ELSE 12 END AS average_duration_hours
  FROM streaks
  GROUP BY period, market, node
),
demand AS (
  SELECT baa_id, timezone('America/Los_Angeles', interval_start_utc) AS local_time,
         if(isnan("load"), NULL, "load") AS load_mw
  FROM area_load
  WHERE baa_id = 'MAIN'
),
supply AS (
  SELECT baa_id, timezone('America/Los_Angeles', interval_start_utc) AS local_time,
         if(isnan(solar), NULL, solar) AS solar,
         coalesce(if(isnan(solar), NULL, solar), 0) + coalesce(if(isnan(wind), NULL, wind), 0)
             AS solar_wind
  FROM fuel_mix
  WHERE baa_id = 'MAIN'
),
solar_hours AS (
  SELECT period, baa_id, date_trunc('hour', local_time) AS hour_start, avg(solar) AS mw
  FROM supply JOIN periods ON local_time BETWEEN opens AND closes
  GROUP BY ALL
),
solar_days AS (
  SELECT period, baa_id, hour_start::DATE AS day, sum(mw) AS mwh, max(mw) AS peak
  FROM solar_hours
  GROUP BY ALL
),
solar_output AS (
  SELECT period, baa_id, coalesce(sum(mwh), 0) / 1e6 AS solar_twh, avg(peak) / 1000 AS solar_peak_gw
  FROM solar_days
  GROUP BY ALL
),
period_demand AS (
  SELECT period, demand.* FROM demand JOIN periods ON local_time BETWEEN opens AND closes
),
gross AS (
  SELECT period, baa_id, avg(load_mw) / 1000 AS load_gw FROM period_demand GROUP BY ALL
),
net AS (
  SELECT period, baa_id, avg(load_mw - solar_wind) / 1000 AS net_load_gw
  FROM period_demand JOIN supply USING (baa_id, local_time)
  GROUP BY ALL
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
),
regulation AS (
  SELECT period, market, reg_up, reg_down, up_volume, down_volume,
         (reg_up * up_volume + reg_down * down_volume) / nullif(up_volume + down_volume, 0)
             AS regulation_price
  FROM awards LEFT JOIN regulation_means USING (period, market)
),
figures(position, period, figure) AS (
  SELECT 1, period, revenue_per_kw_year FROM revenues
  UNION ALL SELECT 2, period, tb4_spread FROM mean_spreads
  UNION ALL SELECT 3, period, negative_hours FROM negatives
  UNION ALL SELECT 4, period, average_negative_price FROM negatives
  UNION ALL SELECT 5, period, average_duration_hours FROM durations
  UNION ALL SELECT 6, period, solar_twh FROM solar_output
  UNION ALL SELECT 7, period, solar_peak_gw FROM solar_output
  UNION ALL SELECT 8, period, load_gw FROM gross
  UNION ALL SELECT 9, period, net_load_gw FROM net
  UNION ALL SELECT 10, period, regulation_price FROM regulation WHERE market = 'da'
),
report_lines(position, variable, units, without_data) AS (
  VALUES (1, 'Merchant Revenues', '$/kW/year', NULL),
         (2, 'TB4 Spreads', '$/MWh', NULL),
         (3, 'Negatively Priced Hours', 'No. Hours', 0),
         (4, 'Average Negative Price', '$/MWh', NULL),
         (5, 'Average Negative Duration', 'No. Hours', NULL),
         (6, 'Solar Gen.', 'TWh', 0),
         (7, 'Solar Peak', 'GW', NULL),
         (8, 'Load', 'GW', NULL),
         (9, 'Net Load', 'GW', NULL),
         (10, 'Regulation Prices', '$/MW', NULL)
)
SELECT position, variable, units,
       coalesce(max(figure) FILTER (period = 'reference'), without_data) AS ref_value,
       coalesce(max(figure) FILTER (period = 'current'), without_data) AS curr_value,
       100 * (curr_value - ref_value) / nullif(ref_value, 0) AS pct_change
FROM report_lines LEFT JOIN figures USING (position)
GROUP BY position, variable, units, without_data
