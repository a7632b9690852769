-- Week by week: the revenue index, the fleet, day-ahead hub prices and load.
WITH fleet AS (
  SELECT "date", mw_capacity FROM index_capacity WHERE NOT isnan(mw_capacity)
),
settled AS (
  SELECT timezone('America/Los_Angeles', "timestamp")::DATE AS "date", revenue FROM index_revenue
),
earned AS (
  SELECT date_trunc('week', "date")::DATE AS monday,
         sum(revenue / nullif(mw_capacity, 0)) FILTER (NOT isnan(revenue)) AS revenue_per_mw
  FROM settled LEFT JOIN fleet USING ("date")
  WHERE "date" >= DATE '2024-01-01'
  GROUP BY ALL
),
weeks AS (
  SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS monday
  FROM earned
),
sizes AS (
  SELECT date_trunc('week', "date")::DATE AS monday, arg_max(mw_capacity, "date") AS fleet_mw
  FROM fleet
  GROUP BY ALL
),
prices AS (
  SELECT date_trunc('week', timezone('America/Los_Angeles', intervalstarttime))::DATE AS monday,
         avg(lmp) AS mean_lmp, min(lmp) AS min_lmp, max(lmp) AS max_lmp,
         count(*) FILTER (lmp < 0) AS negative_hours
  FROM energy_prices
  WHERE node = 'DGAP_CISO-APND' AND market_run_id = 'DAM' AND NOT isnan(lmp)
  GROUP BY ALL
),
demand AS (
  SELECT date_trunc('week', timezone('America/Los_Angeles', interval_start_utc))::DATE AS monday,
         avg("load") / 1000 AS load_gw
  FROM area_load
  WHERE baa_id = 'MAIN' AND NOT isnan("load")
  GROUP BY ALL
)
SELECT monday + 6 AS week_end, coalesce(revenue_per_mw, 0) AS revenue_per_mw, fleet_mw,
       fleet_mw - lag(fleet_mw) OVER (ORDER BY monday) AS new_mw, mean_lmp, min_lmp, max_lmp,
       coalesce(negative_hours, 0) AS negative_hours, load_gw
FROM weeks LEFT JOIN earned USING (monday) LEFT JOIN sizes USING (monday)
LEFT JOIN prices USING (monday) LEFT JOIN demand USING (monday)
