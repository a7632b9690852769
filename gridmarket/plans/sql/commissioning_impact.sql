-- Each battery node's four-hour spread over the hub's, in the 90 days around commissioning.
WITH batteries AS (
  SELECT resource_id,
         try_cast(regexp_extract(arg_min(cod, row_no), '^\d{4}-\d\d-\d\d') AS DATE) AS cod
  FROM master_list
  WHERE snapshot_date = DATE '2025-06-30' AND resource_agg_type = 'N' AND energy_source = 'LESR'
    AND master_list.cod IS NOT NULL
  GROUP BY resource_id
),
sites AS (
  SELECT DISTINCT resource_id, node_id, cod
  FROM batteries JOIN resource_nodes USING (resource_id)
  WHERE snapshot_date = DATE '2025-06-30' AND node_id IS NOT NULL AND cod IS NOT NULL
),
prices AS (
  SELECT node, intervalstarttime, avg(lmp) AS price
  FROM energy_prices
  WHERE market_run_id = 'DAM' AND lmp BETWEEN -150 AND 2000
  GROUP BY ALL
),
spreads AS MATERIALIZED (
  SELECT node, timezone('America/Los_Angeles', intervalstarttime)::DATE AS day,
         list_sum(max(price, 4)) - list_sum(min(price, 4)) AS spread
  FROM prices
  GROUP BY ALL
  HAVING count(*) >= 8
),
premiums AS (
  SELECT own.node, day, own.spread - hub.spread AS premium
  FROM spreads own JOIN spreads hub USING (day)
  WHERE hub.node = 'DGAP_CISO-APND'
)
SELECT resource_id, node_id, cod, count(premium) FILTER (day < cod) AS n_before,
       count(premium) FILTER (day >= cod) AS n_after,
       avg(premium) FILTER (day < cod) AS premium_before,
       avg(premium) FILTER (day >= cod) AS premium_after, premium_after - premium_before AS impact
FROM sites LEFT JOIN premiums ON node = node_id AND day BETWEEN cod - 90 AND cod + 89
GROUP BY resource_id, node_id, cod
