-- Each battery's monthly energy awards, valued at the mean prices of its nodes of the day.
WITH awards AS MATERIALIZED (
  SELECT row_number() OVER () AS award, resource_id, market, "timestamp", "date",
         volume_mw * period_length / 60 AS mwh,
         (SELECT max(snapshot_date) FROM resource_nodes known
          WHERE known.resource_id = v.resource_id AND snapshot_date <= v."date") AS snapshot_date
  FROM index_volume v
  WHERE resource_id IS NOT NULL AND NOT isnan(volume_mw) AND period_length > 0
    AND market IN ('ifm energy', 'rtd energy')
),
links AS (SELECT DISTINCT resource_id, snapshot_date, node_id FROM resource_nodes),
prices AS (
  SELECT node AS node_id, if(market_run_id = 'DAM', 'ifm energy', 'rtd energy') AS market,
         intervalstarttime AS "timestamp", avg(lmp) AS lmp, avg(congestion_price) AS congestion
  FROM energy_prices
  WHERE market_run_id IN ('DAM', 'RTM') AND NOT isnan(lmp) AND NOT isnan(congestion_price)
  GROUP BY ALL
),
priced AS (
  SELECT award, avg(lmp) AS lmp, avg(congestion) AS congestion
  FROM awards JOIN links USING (resource_id, snapshot_date)
  JOIN prices USING (node_id, market, "timestamp")
  GROUP BY ALL
)
SELECT resource_id, market, date_trunc('month', "date")::DATE AS month_start, count(*) AS n_awards,
       count(*) - count(lmp) AS n_unpriced, sum(mwh * lmp) AS energy_value,
       sum(mwh * congestion) AS congestion_value
FROM awards LEFT JOIN priced USING (award)
GROUP BY ALL
