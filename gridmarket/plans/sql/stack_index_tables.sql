-- Revenue, volume and price records in one long table.
WITH stacked AS (
  SELECT 'index_revenue' AS source_table, * FROM index_revenue
  UNION ALL BY NAME
  SELECT 'index_volume' AS source_table, * FROM index_volume
  UNION ALL BY NAME
  SELECT 'index_price' AS source_table, * FROM index_price
)
SELECT source_table, timezone('UTC', "timestamp") AS ts_utc, date AS local_date, resource_id,
       market,
       if(isnan(revenue), NULL, revenue) AS revenue, timezone('UTC', ingested_at) AS ingested_at,
       if(isnan(volume_mw), NULL, volume_mw) AS volume_mw, period_length,
       if(isnan(price), NULL, price) AS price, price_unit
FROM stacked
