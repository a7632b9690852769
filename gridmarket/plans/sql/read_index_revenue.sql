-- Raw revenues of the UTC days from 2025 until yesterday.
SELECT timezone('UTC', "timestamp") AS "timestamp", date, resource_id, market,
       if(isnan(revenue), NULL, revenue) AS revenue, timezone('UTC', ingested_at) AS ingested_at
FROM index_revenue
WHERE timezone('UTC', index_revenue."timestamp") >= DATE '2025-01-01'
  AND timezone('UTC', index_revenue."timestamp") < timezone('America/Los_Angeles', now())::DATE
