-- Raw award prices of the UTC days from 2025 until yesterday.
SELECT timezone('UTC', "timestamp") AS "timestamp", date, resource_id, market,
       if(isnan(price), NULL, price) AS price, price_unit
FROM index_price
WHERE timezone('UTC', index_price."timestamp") >= DATE '2025-01-01'
  AND timezone('UTC', index_price."timestamp") < timezone('America/Los_Angeles', now())::DATE
