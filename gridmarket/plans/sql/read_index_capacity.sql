-- The fleet's raw daily capacity from 2025 until yesterday.
SELECT "date", if(isnan(mw_capacity), NULL, mw_capacity) AS mw_capacity,
       if(isnan(mwh_capacity), NULL, mwh_capacity) AS mwh_capacity
FROM index_capacity
WHERE "date" >= DATE '2025-01-01' AND "date" < timezone('America/Los_Angeles', now())::DATE
