-- The fleet's daily capacity.
SELECT date AS local_date, if(isnan(mw_capacity), NULL, mw_capacity) AS mw_capacity,
       if(isnan(mwh_capacity), NULL, mwh_capacity) AS mwh_capacity
FROM index_capacity
WHERE date >= DATE '2021-01-01' AND date < DATE '2025-07-01'
