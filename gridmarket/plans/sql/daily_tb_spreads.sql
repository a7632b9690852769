-- Each node's daily one-, two- and four-hour spreads.
WITH prices AS (
  SELECT CASE market_run_id WHEN 'DAM' THEN 'da' ELSE 'rt' END AS market, node,
         timezone('America/Los_Angeles', intervalstarttime) AS local_time,
         intervalstarttime AS instant, if(isnan(lmp), NULL, lmp) AS lmp
  FROM energy_prices
  WHERE market_run_id IN ('DAM', 'RTM')
),
days AS (
  SELECT market, node, local_time::DATE AS local_date, count(*) AS n_rows, count(lmp) AS n_priced,
         list_sort(list(lmp)) AS ordered, CASE market WHEN 'da' THEN 1 ELSE 12 END AS per_hour
  FROM prices
  GROUP BY ALL
),
calendar AS (
  SELECT market, node,
         unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
             AS local_date
  FROM days
  GROUP BY market, node
)
SELECT market, node, local_date, coalesce(n_rows, 0) AS n_rows,
       CASE WHEN n_priced < n_rows THEN NULL
            WHEN n_rows > 1 * per_hour
            THEN list_sum(ordered[-1 * per_hour:]) - list_sum(ordered[:1 * per_hour])
            ELSE 0 END AS tb1,
       CASE WHEN n_priced < n_rows THEN NULL
            WHEN n_rows > 2 * per_hour
            THEN list_sum(ordered[-2 * per_hour:]) - list_sum(ordered[:2 * per_hour])
            ELSE 0 END AS tb2,
       CASE WHEN n_priced < n_rows THEN NULL
            WHEN n_rows > 4 * per_hour
            THEN list_sum(ordered[-4 * per_hour:]) - list_sum(ordered[:4 * per_hour])
            ELSE 0 END AS tb4
FROM calendar LEFT JOIN days USING (market, node, local_date)
