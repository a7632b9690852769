-- The share of each month's settled dollars that had arrived within 2, 7, 30 and 90 days.
WITH arrivals AS (
  SELECT date_trunc('month', date)::DATE AS month_start,
         timezone('America/Los_Angeles', ingested_at)::DATE - date AS delay,
         coalesce(if(isnan(revenue), NULL, abs(revenue)), 0) AS dollars
  FROM index_revenue
)
SELECT month_start, count(*) AS n_rows,
       sum(if(delay <= 2, dollars, 0)) / nullif(sum(dollars), 0) AS known_2d,
       sum(if(delay <= 7, dollars, 0)) / nullif(sum(dollars), 0) AS known_7d,
       sum(if(delay <= 30, dollars, 0)) / nullif(sum(dollars), 0) AS known_30d,
       sum(if(delay <= 90, dollars, 0)) / nullif(sum(dollars), 0) AS known_90d,
       max(delay)::INT AS max_delay_days
FROM arrivals
GROUP BY ALL
