-- Every settlement label with its groupings and display name.
WITH uses AS (
  SELECT market FROM index_revenue
  UNION ALL SELECT market FROM index_volume
  UNION ALL SELECT market FROM index_price
),
labels AS (
  SELECT market, count(*) AS n_rows, split_part(market, ' ', 1) AS run,
         CASE WHEN strpos(market, ' ') > 0 THEN substr(market, strpos(market, ' ') + 1) ELSE '' END
             AS rest
  FROM uses
  WHERE market IS NOT NULL
  GROUP BY market
)
SELECT market, n_rows,
       CASE rest WHEN 'energy' THEN run || '_energy' ELSE rest END AS service,
       CASE rest WHEN 'energy' THEN run || '_energy' ELSE 'as' END AS run_group,
       CASE WHEN rest <> 'energy' THEN 'as' WHEN run = 'ifm' THEN 'da_energy' ELSE 'rt_energy' END
           AS default_group,
       CASE rest WHEN 'energy' THEN 'energy' ELSE 'as' END AS coarse_group,
       array_to_string([
           CASE word
               WHEN 'ifm' THEN 'Integrated Forward Market'
               WHEN 'fmm' THEN '15-Minute Market'
               WHEN 'rtd' THEN 'Real-Time Dispatch'
               WHEN 'ruc' THEN 'Residual Unit Committment'
               WHEN 'energy' THEN 'Energy'
               WHEN 'sr' THEN 'Spinning Reserve'
               WHEN 'nsr' THEN 'Non-Spinning Reserve'
               WHEN 'rd' THEN 'Regulation Down'
               WHEN 'ru' THEN 'Regulation Up'
               ELSE word
           END
           FOR word IN string_split(regexp_replace(market, '[\s;._-]', ' ', 'g'), ' ')
       ], ' ') AS display_label
FROM labels
