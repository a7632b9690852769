-- Control totals of every numeric column of the seven datasets of a release.
WITH drivers AS MATERIALIZED (${driver_table}),
lookback AS MATERIALIZED (${index_lookback}),
waterfall AS MATERIALIZED (${revenue_waterfall}),
extremes AS MATERIALIZED (${price_extremes}),
new_assets AS MATERIALIZED (${new_operational_assets}),
buildout AS MATERIALIZED (${fleet_buildout}),
layout(dataset, measures) AS (
  VALUES ('driver_table', ['ref_value', 'curr_value', 'pct_change']),
         ('index_lookback', ['da_energy', 'rt_energy', 'ancillary', 'average']),
         ('revenue_waterfall', ['revenues']),
         ('price_extremes', ['daily_minimum', 'daily_maximum']),
         ('new_operational_assets', ['net_dependable_capacity']),
         ('fleet_buildout_month', ['existing_capacity', 'new_capacity']),
         ('fleet_buildout_quarter', ['existing_capacity', 'new_capacity'])
),
measures AS (
  SELECT dataset, unnest(measures) AS measure, generate_subscripts(measures, 1) AS place FROM layout
),
published(dataset, figures) AS (
  SELECT 'driver_table', [ref_value, curr_value, pct_change] FROM drivers
  UNION ALL SELECT 'index_lookback', [da_energy, rt_energy, ancillary, average] FROM lookback
  UNION ALL SELECT 'revenue_waterfall', [revenues] FROM waterfall
  UNION ALL SELECT 'price_extremes', [daily_minimum, daily_maximum] FROM extremes
  UNION ALL SELECT 'new_operational_assets', [net_dependable_capacity] FROM new_assets
  UNION ALL SELECT 'fleet_buildout_' || freq, [existing_capacity, new_capacity] FROM buildout
)
SELECT dataset, measure, count(figures) AS n_rows, count(figures[place]) AS n_values,
       min(figures[place]) AS value_min, max(figures[place]) AS value_max,
       sum(figures[place]) AS value_sum
FROM measures LEFT JOIN published USING (dataset)
GROUP BY dataset, measure
