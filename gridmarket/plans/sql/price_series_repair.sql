-- The latest valid price of every interval, with holes of up to twelve steps interpolated.
WITH winners AS (
  SELECT if(market_run_id = 'DAM', 'da', 'rt') AS market, node, lmp,
         epoch_us(intervalstarttime) AS micros,
         if(market_run_id = 'DAM', 60, 5) * 60000000::BIGINT AS step
  FROM energy_prices
  WHERE market_run_id IN ('DAM', 'RTM') AND NOT isnan(lmp) AND lmp BETWEEN -150 AND 2000
  QUALIFY row_number() OVER (
    PARTITION BY market_run_id, node, intervalstarttime ORDER BY ingested_at DESC, lmp DESC
  ) = 1
),
linked AS (
  SELECT *, lead(micros) OVER series - micros AS gap, lead(lmp) OVER series - lmp AS rise
  FROM winners
  WINDOW series AS (PARTITION BY market, node ORDER BY micros)
),
steps AS (SELECT *, unnest(range(0, if(gap <= 12 * step, gap, 1), step)) AS elapsed FROM linked)
SELECT market, node, make_timestamp(micros + elapsed) AS ts_utc,
       if(elapsed > 0, lmp + rise * elapsed / gap, lmp) AS lmp, elapsed > 0 AS is_filled
FROM steps
