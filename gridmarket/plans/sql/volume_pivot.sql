-- Awarded MW per start time, one column per label.
WITH awards AS (
  SELECT timezone('America/Los_Angeles', "timestamp") AS local_time, market,
         coalesce(if(isnan(volume_mw), NULL, volume_mw), 0) AS mw
  FROM index_volume
  WHERE regexp_full_match(market, '(ifm|fmm) (energy|ru|rd|sr|nsr)|(rtd|ruc) energy')
)
SELECT local_time,
       sum(mw) FILTER (market = 'ifm energy') AS ifm_energy,
       sum(mw) FILTER (market = 'ifm ru') AS ifm_ru,
       sum(mw) FILTER (market = 'ifm rd') AS ifm_rd,
       sum(mw) FILTER (market = 'ifm sr') AS ifm_sr,
       sum(mw) FILTER (market = 'ifm nsr') AS ifm_nsr,
       sum(mw) FILTER (market = 'fmm energy') AS fmm_energy,
       sum(mw) FILTER (market = 'fmm ru') AS fmm_ru,
       sum(mw) FILTER (market = 'fmm rd') AS fmm_rd,
       sum(mw) FILTER (market = 'fmm sr') AS fmm_sr,
       sum(mw) FILTER (market = 'fmm nsr') AS fmm_nsr,
       sum(mw) FILTER (market = 'rtd energy') AS rtd_energy,
       sum(mw) FILTER (market = 'ruc energy') AS ruc_energy
FROM awards
GROUP BY ALL
