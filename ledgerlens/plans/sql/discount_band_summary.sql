-- Mean real commission per ten-percent discount band.
SELECT CAST(floor(spp_prc / 10) * 10 AS INTEGER) AS band, count(*) AS n_rows,
  avg(rk) AS avg_rk, avg(spp_prc) AS avg_spp
FROM window_facts WHERE is_sr AND spp_prc IS NOT NULL GROUP BY 1
