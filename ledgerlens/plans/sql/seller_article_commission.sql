-- Window metrics per seller article text.
SELECT sa_name, count(DISTINCT barcode) AS n_barcodes,
  coalesce(sum(contribution), 0) AS commission_sum,
  coalesce(avg(CASE WHEN is_sr THEN rk END), 0) AS avg_rk
FROM window_facts GROUP BY sa_name
