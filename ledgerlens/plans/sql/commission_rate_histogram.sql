-- Window sales per category and five-percent rate bucket.
SELECT subject_name, CAST(floor(rk / 5) * 5 AS DOUBLE) AS bucket, count(*) AS n_rows
FROM window_facts WHERE supplier_oper_name = 'Продажа' AND retail > 0 AND rk IS NOT NULL
GROUP BY 1, 2
