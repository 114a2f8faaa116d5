-- Least-squares line of payout on retail per category over window sales.
WITH s AS (
  SELECT subject_name, retail AS x, payout AS y FROM window_facts
  WHERE supplier_oper_name = 'Продажа' AND retail > 0 AND payout IS NOT NULL
),
g AS (
  SELECT subject_name, count(*) AS n, avg(x) AS mx, avg(y) AS my,
    count(DISTINCT x) AS nx FROM s GROUP BY subject_name
),
m AS (
  SELECT s.subject_name, any_value(g.n) AS n_rows,
    sum((x - g.mx) * (y - g.my)) / sum((x - g.mx) * (x - g.mx)) AS slope,
    any_value(g.mx) AS mx, any_value(g.my) AS my,
    sum((y - g.my) * (y - g.my)) AS sst
  FROM s JOIN g USING (subject_name) WHERE g.nx >= 2 GROUP BY s.subject_name
),
r AS (
  SELECT m.subject_name, sum(power(s.y - (m.my - m.slope * m.mx) - m.slope * s.x, 2)) AS ssr
  FROM m JOIN s USING (subject_name) GROUP BY m.subject_name
)
SELECT m.subject_name, m.n_rows, m.slope, m.my - m.slope * m.mx AS intercept,
  CASE WHEN m.sst > 0 THEN 1 - r.ssr / m.sst END AS r2,
  (1 - m.slope) * 100 AS implied_rate
FROM m JOIN r USING (subject_name)
