-- Window sales far from their category's usual rate.
WITH s AS (
  SELECT row_id, subject_name, rk FROM window_facts
  WHERE supplier_oper_name = 'Продажа' AND retail > 0 AND rk IS NOT NULL
),
st AS (SELECT subject_name, avg(rk) AS m, stddev_pop(rk) AS sd FROM s GROUP BY subject_name)
SELECT s.row_id, s.subject_name, s.rk, (s.rk - st.m) / st.sd AS z
FROM s JOIN st USING (subject_name) WHERE st.sd > 0 AND abs(s.rk - st.m) > 3 * st.sd
