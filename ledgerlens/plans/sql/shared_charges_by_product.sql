-- Charges without a barcode, shared by sales within each month; the largest remainders are rounded up.
WITH amounts AS (
  SELECT CAST(date_trunc('month', op_day) AS DATE) AS month, barcode, supplier_oper_name AS op,
    CASE WHEN retail IS NOT NULL THEN CAST(CAST(trim(replace(retail_amount, ',', '.')) AS DECIMAL(18, 2)) * 100 AS HUGEINT) END AS retail,
    CASE WHEN payout IS NOT NULL THEN CAST(CAST(trim(replace(ppvz_for_pay, ',', '.')) AS DECIMAL(18, 2)) * 100 AS HUGEINT) END AS payout
  FROM typed_ops WHERE op_day IS NOT NULL
),
charges AS (
  SELECT month, sum(payout)::HUGEINT AS c FROM amounts
  WHERE op IN ('Логистика', 'Хранение', 'Штраф') AND barcode = '' GROUP BY month
),
sales AS (
  SELECT month, coalesce(m.qr, '') AS qr, sum(retail)::HUGEINT AS s
  FROM amounts a JOIN barcode_match m ON coalesce(m.barcode, '') = a.barcode
  WHERE op = 'Продажа' GROUP BY ALL HAVING sum(retail) > 0
),
parts AS (
  SELECT month, qr, s, coalesce(c, 0) AS c, (sum(s) OVER (PARTITION BY month))::HUGEINT AS total FROM sales LEFT JOIN charges USING (month)
),
cut AS (SELECT *, ((c * s) % total + total) % total AS rest FROM parts),
floors AS (SELECT *, (c * s - rest) // total AS low FROM cut),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY rest DESC, qr) AS place, c - sum(low) OVER (PARTITION BY month) AS missing FROM floors
)
SELECT month, qr, CAST(s / 100 AS DECIMAL(18, 2)) AS sales,
  CAST((low + CASE WHEN place <= missing THEN 1 ELSE 0 END) / 100 AS DECIMAL(18, 2)) AS shared_charge
FROM ranked
