-- What the seller keeps per product after commission, logistics and unit cost.
WITH j AS (
  SELECT coalesce(m.qr, '') AS qr, f.*,
    CASE WHEN regexp_matches(trim(replace(m."costPrice", ',', '.')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(replace(m."costPrice", ',', '.')) AS DOUBLE) END AS cost
  FROM window_facts f JOIN barcode_match m ON coalesce(m.barcode, '') = f.barcode
),
s AS (
  SELECT qr,
    coalesce(sum(CASE WHEN supplier_oper_name = 'Продажа' THEN payout END), 0)
      - coalesce(sum(CASE WHEN supplier_oper_name = 'Возврат' THEN payout END), 0) AS payout_net,
    coalesce(sum(CASE WHEN supplier_oper_name = 'Логистика' THEN payout END), 0) AS logistics,
    count(*) FILTER (WHERE supplier_oper_name = 'Продажа') - count(*) FILTER (WHERE supplier_oper_name = 'Возврат') AS units_net,
    coalesce(sum(CASE WHEN supplier_oper_name = 'Продажа' THEN cost END), 0)
      - coalesce(sum(CASE WHEN supplier_oper_name = 'Возврат' THEN cost END), 0) AS cost_total,
    count(*) FILTER (WHERE is_sr AND cost IS NULL) AS n_missing_cost
  FROM j GROUP BY qr
)
SELECT qr, payout_net, logistics, units_net, cost_total, payout_net - logistics - cost_total AS margin, n_missing_cost
FROM s
