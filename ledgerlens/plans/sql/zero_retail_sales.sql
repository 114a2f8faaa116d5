-- Window sales and returns without a usable retail amount.
SELECT row_id, barcode, coalesce(retail_amount, '') AS retail_amount,
  CASE WHEN retail IS NULL THEN 'missing' WHEN retail = 0 THEN 'zero' ELSE 'negative' END AS reason
FROM window_facts WHERE is_sr AND (retail IS NULL OR retail <= 0)
