-- Typed payments of every batch (integer and money rules).
SELECT order_id,
  CASE WHEN regexp_matches(payment_sequential, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(payment_sequential, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS payment_sequential,
  payment_type,
  CASE WHEN regexp_matches(payment_installments, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(payment_installments, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS payment_installments,
  CASE WHEN regexp_matches(payment_value, '^[+-]?\d+(\.\d{1,2})?$') THEN TRY_CAST(payment_value AS DECIMAL(18,2)) END AS payment_value,
  ingestion_date AS batch_ingest_date
FROM shop_order_payment
