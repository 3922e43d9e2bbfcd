-- Per batch and order: most frequent type (smallest on ties), first installments, exact total.
WITH p AS (
  SELECT order_id, payment_type, ingestion_date,
    CASE WHEN regexp_matches(payment_sequential, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(payment_sequential, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS seq,
    CASE WHEN regexp_matches(payment_installments, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(payment_installments, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS inst,
    CASE WHEN regexp_matches(payment_value, '^[+-]?\d+(\.\d{1,2})?$') THEN TRY_CAST(payment_value AS DECIMAL(18,2)) END AS val
  FROM shop_order_payment),
t AS (
  SELECT ingestion_date, order_id, payment_type, count(*) AS n
  FROM p WHERE payment_type IS NOT NULL GROUP BY ALL),
best AS (
  SELECT ingestion_date, order_id, first(payment_type ORDER BY n DESC, payment_type ASC) AS payment_type
  FROM t GROUP BY ALL),
base AS (
  SELECT ingestion_date, order_id,
    first(inst ORDER BY seq ASC NULLS LAST, inst ASC NULLS LAST) AS payment_installments,
    CAST(sum(val) AS DECIMAL(18,2)) AS payment_value
  FROM p GROUP BY ALL)
SELECT base.order_id, best.payment_type, base.payment_installments, base.payment_value, base.ingestion_date AS batch_ingest_date
FROM base LEFT JOIN best
  ON base.ingestion_date = best.ingestion_date AND base.order_id IS NOT DISTINCT FROM best.order_id
