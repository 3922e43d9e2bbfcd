-- Gold order-item fact of every batch: header, items, seller zips, payment and review rollups, invalid rows removed.
WITH o AS (
  SELECT order_id, customer_id, order_status, ingestion_date,
    CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS p,
    CASE WHEN regexp_matches(order_approved_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS a,
    CASE WHEN regexp_matches(order_delivered_customer_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS d
  FROM shop_order),
h AS (
  SELECT o.order_id, o.customer_id, o.order_status, CAST(year(o.p) * 10000 + month(o.p) * 100 + day(o.p) AS INTEGER) AS order_date_key, CAST(year(o.a) * 10000 + month(o.a) * 100 + day(o.a) AS INTEGER) AS approved_date_key,
    CAST(year(o.d) * 10000 + month(o.d) * 100 + day(o.d) AS INTEGER) AS delivered_date_key, c.customer_zip_code_prefix, o.ingestion_date
  FROM o LEFT JOIN shop_customer c ON c.ingestion_date = o.ingestion_date AND c.customer_id = o.customer_id),
i AS (
  SELECT order_id, CASE WHEN regexp_matches(order_item_id, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(order_item_id, '^\s*([+-]?\d+)', 1) AS BIGINT) END AS order_item_id, product_id, seller_id,
    CASE WHEN regexp_matches(price, '^[+-]?\d+(\.\d{1,2})?$') THEN TRY_CAST(price AS DECIMAL(18,2)) END AS price, CASE WHEN regexp_matches(freight_value, '^[+-]?\d+(\.\d{1,2})?$') THEN TRY_CAST(freight_value AS DECIMAL(18,2)) END AS freight_value, ingestion_date
  FROM shop_order_item),
pr AS (WITH p AS (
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
  ON base.ingestion_date = best.ingestion_date AND base.order_id IS NOT DISTINCT FROM best.order_id),
rr AS (WITH r AS (
  SELECT order_id, ingestion_date,
    CASE WHEN regexp_matches(review_score, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(review_score, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS score
  FROM shop_order_review),
a AS (SELECT ingestion_date, order_id, sum(score) AS s, count(score) AS n FROM r GROUP BY ALL)
SELECT order_id,
  CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((20 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) / 10 AS DECIMAL(11,1)) END AS review_score,
  ingestion_date AS batch_ingest_date
FROM a)
SELECT h.order_id, i.order_item_id, h.customer_id, i.seller_id, i.product_id, h.customer_zip_code_prefix, s.seller_zip_code_prefix,
  h.order_date_key, h.approved_date_key, h.delivered_date_key, i.price, i.freight_value,
  pr.payment_type, pr.payment_installments, pr.payment_value, rr.review_score, h.order_status, h.ingestion_date AS batch_ingest_date
FROM h
JOIN i ON i.ingestion_date = h.ingestion_date AND i.order_id = h.order_id
LEFT JOIN shop_seller s ON s.ingestion_date = i.ingestion_date AND s.seller_id = i.seller_id
LEFT JOIN pr ON pr.batch_ingest_date = h.ingestion_date AND pr.order_id = h.order_id
LEFT JOIN rr ON rr.batch_ingest_date = h.ingestion_date AND rr.order_id = h.order_id
WHERE h.order_id IS NOT NULL AND h.customer_id IS NOT NULL AND i.product_id IS NOT NULL AND i.seller_id IS NOT NULL
  AND i.price >= 0 AND i.freight_value >= 0
