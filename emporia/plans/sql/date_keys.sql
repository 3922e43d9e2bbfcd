-- yyyyMMdd keys of each order row's purchase, approval and delivery times.
WITH o AS (
  SELECT order_id,
    CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS p,
    CASE WHEN regexp_matches(order_approved_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS a,
    CASE WHEN regexp_matches(order_delivered_customer_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS d,
    ingestion_date
  FROM shop_order)
SELECT order_id,
  CAST(year(p) * 10000 + month(p) * 100 + day(p) AS INTEGER) AS order_date_key,
  CAST(year(a) * 10000 + month(a) * 100 + day(a) AS INTEGER) AS approved_date_key,
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS delivered_date_key,
  ingestion_date AS batch_ingest_date
FROM o
