-- Order rows with date keys and the zip of every same-batch customer row.
WITH o AS (
  SELECT order_id, customer_id, order_status, ingestion_date,
    CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS p,
    CASE WHEN regexp_matches(order_approved_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS a,
    CASE WHEN regexp_matches(order_delivered_customer_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS d
  FROM shop_order),
h AS (
  SELECT o.order_id, o.customer_id, o.order_status, CAST(year(o.p) * 10000 + month(o.p) * 100 + day(o.p) AS INTEGER) AS order_date_key, CAST(year(o.a) * 10000 + month(o.a) * 100 + day(o.a) AS INTEGER) AS approved_date_key,
    CAST(year(o.d) * 10000 + month(o.d) * 100 + day(o.d) AS INTEGER) AS delivered_date_key, c.customer_zip_code_prefix, o.ingestion_date
  FROM o LEFT JOIN shop_customer c ON c.ingestion_date = o.ingestion_date AND c.customer_id = o.customer_id)
SELECT order_id, customer_id, order_status, order_date_key, approved_date_key, delivered_date_key, customer_zip_code_prefix, ingestion_date AS batch_ingest_date FROM h
