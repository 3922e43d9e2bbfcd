-- Typed order rows of every batch (time rule for the five lifecycle times).
SELECT order_id, customer_id, order_status,
  CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
  CASE WHEN regexp_matches(order_approved_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS order_approved_at,
  CASE WHEN regexp_matches(order_delivered_carrier_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_carrier_date,
  CASE WHEN regexp_matches(order_delivered_customer_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date,
  CASE WHEN regexp_matches(order_estimated_delivery_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date,
  ingestion_date AS batch_ingest_date
FROM shop_order
