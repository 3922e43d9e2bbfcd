-- Latest state per order across batches, with first and last batch and sends.
WITH o AS (
  SELECT order_id, customer_id, order_status, ingestion_date,
    CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
    CASE WHEN regexp_matches(order_approved_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS order_approved_at,
    CASE WHEN regexp_matches(order_delivered_carrier_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_carrier_date,
    CASE WHEN regexp_matches(order_delivered_customer_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date,
    CASE WHEN regexp_matches(order_estimated_delivery_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date
  FROM shop_order WHERE order_id IS NOT NULL),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC, order_status ASC NULLS LAST,
      order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST, order_delivered_carrier_date ASC NULLS LAST,
      order_delivered_customer_date ASC NULLS LAST, order_estimated_delivery_date ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn,
    min(ingestion_date) OVER (PARTITION BY order_id) AS first_batch,
    max(ingestion_date) OVER (PARTITION BY order_id) AS last_batch,
    count(*) OVER (PARTITION BY order_id) AS sends
  FROM o)
SELECT order_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
  order_delivered_customer_date, order_estimated_delivery_date, first_batch, last_batch, sends
FROM ranked WHERE rn = 1
