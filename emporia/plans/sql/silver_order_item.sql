-- Typed order items of every batch (time and money rules).
SELECT order_id, order_item_id, product_id, seller_id,
  CASE WHEN regexp_matches(shipping_limit_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) END AS shipping_limit_date,
  CASE WHEN regexp_matches(price, '^[+-]?\d+(\.\d{1,2})?$') THEN TRY_CAST(price AS DECIMAL(18,2)) END AS price,
  CASE WHEN regexp_matches(freight_value, '^[+-]?\d+(\.\d{1,2})?$') THEN TRY_CAST(freight_value AS DECIMAL(18,2)) END AS freight_value,
  ingestion_date AS batch_ingest_date
FROM shop_order_item
