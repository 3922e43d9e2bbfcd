-- Raw values that typing turns into NULL, per table, raw column and batch.
SELECT 'shop_order' AS table_name, 'order_purchase_timestamp' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT order_purchase_timestamp) AS distinct_values, min(order_purchase_timestamp) AS sample_value
FROM shop_order WHERE order_purchase_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order' AS table_name, 'order_approved_at' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT order_approved_at) AS distinct_values, min(order_approved_at) AS sample_value
FROM shop_order WHERE order_approved_at IS NOT NULL AND (CASE WHEN regexp_matches(order_approved_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order' AS table_name, 'order_delivered_carrier_date' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT order_delivered_carrier_date) AS distinct_values, min(order_delivered_carrier_date) AS sample_value
FROM shop_order WHERE order_delivered_carrier_date IS NOT NULL AND (CASE WHEN regexp_matches(order_delivered_carrier_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order' AS table_name, 'order_delivered_customer_date' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT order_delivered_customer_date) AS distinct_values, min(order_delivered_customer_date) AS sample_value
FROM shop_order WHERE order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_matches(order_delivered_customer_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order' AS table_name, 'order_estimated_delivery_date' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT order_estimated_delivery_date) AS distinct_values, min(order_estimated_delivery_date) AS sample_value
FROM shop_order WHERE order_estimated_delivery_date IS NOT NULL AND (CASE WHEN regexp_matches(order_estimated_delivery_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order_item' AS table_name, 'shipping_limit_date' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT shipping_limit_date) AS distinct_values, min(shipping_limit_date) AS sample_value
FROM shop_order_item WHERE shipping_limit_date IS NOT NULL AND (CASE WHEN regexp_matches(shipping_limit_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order_item' AS table_name, 'price' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT price) AS distinct_values, min(price) AS sample_value
FROM shop_order_item WHERE price IS NOT NULL AND (CASE WHEN regexp_matches(price, '^[+-]?\d+(\.\d{1,2})?$') THEN TRY_CAST(price AS DECIMAL(18,2)) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order_item' AS table_name, 'freight_value' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT freight_value) AS distinct_values, min(freight_value) AS sample_value
FROM shop_order_item WHERE freight_value IS NOT NULL AND (CASE WHEN regexp_matches(freight_value, '^[+-]?\d+(\.\d{1,2})?$') THEN TRY_CAST(freight_value AS DECIMAL(18,2)) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order_payment' AS table_name, 'payment_sequential' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT payment_sequential) AS distinct_values, min(payment_sequential) AS sample_value
FROM shop_order_payment WHERE payment_sequential IS NOT NULL AND (CASE WHEN regexp_matches(payment_sequential, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(payment_sequential, '^\s*([+-]?\d+)', 1) AS INTEGER) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order_payment' AS table_name, 'payment_installments' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT payment_installments) AS distinct_values, min(payment_installments) AS sample_value
FROM shop_order_payment WHERE payment_installments IS NOT NULL AND (CASE WHEN regexp_matches(payment_installments, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(payment_installments, '^\s*([+-]?\d+)', 1) AS INTEGER) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order_payment' AS table_name, 'payment_value' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT payment_value) AS distinct_values, min(payment_value) AS sample_value
FROM shop_order_payment WHERE payment_value IS NOT NULL AND (CASE WHEN regexp_matches(payment_value, '^[+-]?\d+(\.\d{1,2})?$') THEN TRY_CAST(payment_value AS DECIMAL(18,2)) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order_review' AS table_name, 'review_score' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT review_score) AS distinct_values, min(review_score) AS sample_value
FROM shop_order_review WHERE review_score IS NOT NULL AND (CASE WHEN regexp_matches(review_score, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(review_score, '^\s*([+-]?\d+)', 1) AS INTEGER) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order_review' AS table_name, 'review_creation_date' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT review_creation_date) AS distinct_values, min(review_creation_date) AS sample_value
FROM shop_order_review WHERE review_creation_date IS NOT NULL AND (CASE WHEN regexp_matches(review_creation_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_order_review' AS table_name, 'review_answer_timestamp' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT review_answer_timestamp) AS distinct_values, min(review_answer_timestamp) AS sample_value
FROM shop_order_review WHERE review_answer_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(review_answer_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_product' AS table_name, 'product_name_lenght' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT product_name_lenght) AS distinct_values, min(product_name_lenght) AS sample_value
FROM shop_product WHERE product_name_lenght IS NOT NULL AND (CASE WHEN regexp_matches(product_name_lenght, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(product_name_lenght, '^\s*([+-]?\d+)', 1) AS INTEGER) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_product' AS table_name, 'product_description_lenght' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT product_description_lenght) AS distinct_values, min(product_description_lenght) AS sample_value
FROM shop_product WHERE product_description_lenght IS NOT NULL AND (CASE WHEN regexp_matches(product_description_lenght, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(product_description_lenght, '^\s*([+-]?\d+)', 1) AS INTEGER) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_product' AS table_name, 'product_photos_qty' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT product_photos_qty) AS distinct_values, min(product_photos_qty) AS sample_value
FROM shop_product WHERE product_photos_qty IS NOT NULL AND (CASE WHEN regexp_matches(product_photos_qty, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(product_photos_qty, '^\s*([+-]?\d+)', 1) AS INTEGER) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_product' AS table_name, 'product_weight_g' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT product_weight_g) AS distinct_values, min(product_weight_g) AS sample_value
FROM shop_product WHERE product_weight_g IS NOT NULL AND (CASE WHEN product_weight_g = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(product_weight_g, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(product_weight_g AS DOUBLE) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_product' AS table_name, 'product_length_cm' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT product_length_cm) AS distinct_values, min(product_length_cm) AS sample_value
FROM shop_product WHERE product_length_cm IS NOT NULL AND (CASE WHEN product_length_cm = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(product_length_cm, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(product_length_cm AS DOUBLE) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_product' AS table_name, 'product_height_cm' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT product_height_cm) AS distinct_values, min(product_height_cm) AS sample_value
FROM shop_product WHERE product_height_cm IS NOT NULL AND (CASE WHEN product_height_cm = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(product_height_cm, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(product_height_cm AS DOUBLE) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_product' AS table_name, 'product_width_cm' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT product_width_cm) AS distinct_values, min(product_width_cm) AS sample_value
FROM shop_product WHERE product_width_cm IS NOT NULL AND (CASE WHEN product_width_cm = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(product_width_cm, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(product_width_cm AS DOUBLE) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_geolocation' AS table_name, 'geolocation_lat' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT geolocation_lat) AS distinct_values, min(geolocation_lat) AS sample_value
FROM shop_geolocation WHERE geolocation_lat IS NOT NULL AND (CASE WHEN geolocation_lat = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_matches(geolocation_lat, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(geolocation_lat AS FLOAT) END) IS NULL GROUP BY ingestion_date
UNION ALL
SELECT 'shop_geolocation' AS table_name, 'geolocation_lng' AS column_name, ingestion_date AS batch_ingest_date,
  count(*) AS rejects, count(DISTINCT geolocation_lng) AS distinct_values, min(geolocation_lng) AS sample_value
FROM shop_geolocation WHERE geolocation_lng IS NOT NULL AND (CASE WHEN geolocation_lng = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_matches(geolocation_lng, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(geolocation_lng AS FLOAT) END) IS NULL GROUP BY ingestion_date
