-- Rows, distinct rows, repeats and ids per raw table and batch.
SELECT 'shop_order' AS table_name, a.ingestion_date AS batch_ingest_date, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows, a.ids AS distinct_ids, a.nulls AS null_ids
FROM (SELECT ingestion_date, count(*) AS n, count(DISTINCT order_id) AS ids, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM shop_order GROUP BY ALL) a
JOIN (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM shop_order) GROUP BY ALL) d ON a.ingestion_date = d.ingestion_date
UNION ALL
SELECT 'shop_order_item' AS table_name, a.ingestion_date AS batch_ingest_date, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows, a.ids AS distinct_ids, a.nulls AS null_ids
FROM (SELECT ingestion_date, count(*) AS n, count(DISTINCT order_id) AS ids, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM shop_order_item GROUP BY ALL) a
JOIN (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM shop_order_item) GROUP BY ALL) d ON a.ingestion_date = d.ingestion_date
UNION ALL
SELECT 'shop_order_payment' AS table_name, a.ingestion_date AS batch_ingest_date, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows, a.ids AS distinct_ids, a.nulls AS null_ids
FROM (SELECT ingestion_date, count(*) AS n, count(DISTINCT order_id) AS ids, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM shop_order_payment GROUP BY ALL) a
JOIN (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM shop_order_payment) GROUP BY ALL) d ON a.ingestion_date = d.ingestion_date
UNION ALL
SELECT 'shop_order_review' AS table_name, a.ingestion_date AS batch_ingest_date, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows, a.ids AS distinct_ids, a.nulls AS null_ids
FROM (SELECT ingestion_date, count(*) AS n, count(DISTINCT review_id) AS ids, count(*) FILTER (WHERE review_id IS NULL) AS nulls FROM shop_order_review GROUP BY ALL) a
JOIN (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM shop_order_review) GROUP BY ALL) d ON a.ingestion_date = d.ingestion_date
UNION ALL
SELECT 'shop_customer' AS table_name, a.ingestion_date AS batch_ingest_date, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows, a.ids AS distinct_ids, a.nulls AS null_ids
FROM (SELECT ingestion_date, count(*) AS n, count(DISTINCT customer_id) AS ids, count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM shop_customer GROUP BY ALL) a
JOIN (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM shop_customer) GROUP BY ALL) d ON a.ingestion_date = d.ingestion_date
UNION ALL
SELECT 'shop_seller' AS table_name, a.ingestion_date AS batch_ingest_date, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows, a.ids AS distinct_ids, a.nulls AS null_ids
FROM (SELECT ingestion_date, count(*) AS n, count(DISTINCT seller_id) AS ids, count(*) FILTER (WHERE seller_id IS NULL) AS nulls FROM shop_seller GROUP BY ALL) a
JOIN (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM shop_seller) GROUP BY ALL) d ON a.ingestion_date = d.ingestion_date
UNION ALL
SELECT 'shop_product' AS table_name, a.ingestion_date AS batch_ingest_date, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows, a.ids AS distinct_ids, a.nulls AS null_ids
FROM (SELECT ingestion_date, count(*) AS n, count(DISTINCT product_id) AS ids, count(*) FILTER (WHERE product_id IS NULL) AS nulls FROM shop_product GROUP BY ALL) a
JOIN (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM shop_product) GROUP BY ALL) d ON a.ingestion_date = d.ingestion_date
UNION ALL
SELECT 'shop_geolocation' AS table_name, a.ingestion_date AS batch_ingest_date, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows, a.ids AS distinct_ids, a.nulls AS null_ids
FROM (SELECT ingestion_date, count(*) AS n, count(DISTINCT geolocation_zip_code_prefix) AS ids, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS nulls FROM shop_geolocation GROUP BY ALL) a
JOIN (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM shop_geolocation) GROUP BY ALL) d ON a.ingestion_date = d.ingestion_date
UNION ALL
SELECT 'shop_category_translation' AS table_name, a.ingestion_date AS batch_ingest_date, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows, a.ids AS distinct_ids, a.nulls AS null_ids
FROM (SELECT ingestion_date, count(*) AS n, count(DISTINCT product_category_name) AS ids, count(*) FILTER (WHERE product_category_name IS NULL) AS nulls FROM shop_category_translation GROUP BY ALL) a
JOIN (SELECT ingestion_date, count(*) AS n FROM (SELECT DISTINCT * FROM shop_category_translation) GROUP BY ALL) d ON a.ingestion_date = d.ingestion_date
