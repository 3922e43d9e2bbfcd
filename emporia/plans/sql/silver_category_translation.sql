-- Distinct category translation pairs per batch.
SELECT DISTINCT product_category_name, product_category_name_english, ingestion_date AS batch_ingest_date
FROM shop_category_translation
