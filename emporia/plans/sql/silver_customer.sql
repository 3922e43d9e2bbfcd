-- Customer rows of every batch, all text.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, ingestion_date AS batch_ingest_date
FROM shop_customer
