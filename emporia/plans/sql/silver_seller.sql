-- Seller rows of every batch, all text.
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, ingestion_date AS batch_ingest_date
FROM shop_seller
