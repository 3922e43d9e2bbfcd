-- One seller per batch with its smallest zip.
SELECT seller_id, min(seller_zip_code_prefix) AS zip_code_prefix, ingestion_date AS batch_ingest_date
FROM shop_seller WHERE seller_id IS NOT NULL
GROUP BY ingestion_date, seller_id
