-- One account per batch and customer_id: first by person id, then zip.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix, ingestion_date AS batch_ingest_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY ingestion_date, customer_id
      ORDER BY customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST) AS rn
  FROM shop_customer WHERE customer_id IS NOT NULL)
WHERE rn = 1
