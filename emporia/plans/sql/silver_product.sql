-- Typed products of every batch (integer and number rules, one column renamed).
SELECT product_id, product_category_name,
  CASE WHEN regexp_matches(product_name_lenght, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(product_name_lenght, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS product_name_lenght,
  CASE WHEN regexp_matches(product_description_lenght, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(product_description_lenght, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS product_description_length,
  CASE WHEN regexp_matches(product_photos_qty, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(product_photos_qty, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS product_photos_qty,
  CASE WHEN product_weight_g = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(product_weight_g, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(product_weight_g AS DOUBLE) END AS product_weight_g,
  CASE WHEN product_length_cm = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(product_length_cm, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(product_length_cm AS DOUBLE) END AS product_length_cm,
  CASE WHEN product_height_cm = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(product_height_cm, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(product_height_cm AS DOUBLE) END AS product_height_cm,
  CASE WHEN product_width_cm = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_matches(product_width_cm, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(product_width_cm AS DOUBLE) END AS product_width_cm,
  ingestion_date AS batch_ingest_date
FROM shop_product
