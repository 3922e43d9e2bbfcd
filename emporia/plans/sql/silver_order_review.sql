-- Typed reviews of every batch (integer and time rules; comments as text).
SELECT review_id, order_id,
  CASE WHEN regexp_matches(review_score, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(review_score, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS review_score,
  review_comment_title, review_comment_message,
  CASE WHEN regexp_matches(review_creation_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END AS review_creation_date,
  CASE WHEN regexp_matches(review_answer_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) END AS review_answer_timestamp,
  ingestion_date AS batch_ingest_date
FROM shop_order_review
