-- Per batch and order: mean non-NULL score rounded half away from zero to one place.
WITH r AS (
  SELECT order_id, ingestion_date,
    CASE WHEN regexp_matches(review_score, '^\s*[+-]?\d+(\.\d+)?\s*$') THEN TRY_CAST(regexp_extract(review_score, '^\s*([+-]?\d+)', 1) AS INTEGER) END AS score
  FROM shop_order_review),
a AS (SELECT ingestion_date, order_id, sum(score) AS s, count(score) AS n FROM r GROUP BY ALL)
SELECT order_id,
  CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((20 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) / 10 AS DECIMAL(11,1)) END AS review_score,
  ingestion_date AS batch_ingest_date
FROM a
