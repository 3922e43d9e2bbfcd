-- Distinct typed geolocation readings per batch (coordinates as floats).
SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix,
  CASE WHEN geolocation_lat = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_matches(geolocation_lat, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(geolocation_lat AS FLOAT) END AS geolocation_lat,
  CASE WHEN geolocation_lng = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_matches(geolocation_lng, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(geolocation_lng AS FLOAT) END AS geolocation_lng,
  geolocation_city AS city, geolocation_state AS state, ingestion_date AS batch_ingest_date
FROM shop_geolocation
