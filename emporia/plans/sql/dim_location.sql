-- One location per batch and zip: smallest (city, state), mean coordinates of distinct readings.
WITH g AS (
  SELECT DISTINCT geolocation_zip_code_prefix AS zip,
    CASE WHEN geolocation_lat = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_matches(geolocation_lat, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(geolocation_lat AS FLOAT) END AS lat,
    CASE WHEN geolocation_lng = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_matches(geolocation_lng, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(geolocation_lng AS FLOAT) END AS lng,
    geolocation_city AS city, geolocation_state AS state, ingestion_date
  FROM shop_geolocation)
SELECT zip AS zip_code_prefix,
  first(city ORDER BY city ASC NULLS LAST, state ASC NULLS LAST) AS city,
  first(state ORDER BY city ASC NULLS LAST, state ASC NULLS LAST) AS state,
  round(avg(CAST(lat AS DOUBLE)), 6) AS avg_lat,
  round(avg(CAST(lng AS DOUBLE)), 6) AS avg_lng,
  ingestion_date AS batch_ingest_date
FROM g WHERE zip IS NOT NULL
GROUP BY ingestion_date, zip
