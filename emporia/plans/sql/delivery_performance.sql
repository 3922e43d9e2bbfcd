-- Per purchase month from each order's latest state: orders, deliveries, exact mean delivery days, late deliveries.
WITH o AS (
  SELECT order_id, customer_id, order_status, ingestion_date,
    CASE WHEN regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS p,
    CASE WHEN regexp_matches(order_approved_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS a,
    CASE WHEN regexp_matches(order_delivered_carrier_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS c,
    CASE WHEN regexp_matches(order_delivered_customer_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS d,
    CASE WHEN regexp_matches(order_estimated_delivery_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$') THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS e
  FROM shop_order WHERE order_id IS NOT NULL),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC, order_status ASC NULLS LAST,
      p ASC NULLS LAST, a ASC NULLS LAST, c ASC NULLS LAST, d ASC NULLS LAST, e ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn
    FROM o) WHERE rn = 1 AND p IS NOT NULL),
m AS (
  SELECT year(p) AS year, month(p) AS month, count(*) AS orders, count(d) AS delivered_orders,
    sum(datediff('day', CAST(p AS DATE), CAST(d AS DATE))) AS s, count(d) AS n,
    count(*) FILTER (WHERE CAST(d AS DATE) > CAST(e AS DATE)) AS late_deliveries
  FROM cur GROUP BY ALL)
SELECT year, month, orders, delivered_orders,
  CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS avg_delivery_days,
  late_deliveries
FROM m
