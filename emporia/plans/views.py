"""The five analytics views, as queries over the tables of the warehouse.

``{fact_order}``, ``{dim_time}`` and so on stand for the tables: names when a view is
stored (it then reads what they hold at the time it is queried), or DataFrames.
Money is summed exactly as decimals and rounded once, half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

Tables = dict[str, DataFrame]


def _mean(total: str, n: str) -> str:
    """Mean to two places, by whole division of hundredths, so that nothing is rounded twice; NULL without values."""
    return f"CAST(sign({total}) * ((200 * abs({total}) + {n}) DIV nullif(2 * {n}, 0)) AS DECIMAL(20, 0)) * 0.01BD"


def _money(value: str) -> str:
    return f"CAST(round({value}, 2) AS DECIMAL(38, 2))"


def _place(value: str) -> str:
    """Where a person stands in the order of a score: by value, then by id, both with NULL last."""
    return f"struct(({value}) IS NULL AS none, CAST({value} AS DECIMAL(38, 2)) AS value, customer_unique_id IS NULL AS nobody, customer_unique_id AS id)"


def _tile(score: str, value: str) -> str:
    return f"1 + coalesce(size(filter(cuts['{score}'], c -> c <= {_place(value)})), 0)"


MONTHLY_REVENUE = f"""
SELECT year, month, month_name,
  count(DISTINCT order_id) AS total_orders,
  count(DISTINCT customer_key) AS unique_customers,
  {_money("sum(price + freight_value)")} AS gross_revenue,
  CAST({_mean("sum(price + freight_value)", "count(price + freight_value)")} AS DECIMAL(38, 2)) AS avg_order_value
FROM {{fact_order}} f JOIN {{dim_time}} t ON f.order_date_key = t.date_key
WHERE order_status = 'delivered'
GROUP BY year, month, month_name
ORDER BY year, month
"""

SALES_BY_REGION = f"""
SELECT state, city, avg_lat, avg_lng,
  count(DISTINCT order_id) AS total_orders,
  {_money("sum(price + freight_value)")} AS total_revenue,
  count(DISTINCT customer_key) AS unique_customers
FROM {{fact_order}} f JOIN {{dim_location}} l ON f.customer_location_key = l.location_key
GROUP BY state, city, avg_lat, avg_lng
ORDER BY total_revenue DESC NULLS FIRST
"""

SELLER_PERFORMANCE = f"""
SELECT seller_id, city AS seller_city, state AS seller_state,
  count(DISTINCT order_id) AS total_orders,
  {_money("sum(price)")} AS total_revenue,
  CAST({_mean("sum(review_score)", "count(review_score)")} AS DECIMAL(38, 2)) AS avg_review_score,
  count(DISTINCT customer_key) AS unique_customers
FROM {{fact_order}} f JOIN {{dim_seller}} s ON f.seller_key = s.seller_key
  JOIN {{dim_location}} l ON f.seller_location_key = l.location_key
GROUP BY seller_id, city, state
"""

PRODUCT_PERFORMANCE = f"""
SELECT coalesce(product_category_name_english, 'unknown') AS category,
  count(*) AS total_items_sold,
  {_money("sum(price)")} AS total_revenue,
  CAST({_mean("sum(review_score)", "count(review_score)")} AS DECIMAL(38, 2)) AS avg_review_score,
  CAST({_mean("sum(price)", "count(price)")} AS DECIMAL(38, 2)) AS avg_price
FROM {{fact_order}} f JOIN {{dim_product}} p ON f.product_key = p.product_key
GROUP BY product_category_name_english
ORDER BY total_revenue DESC NULLS FIRST
"""

RFM_BASE = f"""
SELECT customer_unique_id,
  max(full_date) AS last_order_date,
  count(DISTINCT order_id) AS frequency,
  {_money("sum(price + freight_value)")} AS monetary
FROM {{fact_order}} f JOIN {{dim_customer}} c ON f.customer_key = c.customer_key
  JOIN {{dim_time}} t ON f.order_date_key = t.date_key
GROUP BY customer_unique_id
"""

# A score deals all persons, in its own order, into five tiles. Only the first person
# of tiles 2 to 5 is searched for: evenly chosen persons split each order into some
# hundred ranges, the ranges are counted, and only those with a tile's first person are
# ranked. Every person is then compared with these four. No step gathers all persons.
# The bounds (three rows) and the ranges (some hundred) are sent to every task, whatever
# size is estimated for them, so that persons aren't moved by score.
CUSTOMER_RFM = f"""
WITH persons AS (SELECT * FROM {{persons}}),
placed AS (
  SELECT inline(array(
    struct('r' AS score, {_place("-unix_date(last_order_date)")} AS place),
    struct('f' AS score, {_place("-frequency")} AS place),
    struct('m' AS score, {_place("-monetary")} AS place)))
  FROM persons
),
ranges AS (
  SELECT score, sort_array(collect_list(place)) AS bounds
  FROM (SELECT score, min_by(place, xxhash64(place.id)) AS place FROM placed GROUP BY score, pmod(hash(place.id), 256))
  GROUP BY score
),
ranged AS (
  SELECT /*+ BROADCAST(r) */ p.score, place, coalesce(size(filter(bounds, b -> b < place)), 0) AS part
  FROM placed p LEFT JOIN ranges r ON p.score = r.score
),
counted AS (
  SELECT score, part, n, sum(n) OVER (PARTITION BY score) AS total,
    coalesce(sum(n) OVER (PARTITION BY score ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM (SELECT score, part, count(*) AS n FROM ranged GROUP BY score, part)
),
firsts AS (
  SELECT score, part, before, filter(transform(sequence(1, 4), i -> i * (total DIV 5) + least(i, total % 5) + 1), k -> k > before AND k <= before + n) AS ranks FROM counted
),
cuts AS (
  SELECT score, sort_array(collect_list(place)) AS places
  FROM (
    SELECT /*+ BROADCAST(f) */ r.score, place, ranks, before + row_number() OVER (PARTITION BY r.score, r.part ORDER BY place) AS place_number
    FROM ranged r JOIN firsts f ON r.score = f.score AND r.part = f.part
    WHERE size(ranks) > 0)
  WHERE array_contains(ranks, place_number) GROUP BY score
),
all_cuts AS (SELECT map_from_entries(collect_list(struct(score, places))) AS of FROM cuts),
scored AS (
  SELECT customer_unique_id, last_order_date, datediff({{as_of}}, last_order_date) AS recency_days, frequency, monetary,
    {_tile("r", "-unix_date(last_order_date)")} AS r_score, {_tile("f", "-frequency")} AS f_score, {_tile("m", "-monetary")} AS m_score
  FROM (SELECT *, (SELECT of FROM all_cuts) AS cuts FROM persons)
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_segment FROM scored
"""

VIEWS = {
    "monthly_revenue": MONTHLY_REVENUE,
    "sales_by_region": SALES_BY_REGION,
    "seller_performance": SELLER_PERFORMANCE,
    "product_performance": PRODUCT_PERFORMANCE,
    "customer_rfm": CUSTOMER_RFM,
}


def _date(as_of: dt.date | str | None) -> str:
    return f"DATE'{dt.date.fromisoformat(str(as_of))}'" if as_of else "current_date()"


def over_names(text: str, database: str, as_of: dt.date | str | None = None) -> str:
    """A view's query over the named tables of a database."""
    names = {name: f"{database}.{name}" for name in ("fact_order", "dim_time", "dim_location", "dim_customer", "dim_seller", "dim_product")}
    return text.format(as_of=_date(as_of), persons=f"({RFM_BASE.format(**names)})", **names)


def over_tables(text: str, tables: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """A view's rows over the given tables (for the RFM scores, ``persons`` holds the rows of ``RFM_BASE``)."""
    used = {name: df for name, df in tables.items() if f"{{{name}}}" in text}
    return next(iter(used.values())).sparkSession.sql(text.replace("{as_of}", _date(as_of)), **used)
