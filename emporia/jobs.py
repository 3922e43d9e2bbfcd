"""Jobs: one function per published result, each taking (spark, raw_dir).

``raw_dir`` is a folder with one Parquet table per raw entity
(``shop_<entity>.parquet``, text columns plus ``ingestion_date``). Every job
reads the whole tables; warehouse-based jobs share one replayed warehouse
per session and folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans import affinity, history, review_risk, unloaded
from emporia.plans import analytics as A
from emporia.plans import gold as G
from emporia.plans import warehouse as W
from emporia.plans import profile as P
from emporia.plans import quality as Q
from emporia.plans import stages as S
from emporia.plans.layers import Layers
from emporia.plans.published import load, profile, show
from emporia.sources import layers as LS
from emporia.schemas import BATCH_COL


def _layers(spark: SparkSession, raw_dir: str) -> Layers:
    return Layers.of(spark, raw_dir)


# ---- silver -----------------------------------------------------------------


def _silver_job(entity: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return _layers(spark, raw_dir).silver(entity)

    job.__name__ = f"silver_{entity}"
    job.__doc__ = f"Silver {entity}: typed rows of every batch."
    return job


silver_order = _silver_job("order")
silver_order_item = _silver_job("order_item")
silver_order_payment = _silver_job("order_payment")
silver_order_review = _silver_job("order_review")
silver_customer = _silver_job("customer")
silver_seller = _silver_job("seller")
silver_product = _silver_job("product")
silver_geolocation = _silver_job("geolocation")
silver_category_translation = _silver_job("category_translation")


# ---- gold -------------------------------------------------------------------


def dim_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One location per batch and zip: smallest (city, state) and mean coordinates."""
    return _layers(spark, raw_dir).dim_location()


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One account per batch and customer_id with its person id and zip."""
    return _layers(spark, raw_dir).dim_customer()


def dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One seller per batch with its smallest zip."""
    return _layers(spark, raw_dir).dim_seller()


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One product per batch with its English category or 'unknown'."""
    return _layers(spark, raw_dir).dim_product()


def dim_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sparse calendar per batch: purchase, approval and delivery dates."""
    return _layers(spark, raw_dir).dim_time()


def date_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """yyyyMMdd keys of every order row's purchase, approval and delivery."""
    return G.date_keys(_layers(spark, raw_dir).silver("order"))


def payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per batch and order: main payment type, installments and total paid."""
    return G.payment_rollup(_layers(spark, raw_dir).silver("order_payment"))


def review_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per batch and order: mean review score to one decimal."""
    return G.review_rollup(_layers(spark, raw_dir).silver("order_review"))


def order_header(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order rows with date keys and the zip of each same-batch customer row."""
    layers = _layers(spark, raw_dir)
    return G.order_header(layers.silver("order"), layers.silver("customer"))


def fact_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold order-item fact of every batch."""
    return _layers(spark, raw_dir).fact_order()


def nan_to_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """dim_product of every batch with NaN measures turned into NULL."""
    gold = W.GoldBatches(dims={"dim_product": dim_product(spark, raw_dir), "dim_location": dim_location(spark, raw_dir)}, fact_order=None, batches=None)
    return gold.cleaned().dims["dim_product"]


# ---- warehouse --------------------------------------------------------------


def _warehouse(spark: SparkSession, raw_dir: str) -> W.Warehouse:
    return _layers(spark, raw_dir).warehouse


def _tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    wh = _warehouse(spark, raw_dir)
    t = dict(wh.tables)
    t["fact_order"] = W.fact_with_keys(wh)
    return t


def warehouse_replay(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Final fact after loading every batch date in order, with natural ids.

    With ``root``, the warehouse is published there, and a later call goes on
    from the last published date.
    """
    if root:
        return W.fact_with_ids(load(spark, S.replay(spark, raw_dir, root)))
    return W.fact_with_ids(_warehouse(spark, raw_dir))


def warehouse_tables(spark: SparkSession, raw_dir: str, database: str = "default") -> DataFrame:
    """Publish the warehouse as six named tables, and profile their columns."""
    show(spark, _layers(spark, raw_dir).version, database)
    return profile(spark, database)


def surrogate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every surrogate key with its natural key and the batch that created it."""
    return W.key_table(_warehouse(spark, raw_dir))


def upsert_dim_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Warehouse locations after merging every accepted batch."""
    return _tables(spark, raw_dir)["dim_location"]


def upsert_dim_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Warehouse calendar after merging every accepted batch."""
    return _tables(spark, raw_dir)["dim_time"]


def upsert_dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Warehouse products after merging every accepted batch."""
    return _tables(spark, raw_dir)["dim_product"].drop("created_at")


def upsert_dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Warehouse accounts after merging every accepted batch."""
    return _tables(spark, raw_dir)["dim_customer"]


def upsert_dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Warehouse sellers after merging every accepted batch."""
    return _tables(spark, raw_dir)["dim_seller"]


def upsert_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Warehouse order-item fact with surrogate keys."""
    return _tables(spark, raw_dir)["fact_order"]


def resolve_fact_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every batch's fact rows with the keys known when that batch loads."""
    layers = _layers(spark, raw_dir)
    rows = W.resolve_every_batch(layers.gold, layers.warehouse)
    return rows.select(*W.RESOLVED_COLUMNS, BATCH_COL)


def dedupe_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One resolved row per batch and order item."""
    layers = _layers(spark, raw_dir)
    rows = W.resolve_every_batch(layers.gold, layers.warehouse)
    return W.dedupe(rows).select(*W.RESOLVED_COLUMNS, BATCH_COL)


def constraint_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule violations of every batch's merge; any row rejects the batch."""
    return _warehouse(spark, raw_dir).violations


# ---- analytics --------------------------------------------------------------


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered revenue, orders and accounts per purchase month."""
    return A.monthly_revenue(_tables(spark, raw_dir))


def monthly_revenue_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """monthly_revenue with estimated distinct counts."""
    return A.monthly_revenue_approx(_tables(spark, raw_dir))


def sales_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, orders and accounts per customer location."""
    return A.sales_by_region(_tables(spark, raw_dir))


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue, mean review and accounts per seller and location."""
    return A.seller_performance(_tables(spark, raw_dir))


def product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items, revenue, mean review and mean price per English category."""
    return A.product_performance(_tables(spark, raw_dir))


def rfm_base(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person: last purchase date, distinct orders, total spend."""
    return A.rfm_base(_tables(spark, raw_dir))


def customer_rfm(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per person: recency, frequency and monetary quintiles and segment."""
    return A.customer_rfm(A.rfm_base(_tables(spark, raw_dir)), as_of)


def rfm_segment_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons, orders and spend per RFM segment."""
    return A.rfm_segment_counts(customer_rfm(spark, raw_dir))


def rfm_approx_quintiles(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Approximate quintile cut points of recency, frequency and spend."""
    base = A.rfm_base(_tables(spark, raw_dir))
    as_of = as_of or dt.date.today()
    base = base.withColumn("recency_days", F.datediff(F.lit(str(as_of)).cast("date"), F.col("last_order_date")))
    return A.rfm_approx_quintiles(base)


def monthly_payments_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Money paid per purchase month and payment type, each order once."""
    return A.monthly_payments_by_type(_tables(spark, raw_dir))


def category_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered revenue per purchase month and English category."""
    return A.category_monthly_revenue(_tables(spark, raw_dir))


def seller_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, orders, items and accounts per seller and purchase month."""
    return A.seller_monthly_revenue(_tables(spark, raw_dir))


# ---- quality ----------------------------------------------------------------



def _check_report(spark: SparkSession, raw_dir: str, run) -> DataFrame:
    tables = _tables(spark, raw_dir)
    return Q.report(spark, run(lambda name: tables[name]))


def dq_row_counts(spark: SparkSession, raw_dir: str, floor: int = Q.DEFAULT_FLOOR) -> DataFrame:
    """Row-count checks of the warehouse tables and the fact volume floor."""
    return _check_report(spark, raw_dir, lambda t: Q.row_count_results(t, floor))


def dq_null_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows missing a customer, product, seller or order-date key."""
    return _check_report(spark, raw_dir, Q.null_key_results)


def dq_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact location and order-date keys without a dimension row."""
    return _check_report(spark, raw_dir, Q.orphan_results)


def dq_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Negative prices or freight and review scores outside 1 to 5."""
    return _check_report(spark, raw_dir, Q.range_results)


def dq_report(spark: SparkSession, raw_dir: str, floor: int = Q.DEFAULT_FLOOR, fail: bool = False) -> DataFrame:
    """All seventeen checks; with ``fail`` raise ChecksFailed if any fails."""
    tables = _tables(spark, raw_dir)
    rows = Q.all_results(lambda name: tables[name], floor)
    if fail:
        Q.gate(rows)
    return Q.report(spark, rows)


# ---- profiling ----------------------------------------------------------------


def current_order_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest known state of every order, with its first and last batch and sends."""
    return P.current_order_status(_layers(spark, raw_dir).silver("order"))


def batch_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, distinct rows, repeats and ids per raw table and batch."""
    from emporia.schemas import ENTITIES
    from emporia.sources.raw import read_raw

    frames = [P.batch_profile(read_raw(spark, raw_dir, e), spec.raw_table) for e, spec in ENTITIES.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_schema_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing and extra columns of every raw table and batch."""
    from emporia.schemas import ENTITIES
    from emporia.sources.raw import read_raw

    frames = [P.schema_validation(read_raw(spark, raw_dir, e), e) for e in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def silver_cast_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw values that silver typing turned into NULL, per table, column and batch."""
    return S.cast_reject_reports(spark, raw_dir)


def lineage_stamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order rows stamped with their batch date and the load time."""
    from emporia.sources.raw import read_raw

    return P.lineage_stamp(read_raw(spark, raw_dir, "order"))


# ---- layer storage --------------------------------------------------------------


def partition_replace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write every payment batch, rerun the first date, empty-rerun the
    second, and read the whole folder back."""
    from emporia.sources.raw import read_raw_batches

    root = LS.new_folder(spark, "partition-replace")
    rows = read_raw_batches(spark, raw_dir, "order_payment")
    LS.write_batches(rows, root)
    d1, d2 = LS.dates_of(rows)[:2]
    LS.write_batches(rows.where(F.col(BATCH_COL) == F.lit(d1)), root)
    LS.write_partition(rows.limit(0), root, d2)
    return LS.read_layer(spark, root)


def partition_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write every payment batch, then read each date by its own path."""
    from emporia.sources.raw import read_raw_batches

    root = LS.new_folder(spark, "partition-scan")
    rows = read_raw_batches(spark, raw_dir, "order_payment")
    LS.write_batches(rows, root)
    return LS.read_partitions(spark, root, LS.dates_of(rows))


def snapshot_replace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshot dim_product of the first catalog batch, then replace it with
    the latest one's."""
    products = dim_product(spark, raw_dir)
    dates = LS.dates_of(_layers(spark, raw_dir).raw("product"))
    path = LS.new_folder(spark, "dim-product-snapshot")
    for d in (dates[0], dates[-1]):
        LS.replace_snapshot(products.where(F.col(BATCH_COL) == F.lit(d)).drop(BATCH_COL), path)
    return spark.read.parquet(path)


# ---- stages ------------------------------------------------------------------------


def bronze_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Copy every raw batch into a fresh bronze layer; rows written per entity and date."""
    return S.bronze_ingest(spark, raw_dir, LS.new_folder(spark, "bronze"))


def silver_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bronze then silver for every batch; rows written and cast failures per entity and date."""
    root = LS.new_folder(spark, "layers")
    S.bronze_ingest(spark, raw_dir, f"{root}/bronze")
    return S.silver_batch(spark, f"{root}/bronze", f"{root}/silver")


def gold_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold tables of every batch; rows per table and date."""
    return S.gold_batch(_layers(spark, raw_dir), LS.new_folder(spark, "gold"))


def warehouse_load(spark: SparkSession, raw_dir: str, date=None) -> DataFrame:
    """Merge one batch (default the latest) onto the replay of earlier dates."""
    layers = _layers(spark, raw_dir)
    day = dt.date.fromisoformat(LS.validate_date(date)) if date else layers.batches.agg(F.max(BATCH_COL)).collect()[0][0]
    return S.load_report(S.load_date(layers, day))


def refresh_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the five analytics views over the warehouse; rows per view."""
    return S.refresh_views(spark, _layers(spark, raw_dir).version)


def daily_run(spark: SparkSession, raw_dir: str, date=None, floor: int = Q.DEFAULT_FLOOR, fail: bool = False) -> DataFrame:
    """The scheduled day (default the latest batch) end to end."""
    layers = _layers(spark, raw_dir)
    day = date or layers.batches.agg(F.max(BATCH_COL)).collect()[0][0].isoformat()
    return S.daily_run(spark, raw_dir, LS.new_folder(spark, "daily"), day, floor, fail)


def batch_acceptance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every batch date with whether the replay kept it and its rule violations."""
    wh = _warehouse(spark, raw_dir)
    per_batch = wh.violations.groupBy(BATCH_COL).agg(F.sum("violations").alias("violations"))
    return wh.acceptance.join(per_batch, BATCH_COL, "left").select(
        BATCH_COL, "accepted", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, deliveries, mean delivery days and late deliveries per purchase month."""
    return A.delivery_performance(current_order_status(spark, raw_dir))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons per first-purchase month and how many order again in each later month."""
    return A.customer_cohort_retention(_tables(spark, raw_dir))


def product_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of products bought together, with how much more often than by chance."""
    return affinity.product_affinity(_tables(spark, raw_dir))


def dimension_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every value that the dimensions ever held, with its period."""
    layers = _layers(spark, raw_dir)
    return history.dimension_history(layers.gold, layers.warehouse.acceptance)


def unloaded_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order items that were sent but aren't in the warehouse, with the step that stopped them."""
    layers = _layers(spark, raw_dir)
    return unloaded.unloaded_items(layers.silver("order"), layers.silver("order_item"), layers.gold, layers.warehouse)


def low_review_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per delivered order: whether its review is low, and how likely that was."""
    layers = _layers(spark, raw_dir)
    return review_risk.low_review_risk(current_order_status(spark, raw_dir), layers.silver("order_item"), review_rollup(spark, raw_dir))
