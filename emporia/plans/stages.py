"""Batch stages: bronze, silver and gold writes, the warehouse load, views
and the daily run that chains them for one date.

Each stage takes explicit folders. Writes replace only the partitions of the
dates they load, so rerunning a date (also after a stop) gives the same
layers; other dates are untouched.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from emporia.plans import quality as Q
from emporia.plans import views as V
from emporia.plans.gold import FACT_COLUMNS
from emporia.plans.layers import Layers
from emporia.plans.loading import LoadResult, load_batch
from emporia.plans.profile import cast_reject_report, lineage_stamp
from emporia.plans.published import Version, last_before, load, publish, replace_views, show, versions
from emporia.plans.silver import cast_rejects, conform
from emporia.plans.warehouse import GoldBatches, build_warehouse, fact_with_keys
from emporia.schemas import BATCH_COL, ENTITIES, ENTITY_ORDER, WAREHOUSE_TABLES, resolve_entities
from emporia.session import materialize, stored
from emporia.sources.csv import read_csv_batches
from emporia.sources.layers import dates_of, exists, read_layer, replace_snapshot, validate_date, write_batches
from emporia.sources.raw import raw_path, read_raw_batches

log = logging.getLogger("emporia")
B = BATCH_COL
GOLD_TABLES = ["dim_location", "dim_customer", "dim_seller", "dim_product", "dim_time", "fact_order"]


def _union(frames: list[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- bronze ------------------------------------------------------------------


Reader = Callable[[str], DataFrame | None]


def _ingest(spark: SparkSession, read: Reader, bronze_root: str, dates, only: list[str] | str | None) -> dict[str, DataFrame]:
    """Write the batches that ``read(entity)`` returns (None: nothing there) into bronze; returns the partitions written, read back."""
    names = [n.strip().removeprefix("shop_") for n in (only.split(",") if isinstance(only, str) else only or ENTITY_ORDER)]
    unknown = [n for n in names if n not in ENTITIES]
    if unknown:
        raise ValueError(f"unknown entities: {unknown}")
    wanted = None if dates is None else [dt.date.fromisoformat(validate_date(d)) for d in dates]
    stamp, written = F.current_timestamp(), {}
    for entity in names:
        raw = read(entity)
        if raw is None:
            log.warning("no raw data for %s; skipped", entity)
            continue
        if wanted is not None:
            raw = raw.where(F.col(B).isin(wanted))
        found = dates_of(raw)
        for d in set(wanted or []).difference(found):
            log.warning("no %s rows on %s; partition left as it was", entity, d)
        if found:
            text = [F.col(f"`{c}`").cast("string").alias(c) for c in raw.columns if c != B]
            stamped = lineage_stamp(raw.select(*text, B), stamp)
            written[entity] = _replace(stamped, os.path.join(bronze_root, entity), found)
    return written


def _replace(rows: DataFrame, folder: str, dates: list[dt.date], empty_dates=()) -> DataFrame:
    """Write batches into a layer, and read those of ``dates`` back."""
    write_batches(rows, folder, empty_dates)
    return read_layer(rows.sparkSession, folder, rows.schema).where(F.col(B).isin(dates))


def bronze_ingest(spark: SparkSession, raw_dir: str, bronze_root: str, dates=None, only: list[str] | str | None = None) -> DataFrame:
    """Copy raw batches into bronze: all text, lineage stamped, one partition
    per date. Unknown entity names fail before any write; a missing entity
    is skipped with a warning. Returns (entity, batch_ingest_date, rows_written).
    """
    read = lambda entity: read_raw_batches(spark, raw_dir, entity) if exists(spark, raw_path(raw_dir, entity)) else None
    counts = [
        rows.groupBy(B).agg(F.count("*").alias("rows_written")).select(F.lit(entity).alias("entity"), B, "rows_written")
        for entity, rows in _ingest(spark, read, bronze_root, dates, only).items()
    ]
    return _union(counts, "entity string, batch_ingest_date date, rows_written bigint", spark)


def csv_to_bronze(spark: SparkSession, csv_root: str, bronze_root: str, dates=None, only: list[str] | str | None = None) -> DataFrame:
    """``bronze_ingest`` from CSV batch folders, ``<csv_root>/<entity>/ingestion_date=yyyy-MM-dd``.

    Returns control totals of each partition, counted after it was written:
    ``rows_written``, ``filled_cells`` (CSV cells that are not empty) and
    ``characters`` (code points in them). They are the same however a batch is
    spread over files, and can be held against the sender's own.
    """

    def read(entity: str) -> DataFrame | None:
        folder = os.path.join(csv_root, entity)
        return read_csv_batches(spark, folder, ENTITIES[entity].line_breaks) if exists(spark, folder) else None

    totals = []
    for entity, rows in _ingest(spark, read, bronze_root, dates, only).items():
        sizes = [F.coalesce(F.char_length(f"`{c}`"), F.lit(0)) for c in rows.columns if c not in (B, "processed_at")]
        filled, characters = reduce(Column.__add__, [(n > 0).cast("long") for n in sizes]), reduce(Column.__add__, [n.cast("long") for n in sizes])
        counted = rows.groupBy(B).agg(F.count("*").alias("rows_written"), F.sum(filled).alias("filled_cells"), F.sum(characters).alias("characters"))
        totals.append(counted.select(F.lit(entity).alias("entity"), "*"))
    return _union(totals, "entity string, batch_ingest_date date, rows_written bigint, filled_cells bigint, characters bigint", spark)


# ---- silver ------------------------------------------------------------------


def silver_batch(
    spark: SparkSession, bronze_root: str, silver_root: str, dates=None, only: list[str] | str | None = None
) -> DataFrame:
    """Type bronze batches into silver by the entity specs.

    Rejected raw values are written beside silver (``rejects/<entity>``).
    The first entity that fails stops the job. Returns (entity,
    batch_ingest_date, rows_written, cast_failures).
    """
    entities = resolve_entities(only)
    if not entities:
        log.warning("no known entity in %r; nothing to do", only)
    date_list = [validate_date(d) for d in dates] if dates is not None else None
    stamp = F.current_timestamp()
    results = []
    for entity in entities:
        folder = os.path.join(bronze_root, entity)
        try:
            bronze = read_layer(spark, folder)
        except AnalysisException:
            log.warning("no bronze data for %s; skipped", entity)
            continue
        if date_list is not None:
            bronze = bronze.where(F.col(B).isin([F.lit(d).cast("date") for d in date_list]))
        if bronze.isEmpty():
            log.warning("no bronze rows for %s on the requested dates; skipped", entity)
            continue
        found = dates_of(bronze)
        typed = _replace(conform(bronze, ENTITIES[entity]).withColumn("processed_at", stamp), os.path.join(silver_root, entity), found)
        rejects = cast_rejects(bronze, entity)
        failures = None
        if rejects is not None:
            # The name must not start with an underscore, or Spark would take the folder for a hidden one.
            folder = os.path.join(silver_root, "rejects", entity)
            failures = _replace(rejects, folder, found, _dates_in_both(bronze, spark, folder)).groupBy(B).agg(F.count("*").alias("cast_failures"))
        counts = typed.groupBy(B).agg(F.count("*").alias("rows_written"))
        if failures is not None:
            counts = counts.join(failures, B, "left")
        else:
            counts = counts.withColumn("cast_failures", F.lit(0))
        results.append(
            counts.select(
                F.lit(entity).alias("entity"), B, "rows_written", F.coalesce("cast_failures", F.lit(0)).cast("bigint").alias("cast_failures")
            )
        )
    return _union(results, "entity string, batch_ingest_date date, rows_written bigint, cast_failures bigint", spark)


def _dates_in_both(bronze: DataFrame, spark: SparkSession, folder: str) -> list[str]:
    """Batches of ``bronze`` that the layer in ``folder`` has already; without new rows they must become empty."""
    try:
        before = read_layer(spark, folder)
    except AnalysisException:
        return []
    return [r[0].isoformat() for r in bronze.select(B).intersect(before.select(B)).collect()]


# ---- gold --------------------------------------------------------------------


def gold_batch(layers: Layers, gold_root: str, only: list[str] | str | None = None) -> DataFrame:
    """Build the gold tables of every batch; write each as a snapshot of the
    latest batch; return (gold_table, batch_ingest_date, rows_written) for
    every batch date, 0 included. Only the inputs a table needs are read.
    """
    spark = layers.spark
    names = GOLD_TABLES
    if only:
        wanted = [n.strip() for n in (only.split(",") if isinstance(only, str) else only)]
        names = [n for n in GOLD_TABLES if n in wanted]
        if not names:
            log.warning("no known gold table in %r; nothing to do", only)
    batches = layers.batches
    latest = batches.agg(F.max(B)).collect()[0][0]
    results = []
    for name in names:
        table = stored(layers.gold_table(name))
        replace_snapshot(table.where(F.col(B) == F.lit(latest)).drop(B), os.path.join(gold_root, name))
        counts = table.groupBy(B).agg(F.count("*").alias("n"))
        per_date = batches.join(counts, B, "left").select(
            F.lit(name).alias("gold_table"), B, F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_written")
        )
        results.append(per_date)
    return _union(results, "gold_table string, batch_ingest_date date, rows_written bigint", spark)


# ---- warehouse ----------------------------------------------------------------


def gold_before(gold: GoldBatches, date: dt.date) -> GoldBatches:
    keep = F.col(B) < F.lit(date)
    return GoldBatches(
        dims={k: v.where(keep) for k, v in gold.dims.items()},
        fact_order=gold.fact_order.where(keep),
        batches=gold.batches.where(keep),
    )


def gold_of(gold: GoldBatches, date: dt.date) -> dict[str, DataFrame]:
    at = F.col(B) == F.lit(date)
    out = {k: v.where(at).drop(B) for k, v in gold.dims.items()}
    out["fact_order"] = gold.fact_order.where(at).drop(B).select(*FACT_COLUMNS)
    return out


def warehouse_tables(wh) -> dict[str, DataFrame]:
    t = {name: wh.tables[name] for name in WAREHOUSE_TABLES if name != "fact_order"}
    t["fact_order"] = fact_with_keys(wh)
    return t


def load_date(layers: Layers, date: dt.date) -> LoadResult:
    """Merge ``date`` onto the replayed warehouse of all earlier dates."""
    gold = layers.gold
    before = build_warehouse(gold_before(gold, date))
    state = {k: materialize(v) for k, v in warehouse_tables(before).items()}
    return load_batch(state, gold_of(gold, date))


def load_report(result: LoadResult) -> DataFrame:
    spark = next(iter(result.tables.values())).sparkSession
    rows = [
        (name, result.tables[name].count(), result.input_rows.get(name, 0), result.accepted)
        for name in WAREHOUSE_TABLES
    ]
    return spark.createDataFrame(rows, "table_name string, rows_after bigint, input_rows bigint, accepted boolean")


# ---- views -------------------------------------------------------------------


def refresh_views(spark: SparkSession, version: Version, database: str = "default", as_of=None) -> DataFrame:
    """Show a published warehouse under its six names, and define the five
    analytics views over them, all or none.

    No rows are stored: a view reads what the names stand for when it is
    queried, so it also follows later loads. Returns (view_name, view_rows)
    read right after the refresh.
    """
    show(spark, version, database)
    replace_views(spark, {f"{database}.{name}": V.over_names(text, database, as_of) for name, text in V.VIEWS.items()})
    rows = [(name, spark.table(f"{database}.{name}").count()) for name in V.VIEWS]
    return spark.createDataFrame(rows, "view_name string, view_rows bigint")


# ---- replay ------------------------------------------------------------------


def replay(spark: SparkSession, raw_dir: str, root: str, every: int | None = None) -> Version:
    """Load all batch dates in order into the warehouse under ``root``.

    Every ``every`` dates (default: once, at the end) a version is published. A
    replay that was stopped goes on from the last one, provided that the raw
    tables still hold as many rows for its dates as then; otherwise it starts anew.
    """
    counts = [read_raw_batches(spark, raw_dir, entity).groupBy(B).agg(F.count("*").alias("n")) for entity in ENTITY_ORDER]
    rows = dict(reduce(DataFrame.unionByName, counts).groupBy(B).agg(F.sum("n")).collect())
    covered = lambda day: sum(n for d, n in rows.items() if d <= day)
    prior = last_before(spark, root)
    if prior and prior.covered_rows != covered(prior.through):
        log.warning("raw rows up to %s have changed since they were loaded; starting anew", prior.through)
        prior = None
    left = sorted(d for d in rows if prior is None or d > prior.through)
    for at in range(0, len(left), every or len(left) or 1):
        until = left[at : at + (every or len(left))][-1]
        batches = Layers.between(spark, raw_dir, prior and prior.through, until)
        prior = publish(build_warehouse(batches.gold, prior and load(spark, prior)), root, until, prior, covered(until))
    if prior is None:
        raise ValueError(f"no batches in {raw_dir}")
    return prior


# ---- daily run ------------------------------------------------------------------


def _bronze_reader(spark: SparkSession, bronze_root: str, day: dt.date):
    """Raw rows of one batch date read back from the bronze layer."""

    def read(entity: str) -> DataFrame:
        try:
            df = read_layer(spark, os.path.join(bronze_root, entity))
        except AnalysisException:
            cols = ", ".join(f"`{c}` string" for c in ENTITIES[entity].raw_columns)
            return spark.createDataFrame([], f"{cols}, {B} date")
        return df.where(F.col(B) == F.lit(day)).drop("processed_at")

    return read


def daily_run(
    spark: SparkSession, raw_dir: str, root: str, date: str | dt.date, floor: int = Q.DEFAULT_FLOOR, fail: bool = False, database: str = "default"
) -> DataFrame:
    """One scheduled day: bronze, silver and gold of ``date``, the merge onto
    the warehouse published before it, all checks, then publish and refresh
    views only if the batch is accepted and every check passes.

    The day's raw rows are read from bronze. Dates since the version that the
    merge starts from, which were never run or not published, are merged first
    from the raw tables. If later dates are published already (the day is run
    again), they are merged once more onto the result, so that readers see the
    day's corrections too.

    Returns the 17 check rows with ``published``; with ``fail`` raise
    ChecksFailed if any check fails. Safe to rerun, also after a stop: the merge
    starts from the dates before ``date``, and nothing published is overwritten.
    """
    day = validate_date(date)
    d = dt.date.fromisoformat(day)
    bronze_root, store = os.path.join(root, "bronze"), os.path.join(root, "warehouse")
    bronze_ingest(spark, raw_dir, bronze_root, dates=[day])
    silver_batch(spark, bronze_root, os.path.join(root, "silver"), dates=[day])
    today = Layers(spark, root, reader=_bronze_reader(spark, bronze_root, d))
    for name, df in {**today.gold.dims, "fact_order": today.gold.fact_order}.items():
        replace_snapshot(df.drop(B), os.path.join(root, "gold", name))

    furthest = max((v.through for v in versions(spark, store) if v.through), default=d)
    base = last_before(spark, store, d)
    before = Layers.between(spark, raw_dir, base and base.through, d - dt.timedelta(days=1))
    if not before.batches.isEmpty():
        base = publish(build_warehouse(before.gold, base and load(spark, base)), store, d - dt.timedelta(days=1), base)
    merged = build_warehouse(today.gold, base and load(spark, base))
    accepted = merged.acceptance.where((F.col(B) == F.lit(d)) & ~F.col("accepted")).isEmpty()
    tables = warehouse_tables(merged)
    checks = Q.all_results(lambda name: tables[name], floor)
    published = accepted and all(r[2] for r in checks)
    if published:
        version = publish(merged, store, d, base)
        if furthest > d:
            later = Layers.between(spark, raw_dir, d, furthest)
            version = publish(build_warehouse(later.gold, load(spark, version)), store, furthest, version)
        refresh_views(spark, version, database)
    if fail:
        Q.gate(checks)
    return spark.createDataFrame([(*r, published) for r in checks], "check_name string, observed bigint, passed boolean, published boolean")


def cast_reject_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """silver_cast_rejects over every typed entity of a raw folder."""
    frames = []
    for entity in ENTITY_ORDER:
        raw = spark.read.parquet(raw_path(raw_dir, entity))
        rep = cast_reject_report(raw, entity)
        if rep is not None:
            frames.append(rep)
    return _union(frames, "table_name string, column_name string, batch_ingest_date date, rejects bigint, distinct_values bigint, sample_value string", spark)
