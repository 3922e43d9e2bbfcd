"""Layer builders over a raw folder, shared by the jobs.

A :class:`Layers` object reads the raw entities of one folder once and
builds silver, gold and the replayed warehouse lazily. Gold and the warehouse
are stored as Parquet in the shared checkpoint folder, so that later steps
read only the columns they need instead of recomputing them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans import gold as G
from emporia.plans.published import Version, load, publish
from emporia.plans.silver import silver
from emporia.plans.warehouse import GoldBatches, Warehouse, build_warehouse
from emporia.schemas import BATCH_COL, ENTITY_ORDER
from emporia.session import stored
from emporia.sources.layers import new_folder, state_of
from emporia.sources.raw import raw_path, read_raw_batches

_CACHE: dict[tuple[str, str], tuple[list, Layers]] = {}


class Layers:
    def __init__(self, spark: SparkSession, raw_dir: str, reader=None):
        """``reader(entity)``, if given, supplies an entity's raw rows with
        ``batch_ingest_date`` (for example a bronze layer) instead of the
        folder's Parquet tables."""
        self.spark = spark
        self.raw_dir = raw_dir
        self.reader = reader

    @classmethod
    def of(cls, spark: SparkSession, raw_dir: str) -> Layers:
        """Shared builder per session and folder, so one job's warehouse
        serves the next until the folder's files change."""
        key = (spark.sparkContext.applicationId, raw_dir)
        state = [state_of(spark, raw_path(raw_dir, entity)) for entity in ENTITY_ORDER]
        if key not in _CACHE or _CACHE[key][0] != state:
            _CACHE[key] = (state, cls(spark, raw_dir))
        return _CACHE[key][1]

    @classmethod
    def between(cls, spark: SparkSession, raw_dir: str, after: dt.date | None, until: dt.date) -> Layers:
        """Only the batches after one date and up to another."""
        dates = F.col(BATCH_COL) <= F.lit(until)
        if after:
            dates &= F.col(BATCH_COL) > F.lit(after)
        return cls(spark, raw_dir, reader=lambda entity: read_raw_batches(spark, raw_dir, entity).where(dates))

    def raw(self, entity: str) -> DataFrame:
        if self.reader is not None:
            return self.reader(entity)
        return read_raw_batches(self.spark, self.raw_dir, entity)

    def silver(self, entity: str) -> DataFrame:
        return silver(self.raw(entity), entity)

    @cached_property
    def batches(self) -> DataFrame:
        """Every batch date present in any raw entity."""
        dates = None
        for e in ENTITY_ORDER:
            d = self.raw(e).select(BATCH_COL).distinct()
            dates = d if dates is None else dates.unionByName(d)
        return dates.distinct()

    def dim_location(self) -> DataFrame:
        return G.dim_location(self.silver("geolocation"))

    def dim_customer(self) -> DataFrame:
        return G.dim_customer(self.silver("customer"))

    def dim_seller(self) -> DataFrame:
        return G.dim_seller(self.silver("seller"))

    def dim_product(self) -> DataFrame:
        return G.dim_product(self.silver("product"), self.silver("category_translation"))

    def dim_time(self) -> DataFrame:
        return G.dim_time(self.silver("order"))

    def fact_order(self) -> DataFrame:
        return G.fact_order(
            self.silver("order"),
            self.silver("order_item"),
            self.silver("order_payment"),
            self.silver("order_review"),
            self.silver("customer"),
            self.silver("seller"),
        )

    def gold_table(self, name: str) -> DataFrame:
        return getattr(self, name)()

    @cached_property
    def gold(self) -> GoldBatches:
        """Gold tables of all batches, stored once."""
        dims = {name: stored(self.gold_table(name)) for name in ["dim_location", "dim_customer", "dim_seller", "dim_product", "dim_time"]}
        return GoldBatches(dims=dims, fact_order=stored(self.fact_order()), batches=stored(self.batches))

    @cached_property
    def _replayed(self) -> tuple[Version, Warehouse]:
        wh = build_warehouse(self.gold)
        version = publish(wh, new_folder(self.spark, "warehouse"), self.gold.batches.agg(F.max(BATCH_COL)).first()[0])
        return version, replace(load(self.spark, version), violations=wh.violations)

    @property
    def version(self) -> Version:
        """The replayed warehouse as published."""
        return self._replayed[0]

    @property
    def warehouse(self) -> Warehouse:
        return self._replayed[1]
