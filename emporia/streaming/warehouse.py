"""Warehouse kept current while raw batches stream in.

Each step ingests the files that have arrived into bronze (exactly once,
through the streaming file sink), finds the batch dates that are complete
(a later date has started in every entity, or the stream has ended), and
merges the complete dates not merged yet onto the published warehouse in one
set-wise step, which equals merging them one by one in ascending order.

The result is published as a new version, which names the last merged date. A
step that stops before that is simply redone on restart, so no date is merged
twice and none is lost. With it comes what each date changed in the monthly
revenue, so the figures can be read as of every date.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans.layers import Layers
from emporia.plans.published import last_before, load, publish, versions
from emporia.plans.warehouse import Warehouse, build_warehouse
from emporia.schemas import BATCH_COL, ENTITIES, ENTITY_ORDER
from emporia.streaming.bronze import ingest_stream
from emporia.streaming.revenue import ADDED, monthly_revenue_after, revenue_changes


class StreamMerge:
    """Streamed bronze ingest plus in-order warehouse merges of complete dates."""

    def __init__(self, spark: SparkSession, landing_root: str, root: str, entities: list[str] | None = None):
        self.spark = spark
        self.landing_root = landing_root
        self.root = root
        self.entities = entities or list(ENTITY_ORDER)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _bronze(self, entity: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path("bronze", entity))
        except AnalysisException:
            return None

    def _reader(self, low: dt.date | None, high: dt.date | None):
        def read(entity: str) -> DataFrame:
            df = self._bronze(entity)
            if df is None:
                cols = ", ".join(f"`{c}` string" for c in ENTITIES[entity].raw_columns)
                return self.spark.createDataFrame([], f"{cols}, {BATCH_COL} date")
            df = df.drop("processed_at")
            if low is not None:
                df = df.where(F.col(BATCH_COL) > F.lit(low))
            if high is not None:
                df = df.where(F.col(BATCH_COL) < F.lit(high))
            return df

        return read

    def ingest(self) -> None:
        for entity in self.entities:
            landing = os.path.join(self.landing_root, entity)
            try:
                self.spark.read.parquet(landing).schema
            except AnalysisException:
                continue
            ingest_stream(self.spark, landing, self._path("bronze", entity), self._path("checkpoints", entity))

    def complete_bound(self) -> dt.date | None:
        """Dates before the bound are complete: every entity has started a
        later date. None when some entity has not started at all."""
        maxes = []
        for entity in self.entities:
            df = self._bronze(entity)
            top = df.agg(F.max(BATCH_COL)).collect()[0][0] if df is not None else None
            if top is None:
                return None
            maxes.append(top)
        return min(maxes)

    def step(self, final: bool = False) -> list[dt.date]:
        """Ingest what has arrived and merge the newly complete dates."""
        self.ingest()
        version = last_before(self.spark, self._path("state"))
        bound = None if final else self.complete_bound()
        if not final and bound is None:
            return []
        layers = Layers(self.spark, self.root, reader=self._reader(version and version.through, bound))
        dates = sorted(r[0] for r in layers.batches.collect())
        if not dates:
            return []
        prior = version and load(self.spark, version)
        wh = build_warehouse(layers.gold, prior)
        publish(wh, self._path("state"), dates[-1], version, also={"revenue_changes": revenue_changes(wh, prior)})
        return dates

    def current(self) -> Warehouse | None:
        version = last_before(self.spark, self._path("state"))
        return version and load(self.spark, version)

    def monthly_revenue(self, day: dt.date | None = None) -> DataFrame:
        """Delivered revenue per purchase month, as it was after ``day`` was merged (default: now)."""
        merged = [v.path("revenue_changes") for v in versions(self.spark, self._path("state"))]
        changes = self.spark.read.schema(ADDED).parquet(*merged) if merged else self.spark.createDataFrame([], ADDED)
        return monthly_revenue_after(changes, day)
