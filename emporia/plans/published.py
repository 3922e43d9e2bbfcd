"""The published warehouse: versions in a shared folder, and the names that show the newest one.

A version is a listing of Parquet folders. Publishing first writes what has changed
into new folders and the listing last, in one file, so a version is there as a whole
or not at all. Folders are never overwritten: of the fact, only the purchase months
that a merge touched are written, and all others are shared with the version before.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.plans.loading import WAREHOUSE_SCHEMAS
from emporia.plans.warehouse import DIM_ORDER, MONTH, Warehouse
from emporia.sources.layers import exists

KEYED = ["dim_location", "dim_customer", "dim_seller", "dim_product"]
FACT = "fact_order"
LISTING = "number long, through date, covered_rows long, name string, month int, folder string"


@dataclass(frozen=True)
class Version:
    """``folders`` has the folder of each table and of each (fact, month), relative to ``root``."""

    root: str
    number: int
    through: dt.date | None
    covered_rows: int | None
    folders: dict[tuple[str, int | None], str]

    def path(self, name: str, month: int | None = None) -> str:
        return f"{self.root}/{self.folders[name, month]}"

    @property
    def months(self) -> list[int]:
        return sorted(month for name, month in self.folders if name == FACT)


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All complete versions, oldest first (one row per table and month of each, so the listing is bounded by the calendar)."""
    if not exists(spark, f"{root}/versions"):
        return []
    found: dict[int, Version] = {}
    for r in spark.read.schema(LISTING).json(f"{root}/versions/*").collect():
        found.setdefault(r.number, Version(root, r.number, r.through, r.covered_rows, {})).folders[r.name, r.month] = r.folder
    return [found[number] for number in sorted(found)]


def latest(spark: SparkSession, root: str) -> Version | None:
    return next(reversed(versions(spark, root)), None)


def last_before(spark: SparkSession, root: str, day: dt.date | None = None) -> Version | None:
    """The version to merge further batches onto: the one that goes furthest, but not to ``day`` or beyond."""
    fit = [v for v in versions(spark, root) if v.through and (day is None or v.through < day)]
    return max(fit, key=lambda v: (v.through, v.number), default=None)


def load(spark: SparkSession, version: Version) -> Warehouse:
    """The warehouse of a version. Filters on the fact's month keep other months from being read."""
    read = lambda name: spark.read.parquet(version.path(name))
    if version.months:
        fact = spark.read.option("basePath", f"{version.root}/{FACT}").parquet(*[version.path(FACT, m) for m in version.months]).drop("version")
    else:
        fact = read("no_fact")
    return Warehouse({name: read(name) for name in DIM_ORDER} | {FACT: fact}, read("acceptance"), {name: read(f"keys_{name}") for name in KEYED})


def publish(
    wh: Warehouse,
    root: str,
    through: dt.date | None,
    prior: Version | None = None,
    covered_rows: int | None = None,
    also: dict[str, DataFrame] | None = None,
) -> Version:
    """Write ``wh`` as the newest version, and the tables ``also`` with it. ``prior`` is the version that it was merged onto, if any.

    ``through`` is the last batch date in it, and ``covered_rows`` the number of raw
    rows of all dates up to then, by which a later run can tell that they are still the same.
    """
    spark, number = wh.acceptance.sparkSession, time.time_ns()
    changes = wh.tables[FACT] if prior is None or wh.changes is None else wh.changes
    whole = {name: wh.tables[name] for name in DIM_ORDER} | {f"keys_{name}": wh.keys[name] for name in KEYED}
    whole |= {"acceptance": wh.acceptance, "no_fact": changes.limit(0), **(also or {})}
    folders = {}
    for name, table in whole.items():
        folders[name, None] = f"{name}/version={number}"
        table.write.parquet(f"{root}/{folders[name, None]}")
    if prior is not None and wh.changes is not None:
        folders |= {key: folder for key, folder in prior.folders.items() if key[0] == FACT}
    # A whole replay comes in the order of first loads, so each task already holds few months.
    changes = changes if wh.changes is None else changes.hint("rebalance", MONTH)
    changes.write.partitionBy(MONTH).parquet(f"{root}/{FACT}/version={number}")
    for (month,) in changes.select(MONTH).distinct().collect():
        folders[FACT, month] = f"{FACT}/version={number}/{MONTH}={month}"
    rows = [(number, through, covered_rows, name, month, folder) for (name, month), folder in folders.items()]
    spark.createDataFrame(rows, LISTING).coalesce(1).write.json(f"{root}/versions/{number}")
    return Version(root, number, through, covered_rows, folders)


def columns(table: str) -> list[str]:
    return StructType.fromDDL(WAREHOUSE_SCHEMAS[table]).fieldNames()


def replace_views(spark: SparkSession, texts: dict[str, str]) -> None:
    """Define all these views, or leave all as they were if one can't be defined."""
    before = {name: spark.sql(f"SHOW CREATE TABLE {name}").first()[0] for name in texts if spark.catalog.tableExists(name)}
    done = []
    try:
        for name, text in texts.items():
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")
            done.append(name)
    except Exception:
        for name in done:
            spark.sql(f"DROP VIEW {name}")
            if name in before:
                spark.sql(before[name])
        raise


def show(spark: SparkSession, version: Version, database: str = "default") -> None:
    """Let the six names of the star schema stand for this version; missing ones are created.

    Queries and views that use the names see it from then on, without being defined again.
    """
    texts = {}
    for name in WAREHOUSE_SCHEMAS:
        folder = version.path(name) if name != FACT else version.path("no_fact")
        if name == FACT and version.months:
            folder = f"{version.root}/{{{','.join(version.folders[FACT, month] for month in version.months)}}}"
        texts[f"{database}.{name}"] = f"SELECT {', '.join(columns(name))} FROM parquet.`{folder}`"
    replace_views(spark, texts)


def profile(spark: SparkSession, database: str = "default") -> DataFrame:
    """Per table and column (but ``created_at``), read by name: rows, non-null values and distinct ones."""
    parts = []
    for name in WAREHOUSE_SCHEMAS:
        counts = [
            F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("table_rows"), F.count(c).alias("filled_rows"), F.count_distinct(c).alias("distinct_values"))
            for c in columns(name)
            if c != "created_at"
        ]
        counted = spark.table(f"{database}.{name}").agg(F.array(*counts).alias("counts"))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.inline("counts")))
    return reduce(DataFrame.unionByName, parts)
