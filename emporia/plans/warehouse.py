"""Star-schema warehouse: batch merges computed set-wise over all batches.

Loading batch dates one after another (type-1 upserts of five dimensions,
key resolution, de-duplication and a fact upsert with frozen columns) has a
closed form once it is known which batches the constraint rules reject:

* a dimension row holds the values of the latest accepted batch with its key;
* a surrogate key is the rank of (first accepted batch, natural key), which
  is what "max existing key + 1, 2, ... in natural-key order per batch" gives;
* a fact item takes its frozen columns from its first accepted batch and its
  updatable measures from its latest one;
* an id is known to batch d when d itself holds it or an accepted batch
  before d does.

So the whole replay is a few aggregations and joins over all batches instead
of one job chain per date. Acceptance itself depends on history only through
rare fact rows that could break a rule; it is found by a fixpoint over those
rows, starting from the batches whose own dimension rows break no rule.

Why only the incoming rows need checking: the warehouse after an accepted
batch breaks no rule; a rejected batch leaves it unchanged; merging batch d
only inserts or overwrites rows with d's values (fact rows keep frozen
columns from an accepted batch, which were valid). Keys stay unique by
construction, references resolve against merged dimensions, and a fact's
date keys come from the same batch's calendar.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.numeric import nan_to_null
from emporia.operators.dedupe import first_row, keep_first
from emporia.operators.ranking import global_rank
from emporia.schemas import (
    BATCH_COL,
    FACT_FROZEN,
    FACT_UPDATABLE,
    LENGTH_LIMITS,
    NOT_NULL,
)
from emporia.session import materialize, stored

B = BATCH_COL

#: The purchase month (yyyyMM, 0 without a date) of a fact row. It is fixed by an item's first load.
MONTH = "order_month"

DIM_VALUES: dict[str, tuple[str, list[str], str | None]] = {
    "dim_location": ("zip_code_prefix", ["city", "state", "avg_lat", "avg_lng"], "location_key"),
    "dim_customer": ("customer_id", ["customer_unique_id", "zip_code_prefix"], "customer_key"),
    "dim_seller": ("seller_id", ["zip_code_prefix"], "seller_key"),
    "dim_product": (
        "product_id",
        [
            "product_category_name",
            "product_category_name_english",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ],
        "product_key",
    ),
    "dim_time": (
        "date_key",
        [
            "full_date",
            "year",
            "quarter",
            "month",
            "month_name",
            "week_of_year",
            "day_of_month",
            "day_of_week",
            "day_name",
            "is_weekend",
        ],
        None,
    ),
}
DIM_ORDER = ["dim_location", "dim_time", "dim_product", "dim_customer", "dim_seller"]
FLOAT_COLUMNS = {
    "dim_location": ["avg_lat", "avg_lng"],
    "dim_product": ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"],
}

# Natural values, left to right, that choose one row per order item.
DEDUPE_ORDER = [
    "customer_id",
    "product_id",
    "seller_id",
    "customer_zip_code_prefix",
    "seller_zip_code_prefix",
    "order_date_key",
    "approved_date_key",
    "delivered_date_key",
    "price",
    "freight_value",
    "payment_type",
    "payment_installments",
    "payment_value",
    "review_score",
    "order_status",
]

# Fact id columns resolved to keys: (natural column, dimension, key column).
FACT_LOOKUPS = [
    ("customer_id", "dim_customer", "customer_key", True),
    ("product_id", "dim_product", "product_key", True),
    ("seller_id", "dim_seller", "seller_key", True),
    ("customer_zip_code_prefix", "dim_location", "customer_location_key", False),
    ("seller_zip_code_prefix", "dim_location", "seller_location_key", False),
]

RESOLVED_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_key",
    "product_key",
    "seller_key",
    "customer_location_key",
    "seller_location_key",
    "order_date_key",
    "approved_date_key",
    "delivered_date_key",
    "price",
    "freight_value",
    "payment_type",
    "payment_installments",
    "payment_value",
    "review_score",
    "order_status",
]


@dataclass
class GoldBatches:
    """Gold tables of every batch, each with ``batch_ingest_date``."""

    dims: dict[str, DataFrame]
    fact_order: DataFrame
    batches: DataFrame  # one row per batch date: batch_ingest_date

    def cleaned(self) -> GoldBatches:
        """NaN becomes NULL in every floating dimension column."""
        dims = dict(self.dims)
        for table, cols in FLOAT_COLUMNS.items():
            dims[table] = dims[table].withColumns({c: nan_to_null(c) for c in cols})
        return GoldBatches(dims, self.fact_order, self.batches)


@dataclass
class Warehouse:
    """Final warehouse tables plus the per-batch acceptance."""

    tables: dict[str, DataFrame]
    acceptance: DataFrame  # batch_ingest_date, accepted
    keys: dict[str, DataFrame] = field(default_factory=dict)  # id, key, first_batch
    violations: DataFrame | None = None  # of the batches merged last
    changes: DataFrame | None = None  # the fact's months that the last merge rewrote; None for all
    loaded: DataFrame | None = None  # the rows that the last merge loaded, one per batch and item, with surrogate keys


# --------------------------------------------------------------------------
# Constraint rules on incoming rows


def dimension_violations(gold: GoldBatches) -> DataFrame:
    """Per batch, table, rule and column: rows of the batch's dimensions that
    break a not-null or length rule (length in code points)."""
    parts = []
    for table in DIM_ORDER:
        df = gold.dims[table]
        checks: list[tuple[str, str, Column]] = []
        for c in NOT_NULL.get(table, []):
            checks.append(("not_null", c, F.col(c).isNull()))
        for c, limit in LENGTH_LIMITS.get(table, {}).items():
            checks.append(("length", c, F.char_length(c) > limit))
        agg = df.groupBy(B).agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)])
        stacked = agg.select(
            B,
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_{i}").alias("violations"))
                        for i, (rule, col, _) in enumerate(checks)
                    ]
                )
            ),
        )
        parts.append(stacked.where(F.col("violations") > 0).select(B, F.lit(table).alias("table_name"), "rule", "column_name", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fact_row_checks() -> list[tuple[str, str, Column]]:
    checks: list[tuple[str, str, Column]] = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL["fact_order"]]
    checks += [("length", c, F.char_length(c) > n) for c, n in LENGTH_LIMITS["fact_order"].items()]
    return checks


def _potential_fact_violation() -> Column:
    cond = F.lit(False)
    for _, _, c in _fact_row_checks():
        cond = cond | F.coalesce(c, F.lit(False))
    return cond


def _item_match(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on order_id and order_item_id, NULL item numbers matching."""
    cond = (left["order_id"] == right["_oid"]) & left["order_item_id"].eqNullSafe(right["_iid"])
    return left.join(right, cond, how)


# --------------------------------------------------------------------------
# Key resolution


def presence(gold: GoldBatches, table: str) -> DataFrame:
    """(id, batch) pairs of a dimension's gold rows."""
    key = DIM_VALUES[table][0]
    return gold.dims[table].select(F.col(key).alias("_id"), B)


def _resolve_known(rows: DataFrame, id_col: str, pres: DataFrame, first_accepted: DataFrame, flag: str) -> DataFrame:
    """Flag rows whose ``id_col`` is known to their batch: held by the batch
    itself, or by an accepted batch before it."""
    p = pres.select(F.col("_id").alias(f"{flag}_pid"), F.col(B).alias(f"{flag}_pb"), F.lit(True).alias(f"{flag}_here"))
    fa = first_accepted.select(F.col("_id").alias(f"{flag}_fid"), F.col("_first").alias(f"{flag}_first"))
    out = rows.join(p, (rows[id_col] == p[f"{flag}_pid"]) & (rows[B] == p[f"{flag}_pb"]), "left")
    out = out.join(fa, out[id_col] == fa[f"{flag}_fid"], "left")
    known = F.coalesce(F.col(f"{flag}_here"), F.lit(False)) | F.coalesce(F.col(f"{flag}_first") < F.col(B), F.lit(False))
    return out.withColumn(flag, known).drop(f"{flag}_pid", f"{flag}_pb", f"{flag}_here", f"{flag}_fid", f"{flag}_first")


def known_ids(rows: DataFrame, id_col: str, gold: GoldBatches, wh: Warehouse, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether a required id is in its dimension when the row's batch loads."""
    table = next(t for c, t, _, _ in FACT_LOOKUPS if c == id_col)
    return _resolve_known(rows, id_col, presence(gold, table), wh.keys[table], flag)


def _first_accepted(pres: DataFrame, accepted: DataFrame) -> DataFrame:
    return pres.join(accepted, B, "left_semi").groupBy("_id").agg(F.min(B).alias("_first"))


# --------------------------------------------------------------------------
# Acceptance


def _candidate_presence(cands: DataFrame, gold: GoldBatches, prior: Warehouse | None) -> dict[str, tuple]:
    """Per required id column: (presence of candidate ids in the new batches,
    candidate ids already in the prior warehouse with their first batch).

    Both are stored, as every round of the acceptance search reads them."""
    out = {}
    for id_col, table, _, required in FACT_LOOKUPS:
        if not required:
            continue
        ids = stored(cands.select(F.col(id_col).alias("_id")).distinct())
        pres = stored(presence(gold, table).join(ids, "_id", "left_semi"))
        known = prior.keys[table].select("_id", "_first").join(ids, "_id", "left_semi") if prior else None
        out[id_col] = (pres, known)
    return out


def _fact_violations_given(
    cands: DataFrame, pres_by_id: dict[str, tuple], accepted: DataFrame, prior_items: DataFrame | None
) -> DataFrame:
    """Fact rule violations per batch when ``accepted`` holds the accepted
    batches; only candidate items are evaluated. Ids and items of a prior
    warehouse count as loaded before every new batch."""
    rows = cands
    flags = []
    for id_col, (pres, prior_known) in pres_by_id.items():
        flag = f"_known_{id_col}"
        first = _first_accepted(pres, accepted)
        if prior_known is not None:
            first = first.unionByName(prior_known).groupBy("_id").agg(F.min("_first").alias("_first"))
        rows = _resolve_known(rows, id_col, pres, first, flag)
        flags.append(F.col(flag))
    ok = flags[0]
    for f_ in flags[1:]:
        ok = ok & f_
    resolved = rows.where(ok).select(*cands.columns)
    kept = keep_first(resolved, [B, "order_id", "order_item_id"], DEDUPE_ORDER)
    # An item's payment type is frozen by its first accepted batch.
    acc = accepted.select(B, F.lit(True).alias("_acc"))
    firsts = kept.join(F.broadcast(acc), B, "inner").select("order_id", "order_item_id", F.col(B).alias("_item_first"))
    if prior_items is not None:
        firsts = firsts.unionByName(prior_items)
    first_ok = (
        firsts.groupBy("order_id", "order_item_id")
        .agg(F.min("_item_first").alias("_item_first"))
        .select(F.col("order_id").alias("_oid"), F.col("order_item_id").alias("_iid"), "_item_first")
    )
    kept = _item_match(kept, first_ok, "left").drop("_oid", "_iid")
    is_new = F.col("_item_first").isNull() | (F.col("_item_first") >= F.col(B))
    checks = []
    for rule, col, cond in _fact_row_checks():
        if col == "payment_type":
            cond = cond & is_new
        checks.append(F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.coalesce(cond, F.lit(False)).alias("bad")))
    exploded = kept.select(B, F.inline(F.array(*checks)))
    return (
        exploded.where("bad")
        .groupBy(B, "rule", "column_name")
        .agg(F.count("*").alias("violations"))
        .select(B, F.lit("fact_order").alias("table_name"), "rule", "column_name", "violations")
    )


def fact_candidates(gold: GoldBatches) -> DataFrame:
    """All gold fact rows of items that have a potentially rule-breaking row.

    The few items are stored first: their size is then known, and the fact is not shuffled to find them.
    """
    fact = gold.fact_order
    bad_items = stored(
        fact.where(_potential_fact_violation())
        .select(F.col("order_id").alias("_oid"), F.col("order_item_id").alias("_iid"))
        .distinct()
    )
    return _item_match(fact, bad_items, "left_semi")


def acceptance(gold: GoldBatches, prior: Warehouse | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted flag per batch and the rule violations of every batch.

    ``prior`` is the warehouse the batches merge onto (all its batches are
    older). Returns ``(acceptance, violations)``. Only batch dates (bounded
    by the calendar, not by data volume) are brought to the driver between
    rounds.
    """
    spark = gold.fact_order.sparkSession
    dim_bad = materialize(dimension_violations(gold))
    cands = materialize(fact_candidates(gold))
    pres_by_id = _candidate_presence(cands, gold, prior)
    prior_items = None
    if prior is not None:
        items = cands.select(F.col("order_id").alias("_oid"), F.col("order_item_id").alias("_iid")).distinct()
        prior_items = _item_match(
            prior.tables["fact_order"].select("order_id", "order_item_id", F.col("_first").alias("_item_first")), items, "left_semi"
        )
    dim_rejected = {r[0] for r in dim_bad.select(B).distinct().collect()}
    all_dates = sorted(r[0] for r in gold.batches.collect())
    base = [d for d in all_dates if d not in dim_rejected]
    accepted_set = set(base)
    fact_bad = None
    # Every round settles at least one more date, so the loop ends.
    while True:
        accepted = spark.createDataFrame([(d,) for d in sorted(accepted_set)], f"{B} date")
        fact_bad = materialize(_fact_violations_given(cands, pres_by_id, accepted, prior_items))
        fact_rejected = {r[0] for r in fact_bad.select(B).distinct().collect()}
        new_set = {d for d in base if d not in fact_rejected}
        if new_set == accepted_set:
            break
        accepted_set = new_set
    acc = spark.createDataFrame([(d, d in accepted_set) for d in all_dates], f"{B} date, accepted boolean")
    return acc, dim_bad.unionByName(fact_bad)


# --------------------------------------------------------------------------
# Merged tables


def assign_keys(pres: DataFrame, accepted: DataFrame, key_name: str, prior_keys: DataFrame | None = None) -> DataFrame:
    """Surrogate keys: rank of (first accepted batch, natural key).

    Output: ``_id``, ``key_name``, ``_first``. Keys run 1..n without gaps;
    with ``prior_keys`` existing keys stay and new ids follow the largest.
    """
    first = _first_accepted(pres, accepted)
    if prior_keys is None:
        return global_rank(first, ["_first", "_id"], rank_col=key_name)
    new = first.join(prior_keys.select("_id"), "_id", "left_anti")
    top = prior_keys.agg(F.max(key_name)).collect()[0][0] or 0
    ranked = global_rank(new, ["_first", "_id"], rank_col="_r")
    ranked = ranked.select("_id", (F.col("_r") + F.lit(top)).alias(key_name), "_first")
    return prior_keys.select("_id", key_name, "_first").unionByName(ranked)


OLDEST = "0001-01-01"  # older than any batch date


def merged_dimension(
    gold: GoldBatches, table: str, accepted: DataFrame, keys: DataFrame | None, prior_table: DataFrame | None = None
) -> DataFrame:
    """Type-1 merge of all accepted batches: latest accepted values per key.

    Rows of a prior warehouse take part as older than every new batch, so
    they survive where no new batch holds their key and keep created_at.
    """
    key, values, key_name = DIM_VALUES[table]
    rows = gold.dims[table].join(accepted, B, "left_semi").select(key, *values, B, F.current_timestamp().alias("created_at"))
    if prior_table is not None:
        rows = rows.unionByName(prior_table.select(key, *values, F.lit(OLDEST).cast("date").alias(B), "created_at"))
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*values), F.col(B)).alias("_v"),
        F.min_by(F.col("created_at"), F.col(B)).alias("created_at"),
    )
    out = latest.select(key, *[F.col(f"_v.{v}").alias(v) for v in values], "created_at")
    if key_name:
        k = keys.select(F.col("_id").alias(key), key_name)
        out = out.join(k, key, "inner").select(key_name, key, *values, "created_at")
    return out


def resolve_accepted(gold: GoldBatches, accepted: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Accepted batches' fact rows with surrogate keys, natural ids kept.

    Every lookup is one equi-join on the id; an id is known to batch d when
    its first accepted batch is not after d. Unknown customer, product or
    seller drops the row; an unknown zip gives a NULL location key.
    """
    rows = gold.fact_order.join(accepted, B, "left_semi")
    for id_col, table, key_name, required in FACT_LOOKUPS:
        k = keys[table].select(F.col("_id").alias(f"_{key_name}_id"), F.col(keys_name(table)).alias(f"_{key_name}_k"), F.col("_first").alias(f"_{key_name}_f"))
        rows = rows.join(k, rows[id_col] == k[f"_{key_name}_id"], "inner" if required else "left")
        known = F.col(f"_{key_name}_f") <= F.col(B)
        if required:
            rows = rows.where(known)
        rows = rows.withColumn(key_name, F.when(known, F.col(f"_{key_name}_k"))).drop(
            f"_{key_name}_id", f"_{key_name}_k", f"_{key_name}_f"
        )
    return rows


def keys_name(table: str) -> str:
    return DIM_VALUES[table][2]


def dedupe(resolved: DataFrame) -> DataFrame:
    """One row per batch and order item, first by the natural values."""
    return keep_first(resolved, [B, "order_id", "order_item_id"], DEDUPE_ORDER)


FROZEN_NATURAL = ["customer_id", "product_id", "seller_id"]
UPDATABLE_NATURAL = ["customer_zip_code_prefix", "seller_zip_code_prefix"]


def merged_fact(resolved: DataFrame) -> DataFrame:
    """Per item: frozen columns of its first accepted batch, updatable
    measures of its latest one. Natural ids ride along for reporting. Items
    that had a surrogate key keep it.

    Of an item's rows in one batch, the one that ``dedupe`` keeps counts, so
    the rows needn't be de-duplicated before: all happens in one shuffle, and
    rows of one item that are already together are combined before it.
    """
    agg = resolved.groupBy("order_id", "order_item_id").agg(
        F.min(B).alias("_first"),
        first_row([*FACT_FROZEN, *FROZEN_NATURAL, "created_at"], [B, *DEDUPE_ORDER]).alias("_f"),
        first_row([*FACT_UPDATABLE, *UPDATABLE_NATURAL], [-F.unix_date(B), *DEDUPE_ORDER]).alias("_l"),
        F.max("order_item_sk").alias("order_item_sk"),
    )
    known_zip = lambda side: F.when(F.col(f"_l.{side}_location_key").isNotNull(), F.col(f"_l.{side}_zip_code_prefix")).alias(f"{side}_zip_code_prefix")
    return agg.select(
        "order_id",
        "order_item_id",
        "order_item_sk",
        "_first",
        "_f.created_at",
        *[F.col(f"_f.{c}").alias(c) for c in FACT_FROZEN + FROZEN_NATURAL],
        *[F.col(f"_l.{c}").alias(c) for c in FACT_UPDATABLE],
        known_zip("customer"),
        known_zip("seller"),
    )


#: New items get their surrogate keys in this order.
FACT_ORDER = ["_first", "order_id", "order_item_id"]

FACT_TABLE_COLUMNS = ["order_item_sk"] + RESOLVED_COLUMNS + ["created_at"]


def build_warehouse(gold: GoldBatches, prior: Warehouse | None = None) -> Warehouse:
    """Replay every batch in ascending date order, set-wise.

    With ``prior`` (a warehouse built from older batches) the batches are
    merged onto it: the result equals replaying the older and the new
    batches together, without recomputing the older ones.
    """
    gold = gold.cleaned()
    acc, violations = acceptance(gold, prior)
    accepted = F.broadcast(acc.where("accepted").select(B))
    keys: dict[str, DataFrame] = {}
    tables: dict[str, DataFrame] = {}
    for table in DIM_ORDER:
        key_name = keys_name(table)
        prior_keys = prior.keys.get(table) if prior else None
        if key_name:
            keys[table] = assign_keys(presence(gold, table), accepted, key_name, prior_keys)
        tables[table] = merged_dimension(gold, table, accepted, keys.get(table), prior.tables[table] if prior else None)
    resolved = resolve_accepted(gold, accepted, keys).withColumns({"created_at": F.current_timestamp(), "order_item_sk": F.lit(None).cast("long")})
    if prior is None:
        fact = global_rank(merged_fact(resolved).drop("order_item_sk"), FACT_ORDER, rank_col="order_item_sk")
        tables["fact_order"] = fact.withColumn(MONTH, _month())
        return Warehouse(tables, acc, keys, violations, loaded=dedupe(resolved))

    deduped, old = materialize(dedupe(resolved)), prior.tables["fact_order"]
    months = touched_months(deduped, old)
    kept = ["order_id", "order_item_id", "order_item_sk", *FACT_FROZEN, *FROZEN_NATURAL, *FACT_UPDATABLE, *UPDATABLE_NATURAL, "created_at"]
    merged = materialize(merged_fact(deduped.unionByName(old.where(F.col(MONTH).isin(months)).select(*kept, F.col("_first").alias(B)), allowMissingColumns=True)))
    new = global_rank(merged.where("order_item_sk IS NULL"), FACT_ORDER, rank_col="_r")
    new = new.withColumn("order_item_sk", F.col("_r") + F.lit(old.agg(F.max("order_item_sk")).first()[0] or 0)).drop("_r")
    changes = merged.where("order_item_sk IS NOT NULL").unionByName(new).withColumn(MONTH, _month())
    tables["fact_order"] = old.where(~F.col(MONTH).isin(months)).unionByName(changes)
    return Warehouse(tables, prior.acceptance.unionByName(acc), keys, violations, changes, deduped)


def _month() -> Column:
    return F.coalesce(F.floor(F.col("order_date_key") / 100).cast("int"), F.lit(0))


def touched_months(new: DataFrame, old: DataFrame) -> list[int]:
    """Months of the fact that a merge of the rows ``new`` may change: their own, and those under which known items are kept.

    Only ids and months of the old fact are read, and only months (bounded by the calendar) reach the driver.
    """
    items = new.select(F.col("order_id").alias("_oid"), F.col("order_item_id").alias("_iid")).distinct()
    known = _item_match(old.select("order_id", "order_item_id", MONTH), items, "left_semi").select(MONTH)
    return sorted(r[0] for r in known.unionByName(new.select(_month().alias(MONTH))).distinct().collect())


def fact_with_keys(wh: Warehouse) -> DataFrame:
    """The warehouse fact as stored: surrogate keys, measures, created_at."""
    return wh.tables["fact_order"].select(*FACT_TABLE_COLUMNS)


def fact_with_ids(wh: Warehouse) -> DataFrame:
    """The warehouse fact with the natural ids behind its keys."""
    return wh.tables["fact_order"].select(
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
        "customer_zip_code_prefix",
        "seller_zip_code_prefix",
        "order_date_key",
        "approved_date_key",
        "delivered_date_key",
        "price",
        "freight_value",
        "payment_type",
        "payment_installments",
        "payment_value",
        "review_score",
        "order_status",
    )


def key_table(wh: Warehouse) -> DataFrame:
    """Every surrogate key with its natural key and creating batch."""
    parts = []
    for table in ["dim_location", "dim_customer", "dim_seller", "dim_product"]:
        k = wh.keys[table]
        parts.append(
            k.select(
                F.lit(table).alias("table_name"),
                F.col("_id").alias("natural_key"),
                F.col(keys_name(table)).alias("surrogate_key"),
                F.col("_first").alias("first_batch"),
            )
        )
    fact = wh.tables["fact_order"]
    parts.append(
        fact.select(
            F.lit("fact_order").alias("table_name"),
            F.concat_ws("|", "order_id", F.col("order_item_id").cast("string")).alias("natural_key"),
            F.col("order_item_sk").alias("surrogate_key"),
            F.col("_first").alias("first_batch"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Per-batch views of the load steps (every batch, accepted or not)


def keys_at_batch(gold: GoldBatches, table: str, keys: DataFrame, acceptance_df: DataFrame) -> DataFrame:
    """Keys that a rejected batch would have given to its new ids.

    A rejected batch merges its new ids after the existing keys, in natural
    order, before the rules throw the merge away. Output ``_id``, batch,
    ``_hkey`` for those ids only; accepted batches use the final keys.
    """
    key_name = keys_name(table)
    rejected = acceptance_df.where(~F.col("accepted")).select(B)
    pres = stored(presence(gold, table).join(F.broadcast(rejected), B, "left_semi"))
    k = keys.select("_id", "_first").join(pres.select("_id"), "_id", "left_semi")
    new = pres.join(k, "_id", "left").where(F.col("_first").isNull() | (F.col("_first") > F.col(B))).select("_id", B)
    # Keys existing before each rejected batch: counts per first batch, one
    # row per date, summed over earlier dates.
    per_first = keys.groupBy(F.col("_first").alias("_d")).agg(F.count("*").alias("_n")).withColumn("_q", F.lit(1))
    queries = rejected.select(F.col(B).alias("_d"), F.lit(0).cast("bigint").alias("_n"), F.lit(0).alias("_q"))
    dates = per_first.unionByName(queries)
    w = Window.orderBy("_d", "_q").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dates.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        .where(F.col("_q") == 0)
        .select(F.col("_d").alias(B), "_before")
    )
    ranked = global_rank(new, [B, "_id"], rank_col="_r")
    offset = ranked.groupBy(B).agg(F.min("_r").alias("_r0"))
    out = ranked.join(offset, B).join(before, B)
    return out.select("_id", B, (F.col("_before") + F.col("_r") - F.col("_r0") + 1).alias("_hkey"))


def resolve_every_batch(gold: GoldBatches, wh: Warehouse) -> DataFrame:
    """Each batch's fact rows with the keys of the warehouse before it merged
    with the batch's own dimensions; rows with an unknown customer, product
    or seller drop. Rejected batches get the keys their merge would give.

    The keys of rejected batches are few next to the fact. They are stored, so
    that their size is known and the fact isn't shuffled for them. Customers,
    the largest dimension, come last, when the other ids needn't be moved.
    """
    gold = gold.cleaned()
    rows = gold.fact_order
    given = {table: stored(keys_at_batch(gold, table, wh.keys[table], wh.acceptance)) for table in wh.keys}
    for id_col, table, key_name, required in FACT_LOOKUPS[1:] + FACT_LOOKUPS[:1]:
        k = wh.keys[table].select(
            F.col("_id").alias(f"_{key_name}_id"),
            F.col(keys_name(table)).alias(f"_{key_name}_k"),
            F.col("_first").alias(f"_{key_name}_f"),
        )
        hyp = given[table].select(
            F.col("_id").alias(f"_{key_name}_hid"), F.col(B).alias(f"_{key_name}_hb"), F.col("_hkey").alias(f"_{key_name}_h")
        )
        rows = rows.join(k, rows[id_col] == k[f"_{key_name}_id"], "left")
        rows = rows.join(
            hyp, (rows[id_col] == hyp[f"_{key_name}_hid"]) & (rows[B] == hyp[f"_{key_name}_hb"]), "left"
        )
        value = F.when(F.col(f"_{key_name}_f") <= F.col(B), F.col(f"_{key_name}_k")).otherwise(F.col(f"_{key_name}_h"))
        rows = rows.withColumn(key_name, value)
        if required:
            rows = rows.where(F.col(key_name).isNotNull())
        rows = rows.drop(
            f"_{key_name}_id", f"_{key_name}_k", f"_{key_name}_f", f"_{key_name}_hid", f"_{key_name}_hb", f"_{key_name}_h"
        )
    return rows
