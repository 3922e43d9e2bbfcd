"""Property tests with generated inputs."""

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporia.functions.parse import to_integer, to_money
from emporia.operators.dedupe import keep_first

# Characters that exercise the rules: digits, signs, points, commas, spaces.
ALPHABET = "0123456789+-., \tNaxe"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def integer_rule(text):
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\r\f\v]*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def money_rule(text):
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", text):
        return None
    v = decimal.Decimal(text).quantize(decimal.Decimal("0.01"))
    return v if abs(v) < decimal.Decimal(10) ** 16 else None


@SETTINGS
@given(st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=1, max_size=300))
def test_rules_match_their_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = df.select(to_integer("x").alias("i"), to_money("x").alias("m")).collect()
    assert [r.i for r in got] == [integer_rule(t) for t in texts]
    assert [r.m for r in got] == [money_rule(t) for t in texts]


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 50)), min_size=1, max_size=200),
    st.integers(1, 9),
)
def test_keep_first_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    a = {tuple(r) for r in keep_first(df, ["k"], ["o", "v"]).collect()}
    b = {tuple(r) for r in keep_first(df.repartition(parts), ["k"], ["o", "v"]).collect()}
    # Brute force: per key, the smallest (o, v) with NULL o last.
    best = {}
    for k, o, v in rows:
        cand = (o is None, o or 0, v)
        if k not in best or cand < best[k][0]:
            best[k] = (cand, (k, o, v))
    assert a == b == {r for _, r in best.values()}


def test_reloading_a_batch_changes_nothing(spark, sf_small):
    from emporia.plans.layers import Layers
    from emporia.plans.loading import empty_warehouse, load_batch
    from emporia.session import materialize

    gold = Layers(spark, sf_small).gold
    day = sorted(r[0] for r in gold.fact_order.select("batch_ingest_date").distinct().collect())[3]
    batch = {
        name: df.where(F.col("batch_ingest_date") == F.lit(day)).drop("batch_ingest_date")
        for name, df in {**gold.dims, "fact_order": gold.fact_order}.items()
    }
    once = load_batch(empty_warehouse(spark), batch, loaded_at=F.lit(dt.datetime(2024, 1, 1)))
    assert once.accepted
    state = {k: materialize(v) for k, v in once.tables.items()}
    twice = load_batch(state, batch, loaded_at=F.lit(dt.datetime(2024, 1, 2)))
    for name, df in state.items():
        a, b = df, twice.tables[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
