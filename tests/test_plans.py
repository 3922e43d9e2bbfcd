"""Physical plans: no Python in the data path, no cartesian products,
filters and column pruning reach the Parquet scans, and large global ranks
avoid single-partition windows."""

import os

from emporia import jobs
from emporia.operators.ranking import global_rank
from emporia.plans.analytics import customer_rfm

FORBIDDEN = ["PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark, sf_small):
    for name in ["fact_order", "current_order_status", "batch_profile", "monthly_revenue", "seller_performance", "dq_report"]:
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        for bad in FORBIDDEN:
            assert bad not in plan, (name, bad)


def test_item_filters_are_pushed_to_the_scan(spark, sf_small):
    plan = _plan(jobs.fact_order(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "shop_order_item" in line]
    assert scan, plan
    assert "IsNotNull(product_id)" in scan[0] and "IsNotNull(seller_id)" in scan[0]
    # shipping_limit_date is not needed by the fact and is not read.
    assert "shipping_limit_date" not in scan[0].split("ReadSchema")[-1]


def test_payments_of_the_fact_are_shuffled_once(spark, sf_small):
    shuffles = [line for line in _plan(jobs.fact_order(spark, sf_small)).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("payment_type" in line for line in shuffles)


def test_accounts_of_all_batches_are_brought_together(spark, sf_small):
    shuffles = [line for line in _plan(jobs.dim_customer(spark, sf_small)).splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "batch_ingest_date" not in shuffles[0]


def test_keys_of_rejected_batches_do_not_shuffle_the_fact(spark, sf_small):
    joins = [line for line in _plan(jobs.resolve_fact_keys(spark, sf_small)).splitlines() if "Join" in line and "batch_ingest_date" in line]
    assert joins and not any("SortMergeJoin" in line for line in joins)


def test_scores_do_not_move_persons_by_score(spark):
    persons = spark.range(50).selectExpr("string(id) customer_unique_id", "date_add(DATE'2024-01-01', int(id)) last_order_date", "id % 3 frequency", "decimal(id) monetary")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if everything were large
    try:
        rfm = customer_rfm(persons, "2024-06-30")
        assert "SortMergeJoin" not in _plan(rfm)
        assert [r[0] for r in rfm.groupBy("m_score").count().orderBy("m_score").select("count").collect()] == [10] * 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_large_rank_has_no_single_partition_window(spark):
    df = spark.range(1000).selectExpr("id % 7 AS g", "id AS v")
    lines = _plan(global_rank(df, ["g", "v"], rank_col="r")).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-partition step sums per-partition counts (one row per
    # partition), never the ranked rows themselves.
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[_pid" in lines[i + 1], lines[i + 1]
