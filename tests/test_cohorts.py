"""Cohort retention against a brute-force count over the same warehouse."""

from collections import defaultdict

from emporia import jobs


def test_cohort_retention_matches_brute_force(spark, sf_small):
    tables = jobs._tables(spark, sf_small)
    person = {r.customer_key: r.customer_unique_id for r in tables["dim_customer"].collect()}
    month = {r.date_key: r.year * 12 + r.month - 1 for r in tables["dim_time"].collect()}
    active = defaultdict(set)
    for r in tables["fact_order"].select("customer_key", "order_date_key").collect():
        if r.customer_key in person and r.order_date_key in month:
            active[person[r.customer_key]].add(month[r.order_date_key])
    expected = defaultdict(int)
    for months in active.values():
        first = min(months)
        for m in months:
            expected[(first // 12, first % 12 + 1, m - first)] += 1
    got = {(r.cohort_year, r.cohort_month, r.months_after): r.persons for r in jobs.customer_cohort_retention(spark, sf_small).collect()}
    assert got == dict(expected)
    assert all(k[2] >= 0 for k in got)
