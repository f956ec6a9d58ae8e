"""Summaries and audits of stored tables. All hospitals and figures are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from bedwatch.plans import audits, history
from bedwatch.schemas import COVID, INFO_SCHEMA, MEASURES, QUALITY_SCHEMA

W1, W2, W3 = dt.date(2022, 9, 2), dt.date(2022, 9, 9), dt.date(2022, 9, 23)


def weekly(spark, rows):
    table = spark.createDataFrame(rows, f"hospital_pk string, collection_week date, {COVID} string")
    return table.selectExpr("hospital_pk", "collection_week", *(
        f"cast({COVID if m == COVID else 'null'} as decimal(18,6)) {m}" for m in MEASURES))


def info(spark, hospitals):
    width = len(INFO_SCHEMA) - 2
    return spark.createDataFrame([(pk, state, *[None] * width) for pk, state in hospitals], INFO_SCHEMA)


def test_activity_names_the_earliest_week_of_the_peak(spark):
    facts = weekly(spark, [("H1", W3, "7"), ("H1", W1, "2"), ("H1", W2, "7"), ("H2", W2, None)])
    found = history.hospital_activity_summary(facts, info(spark, [("H1", "CA"), ("H2", "CA"), ("H3", None)]))
    assert sorted(map(tuple, found.collect())) == [
        ("H1", W1, W3, 3, D("7.000000"), W2), ("H2", W2, W2, 1, None, None), ("H3", None, None, 0, None, None)]


def test_week_over_week_needs_the_loaded_week_before(spark):
    facts = weekly(spark, [
        ("H1", W1, "2"), ("H1", W2, "5"), ("H1", W3, "4"),
        ("H2", W1, "9"), ("H2", W3, "1"),                     # no row in the week before
        ("H3", W1, "3"), ("H3", W2, None), ("H3", W3, "8")])  # no value in the week before
    found = history.hospital_week_over_week(facts).collect()
    assert sorted(map(tuple, found)) == [
        ("H1", W2, W1, D("5.000000"), D("2.000000"), D("3.000000")),
        ("H1", W3, W2, D("4.000000"), D("5.000000"), D("-1.000000"))]


def test_constraint_audit_counts_each_rule(spark):
    stored = info(spark, [("H1", "CA  "), ("H1", "CAL"), ("H2", None)])
    facts = weekly(spark, [("H1", W1, "-1"), ("H1", W1, "-2"), ("H1", W1, None), ("H2", None, "1"), ("H2", None, "1")])
    quality = spark.createDataFrame([], QUALITY_SCHEMA)
    found = {(r.table_name, r.rule): r.violations
             for r in audits.stored_constraint_audit(stored, facts, quality).collect()}
    assert found == {
        ("hospital_info", "duplicate_key"): 1, ("hospital_info", "state_too_long"): 1,
        ("hospital_info", "null_key"): 0,
        ("hospital_weekly", "duplicate_key"): 2, ("hospital_weekly", "negative_measure"): 2,
        ("hospital_weekly", "null_key"): 2,
        ("hospital_quality", "duplicate_key"): 0, ("hospital_quality", "nonpositive_rating"): 0,
        ("hospital_quality", "null_key"): 0}
