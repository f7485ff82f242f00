"""Quality checks and profiles on rows built here, including NULL and NaN values."""

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import quality as q


@pytest.fixture()
def tables(spark):
    # Made-up parent and child rows with a NULL key, an orphan and a NaN measure.
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, name string")
    child = spark.createDataFrame([(10, 1, 3.0), (11, None, float("nan")), (12, 7, 2.5), (13, 2, None)],
                                  "cid long, pid long, age double")
    return {"parent": parent, "child": child}


def test_not_null_unique_and_references(tables):
    nn = {r.check: r.observed for r in q.not_null_checks(tables, [("child", "pid"), ("child", "age")]).collect()}
    assert nn == {"not_null:child.pid": 1, "not_null:child.age": 1}
    uniq = q.unique_checks(tables, [("parent", ("id",)), ("child", ("cid",))]).collect()
    assert {r.check: (r.observed, r.passed) for r in uniq} == {"unique:parent(id)": (1, False),
                                                             "unique:child(cid)": (0, True)}
    refs = q.reference_checks(tables, [("child", "pid", "parent", "id")]).first()
    assert (refs.check, refs.observed, refs.passed) == ("references:child.pid->parent.id", 1, False)


def test_domain_rules_share_a_scan_and_nan_is_not_whole(tables):
    rules = [("whole_age", "child", "age", ~F.isnan("age") & ((F.col("age") % 1) == 0)),
             ("small_age", "child", "age", F.col("age") < 3)]
    out = {r.check: r.observed for r in q.domain_checks(tables, rules).collect()}
    assert out == {"domain:whole_age": 2, "domain:small_age": 2}


def test_counts_profiles_and_schema(spark, tables):
    counts = {r.table_name: r.row_count for r in q.table_counts(tables).collect()}
    assert counts == {"parent": 3, "child": 4}
    profile = q.null_profile(tables["child"], drop_above_pct=20).collect()
    assert [(r.column_name, r.null_count, r.null_pct, r.drop_candidate) for r in profile] == [
        ("age", 1, 25, True), ("pid", 1, 25, True), ("cid", 0, 0, False)]
    desc = q.describe(tables["child"].where(~F.isnan("age")), "age").first()
    assert desc.n == 2 and desc.min_age == 2.5 and desc.max_age == 3.0
    freq = {tuple(r)[:2]: r["count"] for r in q.value_profile(tables["parent"], "id", "name").collect()}
    assert freq == {(1, "a"): 1, (2, "b"): 2}
    schema = [tuple(r) for r in q.schema_rows(spark, {"child": tables["child"]}).collect()]
    assert schema == [("child", "cid", 1, "bigint"), ("child", "pid", 2, "bigint"), ("child", "age", 3, "double")]


def test_has_rows_gate(spark):
    empty = spark.createDataFrame([], "x int")
    with pytest.raises(q.DataQualityError):
        q.raise_on_failure(q.check_has_rows(empty, "empty"))
    assert q.check_has_rows(spark.range(1), "one").first().passed
