"""Operators on small rows built here, checked against brute force or known answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from lakeshore.operators.keys import with_dense_ids
from lakeshore.operators.loading import normalize_repeating_group
from lakeshore.operators.quality import DataQualityError, check_expected, raise_on_failure, unique_checks
from lakeshore.operators.ranking import top_with_ties
from lakeshore.operators.relational import except_distinct
from lakeshore.operators.windows import markers_at_or_after
from lakeshore.plans import olap, rentals
from lakeshore.plans.trips import load_months
from lakeshore.plans.weblogs import parse_access_log


def test_dense_ids_are_consecutive_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") % 3)
    ids = [r[0] for r in with_dense_ids(df, "sk").select("sk").collect()]
    assert sorted(ids) == list(range(1, 1001))


def test_repeating_group_becomes_rows(spark):
    # Invented for this test: crates with a list of parts each, one of them empty.
    crates = spark.createDataFrame([(1, "red", ["cog", "axle", "cog"]), (2, "blue", ["lamp"]), (3, "grey", [])],
                                   "crate int, colour string, parts array<string>")
    rows = normalize_repeating_group(crates, ["crate"], "parts", "part")
    assert sorted(map(tuple, rows.collect())) == [(1, 1, "cog"), (1, 2, "axle"), (1, 3, "cog"), (2, 1, "lamp")]


def _brute_force_markers(rows, frame):
    out = []
    for r in rows:
        same = [x for x in rows if x[0] == r[0]]
        if frame == "range":
            n = sum(1 for x in same if x[2] and x[1] >= r[1])
        else:
            order = sorted(same, key=lambda x: (x[1], x[3]), reverse=True)
            idx = order.index(r)
            n = sum(1 for x in order[: idx + 1] if x[2])
        out.append((r[0], r[1], r[3], n))
    return sorted(out)


@pytest.mark.parametrize("frame", ["range", "rows"])
def test_markers_at_or_after_matches_brute_force(spark, frame):
    # A hot user spread over many buckets, ties on ts, a marker sharing a ts with a play.
    rows = [("hot", ts, ts % 7 == 0, i) for i, ts in enumerate(range(0, 4000, 13))]
    rows += [("u2", 10, True, 1000), ("u2", 10, False, 1001), ("u2", 5, False, 1002), ("u2", 30, True, 1003),
             ("", 7, False, 1004), ("", 7, True, 1005)]
    df = spark.createDataFrame(rows, "user string, ts long, is_marker boolean, seq int")
    got = markers_at_or_after(df, ["user"], "ts", F.col("is_marker"), "n", frame=frame,
                              tie_breakers=("seq",), rows_per_bucket=7)
    assert sorted(map(tuple, got.select("user", "ts", "seq", "n").collect())) == _brute_force_markers(rows, frame)


def test_markers_equal_plain_window(spark, sf_mid):
    from lakeshore.sources.tables import read_table

    ev = read_table(spark, sf_mid, "listen_events").select("userId", "ts", "page", "sessionId", "itemInSession")
    w = Window.partitionBy("userId").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, 0)
    plain = ev.withColumn("n", F.sum((F.col("page") == "Home").cast("int")).over(w))
    bucketed = markers_at_or_after(ev, ["userId"], "ts", F.col("page") == "Home", "n")
    assert plain.exceptAll(bucketed.select(*plain.columns)).isEmpty()
    assert bucketed.select(*plain.columns).exceptAll(plain).isEmpty()


def test_top_with_ties_keeps_all_maxima(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "artist string, plays long")
    assert sorted(r.artist for r in top_with_ties(counts, "plays").collect()) == ["a", "b"]


def _store_sales(spark, rows):
    return spark.createDataFrame(rows, "month int, country string, amount decimal(9,2)")


def test_cube_equals_grouping_sets_equals_union(spark):
    # Invented for this test: sales of two countries over three months, one cell missing.
    rows = [(1, "Nordland", Decimal("10.50")), (1, "Sudland", Decimal("4.25")), (2, "Nordland", Decimal("7.00")),
            (3, "Nordland", Decimal("1.25")), (3, "Sudland", Decimal("20.00"))]
    sales = _store_sales(spark, rows)
    cube = olap.revenue_cube(sales)
    sets = olap.revenue_grouping_sets(sales)
    union = olap.revenue_cube_by_union(sales)
    assert cube.count() == 5 + 3 + 2 + 1
    assert sorted(map(tuple, cube.collect()), key=str) == sorted(map(tuple, sets.collect()), key=str)
    assert cube.where("grouping_id = 3").first().revenue == Decimal("43.00")
    by_country = {r.country: r.revenue for r in cube.where("grouping_id = 2").collect()}
    assert by_country == {"Nordland": Decimal("18.75"), "Sudland": Decimal("24.25")}
    as_text = {(None if r.month is None else str(r.month), r.country, r.revenue) for r in cube.collect()}
    assert as_text == {tuple(r) for r in union.collect()}


def test_null_country_is_not_a_subtotal(spark):
    sales = _store_sales(spark, [(1, None, Decimal("1.00")), (1, "X", Decimal("2.00"))])
    cube = olap.revenue_cube(sales)
    assert cube.where("country IS NULL AND grouping_id = 0").count() == 1
    assert cube.where("country IS NULL AND grouping_id = 1").count() == 1


def test_grouping_sets_on_empty_input_has_only_a_null_total(spark):
    for report in (olap.revenue_grouping_sets, olap.revenue_cube):
        assert [(r.grouping_id, r.revenue) for r in report(_store_sales(spark, [])).collect()] == [(3, None)]


def test_quality_gate_raises_on_repeated_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    report = unique_checks({"t": df}, [("t", ("k",))])
    assert report.first().observed == 1
    with pytest.raises(DataQualityError):
        raise_on_failure(report)


def test_expected_checks_stop_at_first_mismatch_and_need_tests(spark):
    spark.createDataFrame([(1,), (2,)], "x int").createOrReplaceTempView("check_t")
    assert check_expected(spark, [("SELECT count(*) FROM check_t", [2])]) == 1
    with pytest.raises(DataQualityError):
        check_expected(spark, [("SELECT count(*) FROM check_t", [3]), ("SELECT 1", [1])])
    with pytest.raises(DataQualityError):
        check_expected(spark, [])


def test_rewards_report_refuses_zero_thresholds(spark):
    empty = spark.createDataFrame([], "customer_id long, amount decimal(5,2), payment_date timestamp_ntz")
    with pytest.raises(ValueError):
        rentals.rewards_report(empty, empty, min_purchases=0)


def test_customer_balance_counts_whole_overdue_days(spark):
    renters = spark.createDataFrame([(1,), (2,)], "customer_id long")
    films = spark.createDataFrame([(10, Decimal("2.99"), 3)], "film_id long, rental_rate decimal(4,2), rental_duration smallint")
    inventory = spark.createDataFrame([(100, 10)], "inventory_id long, film_id long")
    rentals_df = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 6, 12), 100),   # 5.5 days held, 3 allowed: 2 late
         (1, dt.datetime(2023, 2, 1), None, 100),                          # not returned: no late fee
         (1, dt.datetime(2023, 8, 1), dt.datetime(2023, 8, 30), 100)],     # after as_of: ignored
        "customer_id long, rental_date timestamp_ntz, return_date timestamp_ntz, inventory_id long")
    payments = spark.createDataFrame([(1, Decimal("1.00"), dt.datetime(2023, 1, 2))],
                                     "customer_id long, amount decimal(5,2), payment_date timestamp_ntz")
    out = {r.customer_id: r for r in rentals.customer_balance(renters, rentals_df, inventory, films, payments).collect()}
    assert out[1].fees == Decimal("5.98") and out[1].late == 2 and out[1].paid == Decimal("1.00")
    assert out[1].balance == Decimal("6.98")
    assert out[2].balance == Decimal("0.00")


def test_log_lines_with_line_separators_and_control_characters(spark):
    # Invented for this test: text after the size on a good line, and a control character in a host.
    line = 'h\u0001x - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 12'
    lines = spark.createDataFrame([(line + tail,) for tail in ("", "\r", " \u0085more", "\u2028", "\nnext")], "value string")
    for r in parse_access_log(lines).collect():
        assert (r.parsed, r.host, r.endpoint, r.status, r.size) == (True, "h\u0001x", "/a", 200, 12)


def test_month_without_trips_replaces_its_old_rows(spark, tmp_path):
    schema = "trip_id long, start_time timestamp_ntz"
    trips = spark.createDataFrame([(1, dt.datetime(2018, 3, 5))], schema)
    none = spark.createDataFrame([], schema)
    path = str(tmp_path / "trips")
    assert load_months(spark, none, path, "2018-02", "2018-02", "months_test").count() == 0
    assert load_months(spark, trips, path, "2018-03", "2018-03", "months_test").count() == 1
    assert load_months(spark, none, path, "2018-03", "2018-03", "months_test").count() == 0


def test_set_difference_reduces_repeated_rows_before_the_shuffle(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pages = spark.range(10_000).selectExpr("IF(id < 9990, 'Home', IF(id < 9995, NULL, CAST(id AS STRING))) AS page")
        left = except_distinct(pages, spark.createDataFrame([("9996",), ("9997",), ("other",)], "page STRING"))
        assert sorted((r.page for r in left.collect()), key=str) == ["9995", "9998", "9999", "Home", None]
        assert except_distinct(pages, pages.where("page IS NULL")).where("page IS NULL").isEmpty()
        left.explain()
        assert "Join" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
