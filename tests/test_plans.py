"""Plan checks over the read-only jobs: no cartesian products, no nested-loop joins
and no Python evaluation; scans read only the columns a job needs."""

import inspect

import pytest

from lakeshore.plans import listening, olap, quality, rentals, ssb, text, travel, trips, weblogs

# Jobs that write tables as part of their work are exercised elsewhere.
WRITING = {"listening_star_upsert_job", "listening_star_warehouse_job", "listening_star_lake_job",
           "listening_star_hourly_job", "consolidate_event_files_job", "session_history_job",
           "session_playlist_job", "song_listeners_job", "rental_star_load_job", "arrivals_lake_job",
           "load_trip_month_job", "backfill_trip_months_job", "station_traffic_job", "older_riders_job",
           "younger_riders_job", "rides_per_bike_job", "stations_per_city_job", "trip_duration_facts_job",
           "ssb_colocated_bucketed_job"}

JOBS = [(m.__name__.rsplit(".", 1)[1], name, fn)
        for m in (listening, olap, quality, rentals, ssb, text, travel, trips, weblogs)
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if name.endswith("_job") and not name.startswith("_") and name not in WRITING
        and fn.__module__ == m.__name__]


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_has_no_cartesian_product_or_python(spark, sf_small, capsys, module, name, job):
    df = job(spark, sf_small)
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_projection_reaches_the_scan(spark, sf_small, capsys):
    df = listening.plays_by_hour_job(spark, sf_small)
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_bucketed_colocated_join_has_no_shuffle_before_the_join(spark, sf_small, capsys):
    from lakeshore.plans import ssb

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = ssb.ssb_colocated_bucketed_job(spark, sf_small)
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join_part = plan.split("SortMergeJoin", 1)[1]
    assert "Exchange hashpartitioning(partkey" not in join_part


def test_marker_window_is_shuffled_by_key_and_bucket(spark, sf_small, capsys):
    from pyspark.sql import functions as F

    from lakeshore.operators.windows import markers_at_or_after
    from lakeshore.sources.tables import read_table

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = read_table(spark, sf_small, "listen_events")
        df = markers_at_or_after(events, ["userId"], "ts", F.col("page") == "Home", "n")
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    window_input = plan.split("Window [sum(_mark", 1)[1].split("\n")[1:4]
    assert any("hashpartitioning(_g0" in line and "_g1" in line for line in window_input), window_input
