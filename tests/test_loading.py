"""Loading, staging and user-function helpers on rows built here."""

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import udfs
from lakeshore.operators import loading
from lakeshore.sources import staging


def _tmp():
    return tempfile.mkdtemp(prefix="load-")


def test_reset_then_fact_append_coerces_types(spark):
    root = _tmp()
    loading.reset_tables(spark, {"t_fact": ("id bigint, amount decimal(5,2), at timestamp", f"{root}/f")})
    rows = spark.createDataFrame([("1", "2.50", "x"), ("oops", "123456.00", None)], "id string, amount string, junk string")
    loading.load_fact(spark, rows, "t_fact")
    loading.load_fact(spark, rows, "t_fact")
    got = sorted(map(tuple, spark.table("t_fact").collect()), key=str)
    assert len(got) == 4 and (1, __import__("decimal").Decimal("2.50"), None) in got
    assert all(r[1] is None for r in got if r[0] is None)


def test_dimension_modes_and_unknown_names(spark):
    root = _tmp()
    loading.reset_tables(spark, {"t_dim": ("k int, v string", f"{root}/d")})
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    loading.load_dimension(spark, rows, "t_dim", ["t_dim"], mode="append")
    loading.load_dimension(spark, rows, "t_dim", ["t_dim"], mode="append")
    assert spark.table("t_dim").count() == 2
    loading.load_dimension(spark, rows, "t_dim", ["t_dim"], mode="overwrite")
    assert spark.table("t_dim").count() == 1
    with pytest.raises(ValueError):
        loading.load_dimension(spark, rows, "nope", ["t_dim"])


def test_third_normal_form_join_restores_input(spark):
    lib = spark.createDataFrame([(1, "Rubber Soul", "The Beatles", 1965), (2, "Let It Be", "The Beatles", 1970),
                                 (3, "My Generation", None, 1965)], "album_id int, album string, artist string, year int")
    artists, linked = loading.split_entity(lib, ["artist"], "artist_id")
    assert artists.count() == 2
    back = linked.join(artists, "artist_id").select(*lib.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, lib.collect()), key=str)


def test_defaults_and_added_columns(spark):
    df = spark.createDataFrame([(1, None)], "k int, active int")
    out = loading.with_defaults(df, {"active": 1, "country": "n/a"}, loaded_at=dt.datetime(2024, 1, 1)).first()
    assert (out.active, out.country, out.last_update) == (1, "n/a", dt.datetime(2024, 1, 1))
    loading.replace_table(spark, df, "t_alter", f"{_tmp()}/a")
    assert "single" in loading.add_column(spark, "t_alter", "single", "boolean").columns
    old = spark.createDataFrame([(1,)], "k int")
    assert loading.union_evolving(old, df).where("active IS NULL").count() == 2


def test_bucketed_tables_join_without_a_shuffle(spark, capsys):
    a = spark.range(200).withColumn("v", F.col("id") % 5)
    b = spark.range(200).withColumn("w", F.col("id") % 7)
    ta = loading.write_bucketed(spark, a, "t_bucket_a", f"{_tmp()}/a", ["id"], 4, ["id"])
    tb = loading.write_bucketed(spark, b, "t_bucket_b", f"{_tmp()}/b", ["id"], 4, ["id"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = ta.join(tb, "id")
        capsys.readouterr()
        joined.explain()
        plan = capsys.readouterr().out
        assert joined.count() == 200
        assert "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_json_staging_by_name_and_by_paths(spark):
    root = _tmp()
    # Made-up log lines; the second carries a bad number.
    lines = [{"userId": "7", "ts": 1541106106796, "song": "A"}, {"userId": "8", "ts": "n/a", "song": None}]
    with open(os.path.join(root, "part.json"), "w") as fh:
        fh.write("\n".join(json.dumps(x) for x in lines))
    by_name = staging.stage_json_by_name(spark, root, "userId string, ts long, song string", ["ts"]).collect()
    assert by_name[0].ts == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    by_path = staging.stage_json_by_paths(spark, root, [("uid", "$.userId", "int"), ("ts", "$.ts", "bigint")]).collect()
    assert [(r.uid, r.ts) for r in by_path] == [(7, 1541106106796), (8, None)]


def test_blank_as_null_and_truncation(spark):
    df = spark.createDataFrame([(" \t", "abcdef"), ("", None), ("x", "ab")], "a string, b string")
    out = [tuple(r) for r in staging.cleanse_strings(df, {"b": 3}).collect()]
    assert out == [(None, "abc"), (None, None), ("x", "ab")]


def test_compressed_parts_are_spread(spark):
    root = _tmp()
    for i in range(2):
        with gzip.open(os.path.join(root, f"tickets-{i}.csv.gz"), "wt") as fh:
            fh.write("\n".join(f"{i * 100 + j};{j * 1.5}" for j in range(100)))
    df = staging.stage_compressed_parts(spark, f"{root}/tickets-*", "id double, price double", min_partitions=6)
    assert df.count() == 200 and df.rdd.getNumPartitions() >= 6


def test_group_concat_orders_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (1, "a"), (2, None)], "g int, v string")
    out = {r.g: (r.plain, r.uniq) for r in df.groupBy("g").agg(
        udfs.group_concat("v").alias("plain"), udfs.group_concat("v", distinct=True).alias("uniq")).collect()}
    assert out == {1: ("a, a, b", "a, b"), 2: (None, None)}


def test_sql_functions_and_arrow_udf(spark):
    udfs.create_sql_function(spark, "last_day_of", "d DATE", "DATE", "last_day(d)")
    assert spark.sql("SELECT last_day_of(DATE '2024-02-10') AS d").first().d == dt.date(2024, 2, 29)
    udfs.register_sql_function(spark, "shout", lambda s: None if s is None else s.upper() + "!")
    assert spark.sql("SELECT shout('hi') AS s").first().s == "HI!"
    parse = udfs.arrow_udf(lambda s: {"host": s.split(" ")[0]}, "map<string,string>")
    df = spark.createDataFrame([("h1 rest",)], "line string").select(parse("line").alias("m"))
    assert udfs.spread_map(df, "m", ["host", "missing"]).first().asDict() == {"host": "h1", "missing": None}


def test_table_function_and_parameterised_stock_query(spark):
    from lakeshore.plans.rentals import copies_of_film

    inventory = spark.createDataFrame([(1, 10, 1), (2, 10, 1), (3, 10, 2)], "inventory_id long, film_id long, store_id long")
    rentals = spark.createDataFrame([(2, 5, None), (1, 6, dt.datetime(2023, 1, 2))],
                                    "inventory_id long, customer_id long, return_date timestamp_ntz")
    assert [r.inventory_id for r in copies_of_film(inventory, rentals, 10, 1).collect()] == [1]
    assert [r.inventory_id for r in copies_of_film(inventory, rentals, 10, 1, in_stock=False).collect()] == [2]
    inventory.createOrReplaceTempView("inv_fixture")
    udfs.create_sql_function(spark, "copies_at", "fid BIGINT, sid BIGINT", "TABLE (inventory_id BIGINT)",
                             "SELECT inventory_id FROM inv_fixture WHERE film_id = fid AND store_id = sid")
    assert sorted(r.inventory_id for r in spark.sql("SELECT * FROM copies_at(10, 1)").collect()) == [1, 2]


def test_csv_staging_columnar_copy_and_lake_registration(spark):
    root = _tmp()
    os.makedirs(f"{root}/raw")
    # Made-up ticket rows in a semicolon file with one header line.
    with open(f"{root}/raw/tickets.csv", "w") as fh:
        fh.write("id;section;price\n1;A;10.50\n2;;NA\n3;\"B;C\";7\n")
    schema = "id int, section string, price decimal(8,2)"
    staged = staging.stage_csv(spark, f"{root}/raw", schema, sep=";", null_value="NA")
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(
        [(1, "A", __import__("decimal").Decimal("10.50")), (2, None, None), (3, "B;C", __import__("decimal").Decimal("7.00"))],
        key=str)
    assert staging.stage_csv(spark, f"{root}/raw", schema, sep=";", header_lines=3, null_value="NA").count() == 1
    copy = staging.convert_to_parquet(spark, f"{root}/raw", schema, f"{root}/lake/tickets", sep=";")
    assert copy.count() == 3
    staged.withColumn("part", F.col("id") % 2).write.partitionBy("part").parquet(f"{root}/lake/parts")
    tables = staging.register_lake(spark, f"{root}/lake", {"tickets": False, "parts": True})
    assert spark.table("tickets").count() == 3 and spark.table("parts").count() == 3
    assert set(tables) == {"tickets", "parts"}


def test_denormalize_and_replicated_dimension(spark, capsys):
    # Invented for this test: songs of two albums by one band.
    songs = spark.createDataFrame([(1, "song a", 100), (1, "song b", 11), (2, "song c", 7)],
                                  "album_id int, song string, length int")
    albums = spark.createDataFrame([(1, "first", 10), (2, "second", 10)], "album_id int, album string, artist_id int")
    artists = spark.createDataFrame([(10, "some band")], "artist_id int, artist string")
    wide = loading.denormalize(songs, (albums, ["album_id"]), (artists, ["artist_id"]))
    totals = {r.album: r.total for r in wide.groupBy("album").agg(F.sum("length").alias("total")).collect()}
    assert totals == {"first": 111, "second": 7}
    capsys.readouterr()
    songs.join(loading.replicate(albums), "album_id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_group_concat_in_a_given_order(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 3), (1, None, 1), (1, "b", 4)], "g int, v string, o int")
    out = df.groupBy("g").agg(udfs.group_concat("v", order_by="o").alias("by_o"),
                              udfs.group_concat("v", order_by="o", distinct=True).alias("once"),
                              udfs.group_concat("v", sep="|", distinct=True).alias("uniq")).first()
    assert (out.by_o, out.once, out.uniq) == ("b, a, b", "b, a", "a|b")
