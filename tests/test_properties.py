"""Properties on generated rows: results equal a brute force and do not depend on how
the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from lakeshore.operators.keys import with_dense_ids
from lakeshore.operators.windows import markers_at_or_after

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "", "hot"]), st.integers(0, 40), st.booleans()),
                min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5), per_bucket=st.integers(1, 9))
def test_marker_counts_match_brute_force_under_any_partitioning(spark, rows, parts, per_bucket):
    data = [(k, ts, m, i) for i, (k, ts, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, ts long, m boolean, i int").repartition(parts)
    got = markers_at_or_after(df, ["k"], "ts", F.col("m"), "n", rows_per_bucket=per_bucket)
    expected = sorted((k, ts, i, sum(1 for k2, ts2, m2, _ in data if k2 == k and m2 and ts2 >= ts))
                      for k, ts, m, i in data)
    assert sorted(map(tuple, got.select("k", "ts", "i", "n").collect())) == expected


@SETTINGS
@given(n=st.integers(0, 300), parts=st.integers(1, 9))
def test_dense_ids_cover_one_to_n(spark, n, parts):
    df = spark.range(n, numPartitions=parts)
    ids = sorted(r[0] for r in with_dense_ids(df, "sk").select("sk").collect())
    assert ids == list(range(1, n + 1))
