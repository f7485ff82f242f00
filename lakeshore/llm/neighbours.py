"""Approximate nearest neighbours by an adaptive scan over dimensions.

All vectors are turned by one random rotation, after which any few of their dimensions
estimate the whole distance. Vectors are dealt into lists around fitted centres; a query
visits the lists nearest to it. Within a list the distance is summed up block by block of
dimensions, and after each block a hypothesis test gives up the candidates whose partial
distance already shows that they are farther than the nearest found so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.batches import map_slices
from lakeshore.sources.tables import read_table

DOUBT = 2.1  # how sure the test is before it gives a candidate up; higher loses fewer
COLUMN_BLOCK = 16  # dimensions summed between two tests
BLOCK_ROWS = 20_000  # vectors of a list that one task scans at a time


def usable(vector: Column) -> Column:
    """Vectors that are not null, empty or all zero and hold only finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array | pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy())


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def fit_index(sample: np.ndarray, lists: int, near: int = 10, aim: float = 0.985, seed: int = 11) -> dict:
    """Rotation, list centres, and the number of lists a query must visit.

    That number is the smallest with which queries drawn from the sample find a share
    ``aim`` of their ``near`` true neighbours in the sample.
    """
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    points = sample @ rotation
    centres = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
    for _ in range(12):
        owner = squared(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points)
        sizes = np.bincount(owner, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    owner = squared(points, centres).argmin(1)
    asked = rng.choice(len(points), min(300, len(points)), replace=False)
    true = np.argsort(squared(points[asked], points), axis=1)[:, 1:near + 1]
    ranks = np.argsort(np.argsort(squared(points[asked], centres), axis=1), axis=1)
    needed = np.take_along_axis(ranks, owner[true], axis=1).ravel()  # a neighbour's list, by nearness to the query
    probes = int(np.quantile(needed, aim, method="higher")) + 1 if needed.size else 1
    return {"rotation": rotation, "centres": centres, "probes": min(len(centres), probes + 1)}


def scan(query: np.ndarray, points: np.ndarray, near: int, chunk: int = 1024) -> np.ndarray:
    """Places of likely nearest points to ``query``, by partial distances; both are rotated."""
    size = points.shape[1]
    best, found = np.empty(0), np.empty(0, int)
    for start in range(0, len(points), chunk):
        part = points[start:start + chunk]
        alive, total = np.arange(len(part)), np.zeros(len(part))
        limit = best[near - 1] if len(best) >= near else np.inf
        for used in range(0, size, COLUMN_BLOCK):
            columns = slice(used, used + COLUMN_BLOCK)
            total = total + ((part[alive, columns] - query[columns]) ** 2).sum(1)
            seen = min(size, used + COLUMN_BLOCK)
            # Beyond this, the distance is larger than the limit with high confidence.
            bound = limit if seen == size else limit * seen / size * (1 + DOUBT / seen ** 0.5) ** 2
            on = total <= bound
            alive, total = alive[on], total[on]
        best, found = np.concatenate([best, total]), np.concatenate([found, alive + start])
        if len(best) > near:
            # Equal distances stay, for the tie is settled later by id.
            on = best <= np.partition(best, near - 1)[near - 1] * (1 + 1e-9)
            best, found = best[on], found[on]
            order = np.argsort(best, kind="stable")
            best, found = best[order], found[order]
    return found


def nearest_neighbours(vectors: DataFrame, queries: Column, near: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_rows: int = 20_000) -> DataFrame:
    """The ``near`` nearest other vectors, by Euclidean distance, of each row where ``queries`` holds.

    Returns ``query_id, rank, vec_id, score``; the score is the exact distance in double
    precision, ties go to the smaller id. Null ids, unusable vectors and those of another
    length than most take no part. Rotation and list centres are fitted on about
    ``sample_rows`` vectors; every vector is indexed. Of equal vectors only the
    ``near + 1`` smallest ids can be answers, so the others are left out of the lists.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), queries.alias("asked")).filter(
        F.col("id").isNotNull() & usable(F.col("vector")))
    out = "query_id long, vec_id long, score double"
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == sizes["size"])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < min(1.0, sample_rows / sizes["count"]) * 1_000_003
    sample = rows.filter(drawn).select("id", "vector").orderBy("id").toPandas()
    if sample.empty:
        sample = rows.select("id", "vector").limit(near).toPandas()
    index = fit_index(matrix(sample["vector"]).astype(float), lists=max(1, min(512, int(sizes["count"] ** 0.5 / 2))), near=near)
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def place(count: int):
        def make():
            centres, rotation = shared.value["centres"], shared.value["rotation"]

            def work(batch: pa.RecordBatch) -> dict:
                far = squared(matrix(batch.column(1)) @ rotation, centres)
                nearest = np.argpartition(far, count - 1, axis=1)[:, :count] if count < len(centres) else (
                    np.tile(np.arange(len(centres)), (len(far), 1)))
                return {"id": batch.column(0), "vector": batch.column(1), "lists": list(nearest.astype(np.int32))}
            return work
        return make

    schema = "id long, vector array<float>, lists array<int>"
    same = Window.partitionBy("vector").orderBy("id")
    told = rows.select(F.col("id").cast("long"), F.col("vector").cast("array<float>"), "asked")
    first = told.select("id", "vector", F.row_number().over(same).alias("copy")).filter(F.col("copy") <= near + 1)
    members = map_slices(first.select("id", "vector"), schema, place(1)).select("id", "vector", F.col("lists")[0].alias("list"))
    sizes_by_list = members.groupBy("list").count().select("list", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    blocks = {r["list"]: r["blocks"] for r in sizes_by_list.collect()}  # one number per centre
    count = F.create_map(*(F.lit(int(x)) for pair in blocks.items() for x in pair))
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), count[F.col("list")]).cast("int"))
    asked = map_slices(told.filter("asked").select("id", "vector"), schema, place(index["probes"]))
    asked = asked.select("id", "vector", F.explode("lists").alias("list")).filter(F.col("list").isin(*blocks))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), count[F.col("list")] - 1)))

    def search(points: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(points) and len(wanted):
            ids, exact = points["id"].to_numpy(), matrix(points["vector"]).astype(float)
            turned = exact @ shared.value["rotation"]
            for query_id, vector in zip(wanted["id"], wanted["vector"]):
                vector = np.asarray(vector, float)
                found = scan(vector @ shared.value["rotation"], turned, near + 1)
                found = found[ids[found] != query_id]
                score = np.sqrt(((exact[found] - vector) ** 2).sum(1))
                order = np.lexsort((ids[found], score))[:near]
                parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][order], "score": score[order]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = members.groupBy("list", "block").cogroup(asked.groupBy("list", "block")).applyInPandas(search, out)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= near).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding, among all embeddings."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
