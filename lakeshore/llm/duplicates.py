"""Find near-duplicate documents by min-max hashing and exact confirmation.

Every random permutation of a document's shingle set gives two signature values, the
smallest and the largest, so half the permutations are enough. Documents that agree in a
band of the signature are candidates; their full sets decide.

Groups of copies can be large, so candidates are not paired each with each. Equal sets are
one node. In every band's bucket all nodes are compared with one central node. Pairs that
are still apart afterwards are compared only if a small sketch of both sets leaves room
for a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import map_slices
from lakeshore.llm.components import connected_components
from lakeshore.llm.shingles import mixed, shingle_sets
from lakeshore.session import checkpoint_root
from lakeshore.sources.tables import read_table

# 65 permutations give 130 values in 26 bands of 5. Sets that share four fifths of their
# shingles agree in no band with a probability of 3 in 100,000.
PERMUTATIONS, BAND = 65, 5
CELLS = 1024  # bits of a parity sketch; a much longer comparison would not be compiled


def signatures(sets: list[np.ndarray], seed: int = 99) -> np.ndarray:
    """(sets, 2 * PERMUTATIONS): smallest, then largest values; no set may be empty."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(1, 2 ** 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 2 ** 32, PERMUTATIONS, dtype=np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((2 * PERMUTATIONS, len(sets)), np.uint32)
    for i, (factor, shift) in enumerate(zip(factors, shifts)):
        order = flat * factor
        order ^= order >> np.uint32(15)
        order *= np.uint32(0x2C1B3C6D)
        order += shift
        out[i], out[PERMUTATIONS + i] = np.minimum.reduceat(order, starts), np.maximum.reduceat(order, starts)
    return out.T


def band_keys(signature: np.ndarray) -> np.ndarray:
    bands = signature.reshape(len(signature), -1, BAND).astype(np.uint64)
    keys = np.arange(bands.shape[1], dtype=np.uint64)[None, :].repeat(len(bands), 0)
    for i in range(BAND):
        keys = mixed(keys * np.uint64(31) + bands[:, :, i] + np.uint64(1))
    return keys.view(np.int64)


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def signed_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_id, n_shingles, node, bands``; node and bands are null for empty sets."""
    def make():
        def work(batch: pa.RecordBatch) -> dict:
            sets = shingle_sets([t or "" for t in batch.column(1).to_pylist()], words)
            full = [i for i, s in enumerate(sets) if len(s)]
            nodes, bands = [None] * len(sets), [None] * len(sets)
            if full:
                for i, keys in zip(full, band_keys(signatures([sets[i] for i in full]))):
                    nodes[i], bands[i] = node_of(sets[i]), keys
            return {"doc_id": batch.column(0), "text_id": batch.column(2), "n": [len(s) for s in sets], "node": nodes, "bands": bands}
        return work

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")),
                      "doc_id long, text_id long, n_shingles long, node long, bands array<long>", make)


def compared(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Exact overlap of each pair (a, b) of nodes: ``a, b, shared, size_a, size_b``."""
    def make():
        def work(batch: pa.RecordBatch) -> dict:
            left, right = (shingle_sets(batch.column(i).to_pylist(), words) for i in (2, 3))
            return {"a": batch.column(0), "b": batch.column(1),
                    "shared": [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)],
                    "size_a": [len(x) for x in left], "size_b": [len(y) for y in right]}
        return work

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return map_slices(both.select("a", "b", "text_a", "text_b"),
                      "a long, b long, shared long, size_a long, size_b long", make)


def parity_sketches(texts: DataFrame, words: int) -> DataFrame:
    """``node, size, parities``: a set's size, and one bit for each of CELLS cells of the
    hash space that tells whether an odd number of its shingles lie there."""
    def make():
        def work(batch: pa.RecordBatch) -> dict:
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            odd = [np.bincount((s >> np.uint64(40) & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS) & 1 for s in sets]
            return {"node": batch.column(0), "size": [len(s) for s in sets],
                    "parities": [np.packbits(x.astype(np.uint8)).view(np.int64) for x in odd]}
        return work

    return map_slices(texts.select("node", "text"), "node long, size long, parities array<long>", make)


def alike(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id``, a row per input row.

    Two documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` hundredths of their union. ``component_id`` is the smallest id that links
    lead to, which is the document's own id if it has none. Null and blank texts have no
    shingles and no links. Rows with a null id are returned with a null component. Other
    columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    signed = signed_documents(docs, words).checkpoint()
    # Several texts may share an id, so a set's text is found by both.
    nodes = signed.filter("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_id")).alias("first"), F.first("bands").alias("bands")).select("node", "first.*", "bands")
    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").count().filter("count > 1")
    members = members.join(sizes, "band").checkpoint()

    # The node that meets most others is the likeliest origin of a group of copies.
    weights = members.groupBy("node").agg(F.sum("count").alias("weight"))
    centres = members.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("b"))
    stars = members.select("band", F.col("node").alias("a")).join(centres, "band").filter("a <> b").checkpoint()
    wanted = nodes.select("node", "doc_id", "text_id").join(members.select("node").distinct(), "node", "left_semi")
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id")).join(wanted, ["doc_id", "text_id"])
    texts = texts.groupBy("node").agg(F.max("text").alias("text")).checkpoint()
    likes = alike(F.col("shared"), F.col("size_a"), F.col("size_b"), percent)
    links = compared(stars.select("a", "b").distinct(), texts, words).filter(likes).select("a", "b").checkpoint()
    apart = pairs_left(stars.select("band", F.col("a").alias("node")).join(nodes.select("node", "bands"), "node"),
                       connected_components(links), texts, words, percent)
    more = compared(apart, texts, words).filter(likes).select("a", "b")
    groups = connected_components(links.union(more))
    named = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(smallest, "component").select("node", "component_id")
    return signed.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def pairs_left(members: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of one band's bucket that no links connect yet but that could be alike.

    ``members`` (node, band, bands) leaves out each bucket's centre, with which all were
    compared. Nodes that meet in several bands are paired in the first of them.
    Cells in which the parities of two sets differ each hold a shingle that only one of
    them has. Too many such cells rule a link out for certain, which leaves few pairs even
    in a large group of copies; sets of well over a thousand shingles fill the cells, so
    more of their pairs are compared in full.
    """
    members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    bands = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = members.join(bands.filter("low <> high").select("band"), "band").checkpoint()
    placed = members.join(parity_sketches(texts.join(members.select("node").distinct(), "node"), words), "node")
    x, y = placed.alias("x"), placed.alias("y")
    both = F.col("x.size") + F.col("y.size")
    unlike = sum((F.bit_count(F.col("x.parities")[i].bitwiseXOR(F.col("y.parities")[i])) for i in range(CELLS // 64)), F.lit(0))
    sized = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    could = (F.col("x.component") < F.col("y.component")) & sized & ((100 + percent) * unlike <= (100 - percent) * both)
    before = F.array_position("x.bands", F.col("x.band")).cast("int") - 1
    first = ~F.arrays_overlap(F.slice("x.bands", F.lit(1), before), F.slice("y.bands", F.lit(1), before))
    return x.join(y, (F.col("x.band") == F.col("y.band")) & could & first).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def document_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups by four-word shingles, and whether a document stays as its group's first."""
    return near_duplicates(docs, words=4).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_groups(read_table(spark, data_dir, "documents"))
