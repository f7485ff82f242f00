"""Mine phrases whose words stand together more often than their parts would by chance.

The corpus is a weighted de Bruijn graph. Its nodes are short phrases; its edges are the
longest ones, up to ``LONGEST`` words, one for the phrase that begins at each word. An edge
is shorter only where a piece of text ends. So the count of any shorter phrase follows from
the graph: it is the flow through its node, the weights of all edges that begin with it,
and the edges cut short by a piece's end are the correction for its last words. The flow
through the empty phrase is the number of all words.

Two steps keep the graph small and its counts exact. Pairs and triples of neighbours that
are themselves too rare to be part of a result end an edge as well. And a path without
branches is one phrase: one that is always part of the same longer phrase gives way to it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.batches import map_slices
from lakeshore.llm.shingles import BYTE_VALUES, PLACE, mixed, powers
from lakeshore.llm.sketch import key_bitmap, may_hold
from lakeshore.llm.storage import stored
from lakeshore.sources.tables import read_table

LONGEST = 5
UNKNOWN = "und"
LETTER, SPACE, END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[9, 32]] = SPACE
KINDS[[10, 11, 12, 13, *b".,;:!?"]] = END


class Words:
    """All words of a slice of (lang, text) rows, with a hash of each word and its language."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = [(t or "").encode("utf-8").lower() for t in batch.column(1).to_pylist()]
        self.text = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.text, np.uint8)
        kinds = KINDS[raw]
        outside = np.concatenate([[True], kinds != LETTER])
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        self.starts, self.stops = edges[::2], edges[1::2]
        self.piece = np.cumsum(kinds == END)[self.starts]
        self.langs, number = np.unique([x or UNKNOWN for x in batch.column(0).to_pylist()], return_inverse=True)
        document = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, side="right")
        self.lang = number[document]
        up, down = powers(len(raw) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * up[:len(raw)])])
        salts = np.array([hash_of(x) for x in self.langs], np.uint64)
        self.hashes = mixed(mixed((sums[self.stops] - sums[self.starts]) * down[self.starts]) + salts[self.lang])

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each ``size`` neighbours: their hash, and whether they belong to one piece."""
        count = max(0, len(self.hashes) - size + 1)
        total = sum((self.hashes[i:i + count] * PLACE[i] for i in range(size)), np.zeros(count, np.uint64))
        return mixed(total), self.piece[:count] == self.piece[len(self.piece) - count:]


def hash_of(name: str) -> int:
    value = 0
    for byte in name.encode("utf-8"):
        value = (value * 0x100000001B3 + byte + 1) % 2 ** 64
    return value


def frequent_grams(texts: DataFrame, size: int, least: int, shorter: np.ndarray | None = None) -> np.ndarray:
    """A bitmap of the ``size`` neighbours that occur at least ``least`` times.

    Only those are counted whose beginning and end may be in the bitmap ``shorter``.
    """
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            words = Words(batch)
            values, together = words.grams(size)
            if known.value is not None and len(values):
                parts = may_hold(known.value, words.grams(size - 1)[0])
                together = together & parts[:-1] & parts[1:]
            values, times = np.unique(values[together], return_counts=True)
            return {"gram": values.view(np.int64), "times": times}
        return work

    counted = map_slices(texts, "gram long, times long", make).groupBy("gram").agg(F.sum("times").alias("times"))
    return key_bitmap(counted.filter(F.col("times") >= least), F.col("gram"))


def longest_edges(texts: DataFrame, pairs: np.ndarray, triples: np.ndarray) -> DataFrame:
    """``lang, edge, times``: the phrase that begins at each word, as long as the graph has it.

    Equal edges of one slice of texts are one row.
    """
    known = texts.sparkSession.sparkContext.broadcast((pairs, triples))

    def make():
        def work(batch: pa.RecordBatch) -> dict | None:
            at = Words(batch)
            count = len(at.hashes)
            if not count:
                return None
            onward = []  # whether the phrase of 2, 3 ... words from a place goes on from the one before
            for size, bitmap in zip((2, 3), known.value):
                values, together = at.grams(size)
                onward.append(np.concatenate([together & may_hold(bitmap, values), np.zeros(LONGEST, bool)]))
            whole, size, total = np.ones(count, bool), np.ones(count, np.int64), at.hashes * PLACE[0]
            padded = np.concatenate([at.hashes, np.zeros(LONGEST, np.uint64)])
            for i in range(1, LONGEST):
                whole = whole & (onward[0][:count] if i == 1 else onward[1][i - 2:i - 2 + count])
                size += whole
                total += np.where(whole, padded[i:i + count] * PLACE[i], np.uint64(0))
            _, first, times = np.unique(mixed(total), return_index=True, return_counts=True)
            phrases = [at.text[a:b] for a, b in zip(at.starts[first], at.stops[first + size[first] - 1])]
            phrases = [b" ".join(p.replace(b"\t", b" ").split()) if s > 1 else p for p, s in zip(phrases, size[first])]
            return {"lang": at.langs[at.lang[first]], "edge": pa.array(phrases, pa.binary()).cast(pa.string()), "times": times}
        return work

    return map_slices(texts, "lang string, edge string, times long", make)


def joined(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, times`` of all phrases of 1 to ``LONGEST`` words that occur at
    least ``least`` times; the empty phrase, of size 0, has each language's number of words."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    pairs = frequent_grams(texts, 2, least)
    edges = longest_edges(texts, pairs, frequent_grams(texts, 3, least, pairs)).withColumn("words", F.split("edge", " "))
    flow = edges.select("lang", "words", "times", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("size"))
    nodes = flow.groupBy("lang", joined(F.col("words"), 1, F.col("size")).alias("phrase"), "size").agg(F.sum("times").alias("times"))
    return stored(nodes.filter((F.col("times") >= least) | (F.col("size") == 0)), "phrase-counts")


def without_parts(counts: DataFrame) -> DataFrame:
    """The phrases of several words that are not always part of the same longer one.

    If a longer phrase occurs as often, then so does the one between them with one word more
    on either side, so only those are compared.
    """
    words = F.split("phrase", " ")
    inner = counts.filter("size > 2").select("lang", "times", F.explode(F.array(
        joined(words, 1, F.col("size") - 1), joined(words, 2, F.col("size") - 1))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    found = counts.filter("size > 1").join(longer, ["lang", "phrase"], "left")
    return found.filter("longer IS NULL OR longer < times").drop("longer")


def score() -> Column:
    """How much more often a phrase occurs than its parts, in thousandths, from columns a, n,
    l and r. The products may pass 64 bits."""
    a, n, l, r = (f"CAST({c} AS DECIMAL(19, 0))" for c in ("1000 * a", "n", "l", "r"))
    return F.expr(f"({a} * {n}) DIV ({l} * {r})")


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts (columns ``lang`` and ``text``) have A-Z lower-cased and are cut into pieces at
    ``. , ; : ! ?`` and line ends, and those into words at blanks and tabs. A phrase of 2 to
    ``LONGEST`` words must occur ``least`` times; overlapping occurrences count. Cutting it
    in two leaves parts that occur ``l`` and ``r`` times; among ``n`` words its score is
    ``1000 * a * n / (l * r)``, rounded down, at the cut where that is lowest. Phrases that
    always stand in the same longer phrase are left out. Each language gives its first
    ``top`` by score, then by ``a``, then by the phrase itself.

    Null texts are empty, a null language is ``und``, repeated rows count each time, and
    other columns are not read. Languages without such phrases, and empty tables, give no rows.
    """
    counts = phrase_counts(docs, least)
    totals = counts.filter("size = 0").select("lang", F.col("times").alias("n"))
    words = F.split("phrase", " ")
    cuts = without_parts(counts).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("times").alias("a"), "k", joined(words, 1, F.col("k")).alias("head"),
        joined(words, F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r"))
    cut = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    lowest = cut.withColumn("score", score()).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine_phrases(read_table(spark, data_dir, "documents"))
