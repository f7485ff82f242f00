"""Find benchmark items inside training documents, with substituted words allowed.

Both sides are cut into words. A spaced seed is a mask over a span of words: the words it
selects are hashed, the others may differ. Documents and items that share a hash are laid
over each other at that place and compared word by word; the best run of agreeing words,
with a penalty for each difference, decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.words import computed_once, word_list
from lakeshore.sources.tables import read_table

# Places within a span of eight words that are hashed. For any one substituted word in the
# span at least one mask passes over it.
MASKS = ((0, 1, 2, 5, 6), (0, 3, 4, 5, 7), (1, 2, 3, 4, 6))
SPAN = 8
MOST_SEEDS = 4_000_000  # hashes of all items up to which they are sent to every task


def seeds(at: Column) -> list[Column]:
    """Hashes of the span of ``words`` that begins at place ``at``, one per mask."""
    return [F.xxhash64(F.lit(i), *(F.get("words", at + p) for p in mask)) for i, mask in enumerate(MASKS)]


def run_seed(at: Column, length: int) -> Column:
    """Hash of ``length`` neighbouring ``words`` from place ``at`` on."""
    return F.xxhash64(F.lit(-length), *(F.get("words", at + p) for p in range(length)))


def spans(rows: DataFrame, length: Column) -> DataFrame:
    """A row for each run of ``length`` words; shorter texts give none."""
    last = F.size("words") - length
    return rows.filter(last >= 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))


def best_run(same: Column) -> Column:
    """The highest sum over a run of neighbours, an agreement counting 1 and a difference -1,
    as struct(run, best)."""
    zero = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def add(so_far: Column, agrees: Column) -> Column:
        run = F.greatest(so_far["run"] + F.when(agrees, 1).otherwise(-1), F.lit(0))
        return F.struct(run.alias("run"), F.greatest(so_far["best"], run).alias("best"))
    return F.aggregate(same, zero, add)["best"]


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: int = 11) -> DataFrame:
    """Overlaps of documents with benchmark items: ``doc_id, item_id, overlap, item_words``.

    ``overlap`` is the number of agreeing words less that of differing ones in the best
    common run. It must reach ``least``, or four fifths of a shorter item. A run of at
    least ``SPAN`` words in which no two substitutions are closer than a span is always
    found, and so is an item of fewer words. Null and empty texts overlap with nothing; repeated rows and repeated ids give one row per pair of ids. Only documents that
    overlap are returned.
    """
    items = benchmark.select("item_id", word_list(F.col("text")).alias("words")).filter(F.size("words") > 0)
    # An item shorter than a span can only reach its four fifths by that many neighbouring words.
    enough = F.least(F.lit(least), F.ceil(F.size("words") * 0.8)).cast("int")
    short = F.size("words") < SPAN
    words, lengths = items.agg(F.sum(F.size("words")), F.collect_set(F.when(short, F.greatest(enough, F.lit(1))))).first()
    at = F.col("at")
    seeded = spans(items.filter(~short), F.lit(SPAN)).withColumn("seed", F.explode(F.array(*seeds(at))))
    for n in lengths:
        seeded = seeded.unionByName(spans(items.filter(short & (F.greatest(enough, F.lit(1)) == n)), F.lit(n)).withColumn("seed", run_seed(at, n)))
    seeded = seeded.select("item_id", F.col("words").alias("item"), at.alias("item_at"), "seed")
    # Items can be many; they are sent to all tasks only when counted to be few.
    if (words or 0) * len(MASKS) <= MOST_SEEDS:
        seeded = F.broadcast(seeded)
    texts = spans(computed_once(docs, "words", word_list(F.col("text"))).select("doc_id", "words"),
                  F.lit(min(lengths, default=SPAN)))
    hashes = F.array(*seeds(at), *(run_seed(at, n) for n in lengths))
    hits = texts.select("doc_id", "words", "at", F.explode(hashes).alias("seed")).join(seeded, "seed")
    # The whole item and the words it lies over; hits of one alignment give equal rows.
    back = F.least("at", "item_at")
    length = F.size("item")
    pairs = hits.select("doc_id", "item_id", F.size("item").alias("item_words"),
                        F.slice("words", F.col("at") - back + 1, length).alias("own"),
                        F.slice("item", F.col("item_at") - back + 1, length).alias("theirs")).distinct()
    size = F.least(F.size("own"), F.size("theirs"))
    same = F.zip_with(F.slice("own", 1, size), F.slice("theirs", 1, size), lambda a, b: a == b)
    found = pairs.withColumn("overlap", best_run(same)).groupBy("doc_id", "item_id").agg(
        F.max("overlap").alias("overlap"), F.max("item_words").alias("item_words"))
    return found.filter(F.col("overlap") >= F.least(F.lit(least), F.ceil(F.col("item_words") * 0.8)))


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
