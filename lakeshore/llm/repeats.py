"""Remove passages that already occurred earlier, in any document.

Every place where ``LENGTH`` bytes begin is a suffix, and a repeated passage is a group of
suffixes that agree through ``LENGTH`` bytes. The suffixes are dealt into groups in passes,
as in a radix sort that begins with the most significant digit and stops at that depth; only
groups of more than one go on to the next pass.

1. The first digit is the smallest hash of all ``GRAM``-byte strings in a suffix's first
   ``LENGTH`` bytes. Neighbouring suffixes mostly share it at the same place, so each run of
   them is one row.
2. The second digit is all the text that a run covers. Runs that agree in it are repeats of
   the earliest one as a whole.
3. The last digit is the ``LENGTH`` bytes themselves. Only the earliest runs of groups that
   the second digit split in several need it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.batches import map_slices
from lakeshore.llm.shingles import BYTE_VALUES, mixed, powers
from lakeshore.llm.sketch import key_bitmap, may_hold
from lakeshore.llm.storage import stored
from lakeshore.sources.tables import read_table

LENGTH, GRAM = 100, 56
MOST_SENT = 2_000_000  # ids that are sent to every task at most
PLACE_BITS = np.uint64(28)
NO_ID = -(2 ** 63)  # stands for a null id, before all others


class HashedText:
    """The UTF-8 bytes of a text with sums from which any substring's hash follows."""

    def __init__(self, text: str | None) -> None:
        self.raw = np.frombuffer((text or "").encode("utf-8"), np.uint8)
        up, self.down = powers(len(self.raw) + 1)
        self.sums = np.zeros(len(self.raw) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.raw] * up[:len(self.raw)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First digit, second digit, first suffix and number of suffixes of every run."""
        size = len(self.raw)
        if size < LENGTH:
            return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
        grams = self.hashes(slice(0, size - GRAM + 1), slice(GRAM, size + 1))
        # The place in the low bits makes the first of equal hashes the smallest.
        least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, LENGTH - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(chosen, prepend=-1))
        counts = np.diff(starts, append=len(chosen))
        chosen = chosen[starts]
        shape = (counts * LENGTH + chosen - starts).astype(np.uint64)
        return grams[chosen], mixed(self.hashes(starts, starts + counts + LENGTH - 1) + shape), starts, counts


def text_version(text: Column) -> Column:
    """Tells apart texts that carry the same id."""
    return (F.xxhash64(F.coalesce(text, F.lit(""))) % (1 << 24)).cast("int")


def later_copies(docs: DataFrame) -> DataFrame:
    """``id, version, size`` of texts that equal that of a document with a smaller id; each
    is a repeat as a whole, so no other step needs to see it."""
    hashed = docs.filter(F.octet_length("text") >= LENGTH).select(
        "id", "version", F.octet_length("text").alias("size"), F.xxhash64("text").alias("h"), F.hash("text").alias("g"))
    first = hashed.groupBy("h", "g", "size").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return hashed.join(first, ["h", "g", "size"]).filter("id > first").select("id", "version", "size").distinct()


STRIDE = 0x61C88647  # sets the keys of one document's runs apart


def first_digits(docs: DataFrame) -> DataFrame:
    """First digits of all runs, with their number in each slice of documents."""
    def make():
        def work(batch: pa.RecordBatch) -> dict:
            found = np.concatenate([HashedText(t).runs()[0] for t in batch.column(1).to_pylist()])
            values, counts = np.unique(found, return_counts=True)
            return {"gram": values.view(np.int64), "times": counts}
        return work

    return map_slices(docs, "gram long, times int", make)


def text_runs(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The runs whose first digit may be in the bitmap ``wanted``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            parts = []
            for i, text, version, mark in zip(*(c.to_pylist() for c in batch.columns)):
                text = HashedText(text)
                grams, bodies, starts, counts = text.runs()
                on = may_hold(shared.value, grams)
                ids = np.full(int(on.sum()), i, np.int64)
                parts.append((ids, np.full(len(ids), version), grams[on].view(np.int64), bodies[on].view(np.int64),
                              starts[on], counts[on]))
            return dict(zip(("id", "version", "gram", "body", "start", "count"), map(np.concatenate, zip(*parts))))
        return work

    return map_slices(docs, "id long, version int, gram long, body long, start int, count int", make)


def suffix_hashes(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The last digit of every suffix in the runs whose place may be in the bitmap ``wanted``.

    A few other runs pass as well; what they add is as true of the texts as the rest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            parts = []
            for i, text, version, mark in zip(*(c.to_pylist() for c in batch.columns)):
                text = HashedText(text)
                _, _, starts, counts = text.runs()
                on = may_hold(shared.value, (starts * STRIDE ^ mark).view(np.uint64))
                at = np.flatnonzero(np.repeat(on, counts))
                parts.append((np.full(len(at), i, np.int64), np.full(len(at), version),
                              text.hashes(at, at + LENGTH).view(np.int64), at))
            return dict(zip(("id", "version", "suffix", "start"), map(np.concatenate, zip(*parts))))
        return work

    return map_slices(docs, "id long, version int, suffix long, start int", make)


def without(raw: bytes, spans: list[tuple[int, int]], characters: bool) -> tuple[bytes, list[dict]]:
    """The bytes outside ``spans``, and the spans joined where they touch.

    With ``characters``, a character that lies only partly in a span stays whole.
    """
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    if characters:
        inside = lambda at: at < len(raw) and raw[at] & 0xC0 == 0x80  # within a character
        for span in joined:
            while span[0] < span[1] and inside(span[0]):
                span[0] += 1
            while span[0] < span[1] and inside(span[1]):
                span[1] -= 1
    edges = [0, *(x for span in joined for x in span), len(raw)]
    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, [{"start": a, "end": b} for a, b in joined]


def remove_repeats(docs: DataFrame, keep: list[str] | None = None, characters: bool = False) -> DataFrame:
    """What is left of every text: ``doc_id, n_bytes, removed, kept`` and the columns in
    ``keep``, one row per input row.

    A byte goes if ``LENGTH`` bytes that cover it also begin earlier: in a document with a
    smaller id, or further ahead in the same one. Matches do not cross documents and are
    judged on the input texts. ``removed`` lists the byte ranges (start, end) that went,
    ``kept`` is the rest as binary. Null texts count as empty, null ids as the smallest;
    rows that agree in id and text are one document and lose the same bytes. Other columns
    are not read. With ``characters``, no character is cut, so ``kept`` is valid UTF-8.
    """
    keep = keep or []
    kept_columns = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    whole_rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"),
                             F.col("text").alias("_text"), text_version(F.col("text")).alias("_version"), *keep)
    docs = whole_rows.select(F.col("_id").alias("id"), F.col("_text").alias("text"), F.col("_version").alias("version"))
    copies = stored(later_copies(docs), "copies")
    # Copies are short rows of ids; beyond this many they are moved instead.
    docs = docs.join(F.broadcast(copies) if copies.count() <= MOST_SENT else copies, ["id", "version"], "left_anti").select(
        "id", "text", "version", F.xxhash64("id").alias("mark"))
    grams = first_digits(docs).groupBy("gram").agg(F.sum("times").alias("times")).filter("times > 1").select("gram")
    grams = stored(grams, "repeated-digits")
    runs = stored(text_runs(docs, key_bitmap(grams, F.col("gram"))).join(grams, "gram"), "repeated-runs")

    bodies = runs.groupBy("gram", "body").agg(F.min(F.struct("id", "start")).alias("first"))
    judged = runs.join(bodies, ["gram", "body"]).withColumn("later", F.struct("id", "start") != F.col("first"))
    whole = judged.filter("later").select("id", "version", "start", (F.col("start") + F.col("count") + LENGTH - 1).alias("end"))

    several = bodies.groupBy("gram").count().filter("count > 1").select("gram")
    suffixes = suffix_hashes(docs, key_bitmap(judged.filter("NOT later").join(several, "gram"),
                                             F.xxhash64("id").bitwiseXOR(F.col("start").cast("long") * STRIDE)))
    first = F.min(F.struct("id", "start")).over(Window.partitionBy("suffix"))
    later = suffixes.withColumn("first", first).filter(F.struct("id", "start") != F.col("first"))
    all_spans = whole.union(later.select("id", "version", "start", F.col("start") + LENGTH)).union(
        copies.select("id", "version", F.lit(0), "size"))
    spans = stored(all_spans.groupBy("id").agg(F.collect_list(F.struct("version", "start", "end")).alias("spans")), "repeated-spans")

    # Documents that lose nothing need not be moved to meet their spans.
    touched = docs.sparkSession.sparkContext.broadcast(key_bitmap(spans, F.xxhash64("id")))
    schema = f"doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary{kept_columns}"

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            out = {"doc_id": [None if i == NO_ID else i for i in batch.column(0).to_pylist()],
                   "n_bytes": [], "removed": [], "kept": []}
            for text, spans, version in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                raw, removed = (text or "").encode("utf-8"), []
                kept = raw
                if spans:
                    kept, removed = without(raw, [(s["start"], s["end"]) for s in spans if s["version"] == version], characters)
                for name, value in (("n_bytes", len(raw)), ("removed", removed), ("kept", kept)):
                    out[name].append(value)
            return out | {f"kept {c}": batch.column(4 + i) for i, c in enumerate(keep)}
        return work

    def part(moved: bool):
        def make():
            def work(batch: pa.RecordBatch) -> dict:
                keys = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
                return dict(enumerate(batch.filter(pa.array(may_hold(touched.value, keys) == moved)).columns))
            return work
        columns = whole_rows.withColumn("_key", F.xxhash64("_id")).select("_id", "_text", "_key", "_version", *keep)
        return map_slices(columns, f"_id long, _text string, _key long, _version int{kept_columns}", make)

    moved = part(True).join(spans, F.col("_id") == F.col("id"), "left")
    still = part(False).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    rows = moved.select("_id", "_text", "spans", "_version", *keep).union(still.select("_id", "_text", "spans", "_version", *keep))
    return map_slices(rows, schema, make)


def document_repeats(docs: DataFrame) -> DataFrame:
    """Per document: how many bytes and stretches are repeats, and a digest of the rest."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs).select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                                       F.sha2("kept", 256).alias("kept_sha256"))


def document_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_repeats(read_table(spark, data_dir, "documents"))
