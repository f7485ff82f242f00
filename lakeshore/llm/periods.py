"""Find stretches of text that repeat with a fixed period, and cut them to one period.

A run is a stretch of words in which every word equals the one a period before it. Each run
holds a Lyndon word as its root: one that sorts before all of its own endings, by one of the
two orders of the alphabet. The longest Lyndon word from a place ends where the next
smaller suffix begins, so every place gives two candidates. Suffix trees of the text and of
its reversal tell how far a candidate goes on to the right and to the left.

Trees are built only where a run can lie: each of its words is in a group of neighbours
that the text has at least twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.batches import map_slices
from lakeshore.llm.shingles import BYTE_VALUES, PLACE, SPACE, mixed, powers
from lakeshore.llm.suffix_tree import SuffixTree

SHORTEST = 12


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller value; the last place holds the smallest."""
    out, open_places, values = [0] * (len(rank) - 1), [], rank.tolist()
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out, np.int64)


def runs_of(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs in a sequence of integers as rows (start, length, period), by start and period.

    A run is as long as it can be, has its smallest period, and is at least ``shortest`` and
    at least two periods long.
    """
    symbols = np.unique(words, return_inverse=True)[1] + 1
    size, there, back = len(symbols), SuffixTree(symbols, both=True), SuffixTree(symbols[::-1])
    start = np.tile(np.arange(size), 2)
    second = np.concatenate([next_smaller(there.rank), next_smaller(there.downward)])
    # The suffix of length 0 stands at place ``size``.
    right = there.common(start, second)
    left = back.common(size - start, size - second)
    period, length = second - start, second - start + left + right
    found = np.stack([start - left, length, period], 1)[length >= np.maximum(2 * period, shortest)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repeated_stretches(words: np.ndarray, document: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Stretches of one document's words in which a run may lie, as (start, end).

    Half of ``shortest`` neighbours within a run recur one period further on or back.
    """
    group = shortest // 2
    size = len(words) - group + 1
    if size < 2:
        return []
    total = sum((words[i:i + size] * PLACE[i] for i in range(group)), mixed(document[:size].astype(np.uint64)))
    total[document[:size] != document[group - 1:]] = np.uint64(0)
    _, place, times = np.unique(total, return_inverse=True, return_counts=True)
    again = (times[place] > 1) & (total != 0)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(again), 1)
    np.add.at(edges, np.flatnonzero(again) + group, -1)
    inside = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    firsts = np.flatnonzero(np.diff(document, prepend=-1))  # two documents' stretches may touch
    borders = np.union1d(np.flatnonzero(inside[1:] != inside[:-1]), firsts[inside[firsts] & inside[firsts + 1]])
    return [(a, b) for a, b in zip(borders, borders[1:]) if inside[a + 1] and b - a >= shortest]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    Returns ``doc_id, runs, collapsed``, one row per input row. Words stand between ASCII
    white space and are numbered from 0. ``runs`` lists (start, length, period) by start, then
    period. ``collapsed`` has the words joined by single spaces, without those that a run
    holds after its first period. A null or blank text has no runs and gives the empty
    string; null ids and repeated rows are kept; other columns are not read. A text is
    handled as a whole within one task, in memory of a few hundred bytes for each word of
    the stretches that repeat.
    """
    def make():
        def work(batch: pa.RecordBatch) -> dict:
            texts = [(t or "").encode("utf-8") for t in batch.column(1).to_pylist()]
            raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
            gaps = np.concatenate([[True], SPACE[raw]])
            edges = np.flatnonzero(gaps[1:] != gaps[:-1])
            starts, stops = edges[::2], edges[1::2]
            up, down = powers(len(raw) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * up[:len(raw)])])
            words = mixed((sums[stops] - sums[starts]) * down[starts])
            document = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
            before = np.searchsorted(document, np.arange(len(texts)))
            found: dict[int, list[np.ndarray]] = {}
            for a, b in repeated_stretches(words, document, shortest):
                runs = runs_of(words[a:b], shortest)
                if len(runs):
                    number = int(document[a])
                    found.setdefault(number, []).append(runs + [a - before[number], 0, 0])
            collapsed = []
            for number, text in enumerate(texts):
                kept = text.split()
                if number in found:
                    runs, change = np.concatenate(found[number]), np.zeros(len(kept) + 1, np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    kept = [w for w, gone in zip(kept, np.cumsum(change).tolist()) if not gone]
                collapsed.append(b" ".join(kept))
            runs = [[dict(zip(("start", "length", "period"), r)) for x in found.get(i, ()) for r in x.tolist()]
                    for i in range(len(texts))]
            return {"doc_id": batch.column(0), "runs": runs, "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}
        return work

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"),
                      "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string", make)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the
    text without repetitions.

    Of equally long runs the one that starts first counts, then the one with the smallest
    period. ``exponent_milli`` is how often its period fits into it, in thousandths.
    """
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = periodic_runs(docs).withColumn("longest", F.array_max(order))
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start"), F.col("longest.length"),
        F.col("longest.period"), F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
