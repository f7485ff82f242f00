"""Score text quality with a sparse ensemble of readable rules.

Shallow trees over a text's statistics are grown on labelled texts. Every path from a root
to a node is a rule: a conjunction of thresholds. A logistic model with an absolute-value
penalty gives most rules the weight zero; those that remain become one Spark column
expression, so scoring is an ordinary projection.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.splits import held_out
from lakeshore.llm.words import computed_once
from lakeshore.sources.tables import read_table

Rule = tuple[tuple[int, float, bool], ...]  # (statistic, threshold, whether it lies above)

SYMBOLS = "#$%&*|<>{}[]\\^~=+@_/"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of one text, all of it; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda chars: 1 - F.length(F.translate(text, chars, "")) / size
    lines, words = F.split(text, "\n"), F.split(text, " ")
    return {
        "chars": F.log1p(F.length(text)),
        "symbols": share(SYMBOLS),
        "digits": share("0123456789"),
        "stops": share(".,;:!?"),
        "spaces": share(" \t\n"),
        "line_chars": F.log1p(F.length(text) / F.size(lines)),
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "new_words": F.size(F.array_distinct(words)) / F.size(words),
    }


def grow_paths(x: np.ndarray, y: np.ndarray, depth: int, least: int, path: Rule = ()) -> list[Rule]:
    """Paths to all nodes below the root of a tree that splits on the largest fall in variance."""
    if depth == 0 or len(y) < 2 * least or y.min() == y.max():
        return []
    best = (1e-9, 0, 0.0)
    for column in range(x.shape[1]):
        order = np.argsort(x[:, column], kind="stable")
        values, sums = x[order, column], np.cumsum(y[order])
        left = np.arange(1, len(y))
        gain = (sums[:-1] - left * y.mean()) ** 2 / (left * (len(y) - left))
        gain[(values[1:] == values[:-1]) | (left < least) | (len(y) - left < least)] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (float(gain[at]), column, float((values[at] + values[at + 1]) / 2))
    gain, column, threshold = best
    if gain <= 1e-9:
        return []
    above, found = x[:, column] > threshold, []
    for side in (True, False):
        longer = (*path, (column, threshold, side))
        found += [longer, *grow_paths(x[above == side], y[above == side], depth - 1, least, longer)]
    return found


def holds(rules: list[Rule], x: np.ndarray) -> np.ndarray:
    """(rows, rules): 1 where a rule's conditions all hold."""
    return np.stack([np.logical_and.reduce([(x[:, c] > t) == above for c, t, above in r]) for r in rules], 1).astype(float)


def lasso_logistic(a: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the logistic loss plus ``penalty`` times the sum
    of the weights' sizes, by accelerated proximal gradient steps."""
    a = np.column_stack([a, np.ones(len(a))])
    step = 4 / np.linalg.eigvalsh(a.T @ a / len(a))[-1]
    weights = ahead = np.zeros(a.shape[1])
    pace = 1.0
    for _ in range(rounds):
        moved = ahead - step * (a.T @ (1 / (1 + np.exp(-a @ ahead)) - y)) / len(y)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, weights, pace = moved + (pace - 1) / faster * (moved - weights), moved, faster
    return weights[:-1], float(weights[-1])


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 5e-4,
              seed: int = 5) -> dict:
    """Fit the ensemble to statistics ``x`` and labels ``y`` of 0 and 1."""
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    for _ in range(trees if len(y) else 0):
        rows = rng.integers(0, len(y), min(len(y), 2000))
        columns = np.sort(rng.choice(x.shape[1], min(4, x.shape[1]), replace=False))
        rules += [tuple((int(columns[c]), t, above) for c, t, above in r)
                  for r in grow_paths(x[np.ix_(rows, columns)], y[rows], depth, max(2, len(rows) // 200))]
    rules = list(dict.fromkeys(rules))
    if not rules:  # one label only, or none: the share of ones is all there is to learn
        rate = (y.sum() + 0.5) / (len(y) + 1)
        return {"rules": [], "weights": [], "intercept": float(np.log(rate / (1 - rate)))}
    weights, intercept = lasso_logistic(holds(rules, x), y, penalty)
    kept = np.flatnonzero(weights)
    return {"rules": [rules[i] for i in kept], "weights": weights[kept].tolist(), "intercept": intercept}


def rule_score(model: dict, statistics: list[Column]) -> Column:
    """The fitted ensemble as one column expression, between 0 and 1."""
    def term(rule: Rule, weight: float) -> Column:
        tests = [statistics[c] > t if above else statistics[c] <= t for c, t, above in rule]
        return F.when(reduce(Column.__and__, tests), F.lit(weight)).otherwise(F.lit(0.0))

    total = reduce(Column.__add__, map(term, model["rules"], model["weights"]), F.lit(model["intercept"]))
    return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> dict:
    """Learn from about ``rows`` labelled documents at most, chosen by a hash of their ids.

    ``labels`` holds (doc_id, quality); rows with a null in either are left out, and a
    repeated id weighs as often as it occurs.
    """
    labels = labels.select("doc_id", "quality").filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    share = min(1.0, rows / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003
    statistics = docs.filter(drawn).select("doc_id", *(c.alias(k) for k, c in text_statistics(F.col("text")).items()))
    data = statistics.join(labels.filter(drawn), "doc_id").orderBy("doc_id").drop("doc_id").toPandas().to_numpy(float)
    return fit_rules(data[:, :-1], data[:, -1])


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``score``, the probability of good quality, to every row; only ``text`` is read for it."""
    statistics = text_statistics(F.col("text"))
    inner = computed_once(docs, "_statistics", F.struct(*(c.alias(k) for k, c in statistics.items())))
    return inner.withColumn("score", rule_score(model, [F.col("_statistics")[k] for k in statistics])).drop("_statistics")


def document_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = docs.select("doc_id", "text")
    model = fit_quality(docs.filter(~held_out("doc_id")), labels.filter(~held_out("doc_id")))
    return score_quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                             (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
