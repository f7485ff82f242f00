"""Find licence notices and licence texts in documents.

Texts are lower-cased and their punctuation removed. Each licence template is compared with
windows of a document's words, across line breaks, by the Dice coefficient over sets of word
pairs. A window can only reach a threshold if the document shares enough pairs with the
template, so the others are left out before windows are compared.
"""

from __future__ import annotations

import math
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.words import computed_once, word_list
from lakeshore.sources.tables import read_table

# Common wordings of licence notices, by licence.
NOTICES = {
    "MIT": ["Released under the MIT License.", "This software is licensed under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0."],
    "BSD": ["Released under the BSD License.", "Use of this source code is governed by a BSD-style license."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "All rights reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}
STEPS = 16  # a long template's windows begin at every sixteenth of its length


def word_pairs(words: Column) -> Column:
    """A hash of each two neighbours in a list of words, in order; none for fewer than two."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.xxhash64(a, b))


def lookup(pairs: list[int]) -> list[list[int]]:
    """Pairs dealt into short lists by their remainder, so that finding one takes few steps."""
    table: list[list[int]] = [[] for _ in range(max(1, len(pairs)))]
    for pair in pairs:
        table[pair % len(table)].append(pair)
    return table


def holds(table: Column, pair: Column) -> Column:
    return F.array_contains(F.get(table, F.pmod(pair, F.size(table)).cast("int")), pair)


def default_templates(spark: SparkSession) -> DataFrame:
    """Short notices and the full texts in ``licence_texts``, as (licence, text).

    The AGPL's text is the GPL's with the AGPL's name and section 13.
    """
    rows = [(k, t) for k, texts in NOTICES.items() for t in texts]
    rows += [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8"))
             for f in (files("lakeshore.llm") / "licence_texts").iterdir() if f.name.endswith(".txt")]
    return spark.createDataFrame(rows, "licence string, text string")


def nearest_start(marked: Column, size: Column) -> Column:
    """How many pairs from the first on are most similar to a template of ``size`` pairs.

    An odd number in ``marked`` is a pair of the template. Gives struct(dice, fewer, shared,
    pair): the coefficient, the number of distinct pairs below zero, those shared, and the last pair.
    """
    def best(dice: Column, fewer: Column, shared: Column, pair: Column) -> Column:
        return F.struct(dice.alias("dice"), fewer.alias("fewer"), shared.alias("shared"), pair.alias("pair"))

    def add(so_far: Column, pair: Column) -> Column:
        own, shared = so_far["own"] + 1, so_far["shared"] + pair.bitwiseAND(F.lit(1)).cast("int")
        return F.struct(own.alias("own"), shared.alias("shared"), F.greatest(
            so_far["best"], best(2.0 * shared / (own + size), -own, shared, pair)).alias("best"))
    nothing = best(F.lit(0.0), F.lit(0), F.lit(0), F.lit(0).cast("long"))
    zero = F.struct(F.lit(0).alias("own"), F.lit(0).alias("shared"), nothing.alias("best"))
    return F.aggregate(F.array_distinct(marked), zero, add)["best"]


def apart(found: Column) -> Column:
    """Windows in order of preference, without those that earlier ones cover by half, and
    those that cover half of an earlier one."""
    def common(a: Column, b: Column) -> Column:
        return F.greatest(F.least(a["last"], b["last"]) - F.greatest(a["first"], b["first"]) + 1, F.lit(0))

    def taken(kept: Column, x: Column) -> Column:
        covered = F.aggregate(kept, F.lit(0), lambda n, k: n + common(k, x))
        return (2 * covered > x["last"] - x["first"]) | F.exists(kept, lambda k: 2 * common(k, x) > k["last"] - k["first"])
    return F.aggregate(found, F.slice(found, 1, 0), lambda kept, x: F.when(taken(kept, x), kept).otherwise(
        F.concat(kept, F.array(x))))


def scan_licences(docs: DataFrame, templates: DataFrame | None = None, least: float = 0.7) -> DataFrame:
    """Licence notices and texts by document: ``doc_id, line, licence, dice, notice``.

    ``line`` is the line in which the notice begins, counted from 0, and ``notice`` all lines
    that hold a part of it. Of overlapping matches that reach ``least``, the one that explains
    most of the text stays. Null and empty texts, and templates of fewer than two words,
    match nothing; a repeated row gives its notices once. ``templates`` holds (licence, text).
    """
    spark = docs.sparkSession
    templates = templates if templates is not None else default_templates(spark)
    known = [(r.licence, list(dict.fromkeys(r.pairs)), len(r.pairs)) for r in templates.select(
        "licence", word_pairs(word_list(F.col("text"))).alias("pairs")).distinct().collect() if r.pairs]
    widest = (2 - least) / least  # a window's size over its template's, at most
    table = F.broadcast(spark.createDataFrame(
        [(k, pairs, lookup(pairs), len(pairs), math.ceil(len(pairs) / widest - 1e-9), math.ceil(n * widest), max(1, n // STEPS))
         for k, pairs, n in known],
        "licence string, theirs array<long>, table array<array<long>>, size int, fewest int, reach int, step int"))
    every = F.broadcast(spark.createDataFrame([(lookup(list({p for _, pairs, _ in known for p in pairs})),)],
                                              "every array<array<long>>"))
    texts = computed_once(docs.select("doc_id", "text"), "pairs", word_pairs(word_list(F.col("text")))).filter(F.size("pairs") > 0)
    texts = computed_once(texts.crossJoin(every), "shared", F.array_distinct(F.filter(
        "pairs", lambda p: holds(F.col("every"), p)))).drop("every")
    near = texts.join(table, (F.size("shared") >= F.col("fewest")) & (
        F.size(F.array_intersect("shared", "theirs")) >= F.col("fewest")))
    # The lowest bit tells whether the template has the pair.
    near = computed_once(near, "marked", F.transform("pairs", lambda p: F.when(
        holds(F.col("table"), p), p.bitwiseOR(F.lit(1))).otherwise(p.bitwiseAND(F.lit(-2))))).select(
        "doc_id", "text", "licence", "size", "reach", "step", "marked")
    starts = F.filter(F.sequence(F.lit(1), F.size("marked"), F.col("step")), lambda i: (F.col("step") > 1) | (
        F.get("marked", i - 1).bitwiseAND(F.lit(1)) == 1))
    # From each start to the best end, and from there back to the best start.
    ahead = near.withColumn("start", F.explode(starts)).withColumn("ahead", F.slice("marked", F.col("start"), F.col("reach")))
    ahead = computed_once(ahead, "end", F.col("start") - 1 + F.array_position(
        "ahead", nearest_start(F.col("ahead"), F.col("size"))["pair"]).cast("int")).filter(F.col("end") >= F.col("start"))
    ahead = ahead.select("doc_id", "text", "licence", "size", "reach", "marked", "end").withColumn("back", F.reverse(F.slice(
        "marked", F.greatest(F.col("end") - F.col("reach") + 1, F.lit(1)), F.least("end", "reach"))))
    found = computed_once(ahead, "best", nearest_start(F.col("back"), F.col("size"))).filter(F.col("best.dice") >= least)
    gain = 2 * F.col("best.shared") - least * (F.col("size") - F.col("best.fewer"))
    first = F.col("end") - F.array_position("back", F.col("best.pair")).cast("int")
    found = found.groupBy("doc_id", "text").agg(F.collect_set(F.struct(
        F.round(-gain, 6).alias("order"), (-F.col("best.shared")).alias("fewer"), "licence", first.alias("first"),
        (F.col("end") - 1).alias("last"), F.col("best.dice").alias("dice"))).alias("found"))
    found = computed_once(found, "found", F.array_sort("found"))
    found = found.withColumn("lines", F.split("text", "\n")).withColumn("found", F.explode(apart(F.col("found"))))
    of_word = F.flatten(F.transform("lines", lambda t, i: F.array_repeat(i, F.size(word_list(t)))))
    found = computed_once(found, "of_word", of_word)
    line, until = F.get("of_word", F.col("found.first")), F.get("of_word", F.col("found.last") + 1)
    return found.select("doc_id", line.alias("line"), "found.licence", "found.dice",
                        F.array_join(F.slice("lines", line + 1, until - line + 1), "\n").alias("notice"))


def document_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licences(read_table(spark, data_dir, "documents"))
