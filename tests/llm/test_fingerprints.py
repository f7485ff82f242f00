"""Fingerprints: equal for equal texts, alike after an edit, unlike for other texts."""

import random

from pyspark.sql import functions as F

from lakeshore.llm import fingerprints

SCHEMA = "doc_id long, text string, terms int, level int"  # two extra columns named like inner ones


def marked(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], SCHEMA)
    return fingerprints.with_fingerprint(docs, fingerprints.term_lexicon(docs))


def test_edits_change_few_marks_and_other_texts_share_none(spark):
    # Words made up for this test: many rare ones, and one that every text has.
    rng = random.Random(5)
    texts = [" ".join(["the", *(f"w{rng.randrange(4000)}" for _ in range(rng.choice((40, 150, 600))))]) for _ in range(120)]
    half = [" ".join([*t.split()[:len(t.split()) * 4 // 5], "something", "else"]) for t in texts]
    rows = marked(spark, texts + half).select("doc_id", "fingerprint")
    own, edited = rows.filter(F.col("doc_id") < 120), rows.select((F.col("doc_id") - 120).alias("doc_id"), F.col("fingerprint").alias("e"))
    other = rows.select((F.col("doc_id") - 1).alias("doc_id"), F.col("fingerprint").alias("o"))
    near = own.join(edited, "doc_id").join(other, "doc_id").select(
        fingerprints.likeness(F.col("fingerprint"), F.col("e")).alias("e"), fingerprints.likeness(F.col("fingerprint"), F.col("o")).alias("o"))
    found = near.collect()
    assert sum(r.e > 0.4 for r in found) > 110 and sum(r.o < 0.2 for r in found[:-1]) > 110


def test_equal_texts_and_odd_rows(spark):
    texts = [None, "", "same words here", "same words here", "?!", "?!", "!?", "long " * 20_000, "naïve 日本語"]
    found = [r.fingerprint for r in marked(spark, texts).orderBy("doc_id").collect()]
    assert found[0] == found[1] and found[2] == found[3] and found[4] == found[5]
    assert len(set(found)) == 6


def test_terms_outside_the_band_do_not_count(spark):
    """A word that most texts have leaves no mark where others do."""
    texts = [f"the {i} a{i} b{i}" for i in range(30)] + [f"{i} a{i} b{i}" for i in range(30)]
    found = [r.fingerprint for r in marked(spark, texts).orderBy("doc_id").collect()]
    assert found[:30] == found[30:] and len(set(found)) == 30


def test_no_documents_have_no_fingerprints(spark):
    assert marked(spark, []).count() == 0
