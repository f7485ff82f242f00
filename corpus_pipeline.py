"""Prepare a corpus for training: from raw documents to token ids.

Each stage is a function of (spark, documents, data folder) and returns the documents it
keeps; every stage's result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.bpe import default_tokenizer, encode_documents
from lakeshore.llm.contamination import find_contamination
from lakeshore.llm.duplicates import near_duplicates
from lakeshore.llm.language import UNKNOWN, fit_languages, identify_languages
from lakeshore.llm.repeats import remove_repeats
from lakeshore.session import new_output_dir
from lakeshore.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names, with ``lang`` as identified.

    Texts without a letter go, and those in which no language reaches half the probability.
    """
    found = identify_languages(docs, fit_languages(docs), keep=COLUMNS)
    known = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return known.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; repeated rows once."""
    copies = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that occurred earlier; texts that nothing is left of go."""
    left = remove_repeats(docs, keep=["lang", "source"], characters=True)
    text = F.col("kept").cast("string")
    return left.filter(F.length("kept") > 0).select("doc_id", text.alias("text"), "lang", "source",
                                                    F.length(text).cast("long").alias("n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = find_contamination(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their number and the text they decode to."""
    return encode_documents(docs, default_tokenizer()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("drop_contaminated", drop_contaminated),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
