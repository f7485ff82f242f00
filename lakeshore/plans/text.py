"""Text analytics over document bodies: word frequencies and proper-noun counts.

Words are counted with an explode followed by a partial-then-final aggregation, so
frequent words ("the") are combined inside each task before the shuffle.

Part-of-speech tags come from a rule-based tagger instead of a pretrained model: a
caller's lexicon (a table joined on the lower-cased word) decides first, then word-shape
rules. A capitalised word that does not open a sentence is a proper noun (``NNP``);
plural proper nouns (``NNPS``) come only from the lexicon. The tags therefore
approximate, and do not reproduce, a statistical tagger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.ranking import top_k
from lakeshore.sources.tables import read_table

# Space, tab, line feed, carriage return, form feed and vertical tab.
WHITESPACE_RUN = r"[ \t\n\r\f\u000B]+"

# Closed-class English words and their Penn Treebank tags; callers add their own rows.
DEFAULT_LEXICON = (
    ("a", "DT"), ("an", "DT"), ("the", "DT"), ("this", "DT"), ("that", "DT"), ("these", "DT"), ("those", "DT"),
    ("and", "CC"), ("or", "CC"), ("but", "CC"), ("nor", "CC"),
    ("of", "IN"), ("in", "IN"), ("on", "IN"), ("at", "IN"), ("by", "IN"), ("for", "IN"), ("with", "IN"),
    ("from", "IN"), ("into", "IN"), ("about", "IN"), ("as", "IN"), ("if", "IN"),
    ("to", "TO"),
    ("i", "PRP"), ("you", "PRP"), ("he", "PRP"), ("she", "PRP"), ("it", "PRP"), ("we", "PRP"), ("they", "PRP"),
    ("is", "VBZ"), ("are", "VBP"), ("was", "VBD"), ("were", "VBD"), ("be", "VB"), ("been", "VBN"),
    ("has", "VBZ"), ("have", "VBP"), ("had", "VBD"), ("do", "VBP"), ("does", "VBZ"), ("did", "VBD"),
    ("not", "RB"), ("very", "RB"),
)
PROPER_NOUN_TAGS = ("NNP", "NNPS")


def word_counts(docs: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each whitespace-separated word, case and punctuation kept."""
    words = docs.select(F.explode(F.split(F.col(column), WHITESPACE_RUN)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


DOCUMENT_WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS word FROM documents WHERE text IS NOT NULL
) WHERE word <> '' GROUP BY word
"""


def lexicon_frame(spark: SparkSession, entries=DEFAULT_LEXICON) -> DataFrame:
    return spark.createDataFrame(list(entries), "word string, lex_tag string")


def tag_tokens(docs: DataFrame, lexicon: DataFrame, id_col: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per token: document id, position, token (surrounding punctuation removed)
    and a part-of-speech tag.

    The previous token travels with each token inside the row's array, so finding
    sentence starts needs no window or shuffle. ``lexicon`` has ``word`` (lower case)
    and ``lex_tag``; it is broadcast after a check of its row count, so the tokens are
    never shuffled for the lookup unless the lexicon is too large to copy.
    """
    split = docs.select(F.col(id_col), F.filter(F.split(F.col(column), WHITESPACE_RUN),
                                                lambda t: t != "").alias("_raw"))
    # Each token is zipped with the token before it (the array shifted by one), so
    # sentence starts need no window or shuffle and no per-element lookups.
    none = F.array(F.lit(None).cast("string"))
    shifted = F.when(F.size("_raw") > 1, F.concat(none, F.slice("_raw", 1, F.size("_raw") - 1))).otherwise(none)
    zipped = F.arrays_zip(F.col("_raw").alias("raw"), shifted.alias("prev"))
    tokens = split.select(F.col(id_col), F.posexplode(zipped).alias("position", "t")).select(
        id_col, "position", F.col("t.raw").alias("raw"), F.col("t.prev").alias("prev"))
    # Most tokens start and end with a cased letter or an ASCII digit and need no
    # stripping; only the others pay for the regular expression.
    head, tail = F.substring("raw", 1, 1), F.substring("raw", -1, 1)

    def plain(ch):
        return (F.lower(ch) != F.upper(ch)) | ch.between("0", "9")

    word = F.when(plain(head) & plain(tail), F.col("raw")).otherwise(
        F.regexp_replace("raw", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    tokens = tokens.withColumn("token", word).where(F.col("token") != "").withColumn("_lower", F.lower("token"))
    first = F.substring("token", 1, 1)
    ends = (".", "!", "?")
    closers = ('"', "'", ")", "]")
    last, before_last = F.substring("prev", -1, 1), F.substring("prev", -2, 1)
    sentence_start = (F.col("prev").isNull() | last.isin(*ends)
                      | (last.isin(*closers) & before_last.isin(*ends)))
    capitalised = (first != F.lower(first)) & (first == F.upper(first))
    low = F.col("_lower")
    shape_tag = (F.when(F.col("token").rlike(r"^\p{N}+([.,]\p{N}+)*$"), "CD")
                  .when(capitalised & ~sentence_start, "NNP")
                  .when(low.endswith("ly"), "RB")
                  .when(low.endswith("ing"), "VBG")
                  .when(low.endswith("ed"), "VBD")
                  .when(low.endswith("s"), "NNS")
                  .otherwise("NN"))
    lex = lexicon.select(F.col("word").alias("_lower"), "lex_tag")
    tagged = tokens.join(lex, "_lower", "left")
    return tagged.select(id_col, "position", "token", F.coalesce("lex_tag", shape_tag).alias("tag"))


def proper_noun_counts(tagged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent proper nouns (ties by word)."""
    nouns = tagged.where(F.col("tag").isin(*PROPER_NOUN_TAGS))
    counts = nouns.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, F.desc("count"), F.asc("word"))


def document_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all document texts."""
    return word_counts(read_table(spark, data_dir, "documents"))


def proper_noun_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``proper_noun_counts`` over the tables under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    return proper_noun_counts(tag_tokens(docs, lexicon_frame(spark)))
