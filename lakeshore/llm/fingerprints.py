"""Fingerprints of documents that stay alike when a part of the text changes.

A document's terms are its distinct words. Only terms within a band of inverse document
frequency count: the most frequent say nothing about a document, and the rarest are mostly
slips. The band's lexicon is dealt into random subsets, and the hash of a document's sorted
terms in one subset is one mark of its fingerprint. An edit changes the marks of those
subsets only that hold one of the changed terms, so the share of equal marks tells how much
two documents have in common.

Long documents have terms in every subset, and any edit would change all marks. So each
document uses subsets of a thinned lexicon that leave it a few dozen terms, and once more
the half of them, by which documents of up to twice the size can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored
from lakeshore.llm.words import computed_once, word_list

# A term belongs to the lexicon if the documents' terms hold it at least once in LEXICON
# times, so it never has more terms than that. Its bitmap takes 256 KB at every size of table.
LEXICON, BITS = 1 << 17, 21
MOST = 0.2  # share of the documents above which a term is too frequent
SUBSETS, TERMS = 64, 48


def document_terms(text: Column) -> Column:
    return F.transform(F.array_distinct(word_list(F.coalesce(text, F.lit("")))), lambda w: F.xxhash64(w))


def term_lexicon(docs: DataFrame) -> Column:
    """The terms of the band over all of ``docs``, as a constant bitmap of their hashes."""
    found = docs.select(F.explode(document_terms(F.col("text"))).alias("term"))
    terms = stored(found.groupBy("term").agg(F.count("*").alias("documents")), "document-terms")
    total = terms.agg(F.sum("documents")).first()[0] or 0
    chosen = terms.filter((F.col("documents") * LEXICON >= total) & (F.col("documents") <= MOST * docs.count()))
    place, cells = place_of(F.col("term")), ["0"] * (1 << BITS - 6)
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    for cell in chosen.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).collect():
        cells[cell["cell"]] = str(cell["bits"])
    return F.split(F.lit(" ".join(cells)), " ").cast("array<bigint>")


def place_of(term: Column) -> Column:
    return term.bitwiseAND((1 << BITS) - 1)


def with_fingerprint(docs: DataFrame, lexicon: Column, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the column ``text`` as column ``name``.

    Equal texts have equal fingerprints. A text without a term of the lexicon is known by all
    its words, and one without words by its characters; null counts as empty. A fingerprint
    reads ``level:marks``: how often the lexicon was halved, and the marks joined by dots.
    """
    def term_bit(term: Column) -> Column:
        place = place_of(term)
        return F.getbit(F.get(lexicon, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int"))

    rows = computed_once(docs, "_words", document_terms(F.col(text)))
    rows = computed_once(rows, "_band", F.filter("_words", lambda t: term_bit(t) == 1))
    terms = F.when(F.size("_band") > 0, F.col("_band")).when(F.size("_words") > 0, F.col("_words")).otherwise(
        F.array(F.xxhash64(F.coalesce(F.col(text), F.lit("")))))
    rows = computed_once(rows, "_terms", terms)
    level = F.greatest(F.lit(0), F.floor(F.log2(F.size("_terms") / TERMS))).cast("int")
    rows = computed_once(rows, "_level", level)
    # Bits of a term's hash that are not used for its place in the lexicon thin it out and deal it.
    thinned = F.filter("_terms", lambda t: F.shiftright(t, 32).bitwiseAND(F.expr("shiftleft(1L, _level) - 1")) == 0)
    rows = computed_once(rows, "_thinned", F.array_sort(thinned))
    halved = F.filter("_thinned", lambda t: F.shiftright(t, 32).bitwiseAND(F.expr("shiftleft(1L, _level)")) == 0)
    rows = computed_once(rows, "_halved", halved)

    def marks(subset_of: str) -> Column:
        of = lambda i: F.filter(subset_of, lambda t: F.shiftright(t, BITS).bitwiseAND(SUBSETS - 1) == i)
        return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: mark(of(i)))
    found = F.concat_ws(":", "_level", F.array_join(F.concat(marks("_thinned"), marks("_halved")), "."))
    return rows.withColumn(name, found).select(*docs.columns, name)


def mark(terms: Column) -> Column:
    return F.lower(F.lpad(F.hex(F.xxhash64(terms).bitwiseAND(0xFFFF)), 4, "0"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal marks of two fingerprints among those that either has, from 0 to 1.

    Documents that differ so much in size that they share no level have 0.
    """
    none = mark(F.array().cast("array<bigint>"))

    def share(x: Column, y: Column) -> Column:
        level = F.greatest(*(parts[0].cast("int") for parts in (x, y)))
        first, second = (F.slice(F.split(parts[1], r"\."), 1 + SUBSETS * (level - parts[0].cast("int")), SUBSETS) for parts in (x, y))
        either = F.filter(F.zip_with(first, second, lambda a, b: F.when((a != none) | (b != none), a == b)), lambda e: e.isNotNull())
        equal = F.transform(F.array(either), lambda e: F.size(F.filter(e, lambda same: same)) / F.greatest(F.size(e), F.lit(1)))[0]
        return F.when(F.abs(x[0].cast("int") - y[0].cast("int")) > 1, 0.0).otherwise(equal)

    # Within an array's function the two fingerprints are split once, not at each use.
    return F.zip_with(F.array(F.split(one, ":")), F.array(F.split(other, ":")), share)[0]
