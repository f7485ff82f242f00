"""Byte-pair encoding and decoding of whole texts with a given tokenizer file.

A word is encoded by dynamic programming over its prefixes. In byte-pair encoding the
last token of a prefix's encoding is unique: it is the one token that ends there and
may stand after the last token of the prefix before it. An automaton over the
vocabulary lists the tokens that end at each place; a test on the two tokens' merge
histories says whether they may be neighbours. Following the stored last tokens back
from the end of the word gives exactly the ids that repeated merging gives.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import map_slices
from lakeshore.sources.tables import read_table

END = "\0"  # stands for the end-of-word mark inside the automaton
NO_RANK = 1 << 60
CACHED_WORDS = 300_000  # words whose encoding a task remembers, twice over

# White space as the tokenizer's patterns see it, and the characters Python's
# str.split() takes for white space besides.
SPACE = r"\t-\r \x85\xa0  -     　"
SEPARATORS = regex.compile("[\x1c-\x1f]")


def read_tokenizer(path: str) -> dict:
    """The parts of a tokenizer file that encoding needs.

    Supports byte-level vocabularies with an end-of-word suffix whose text is composed,
    lower-cased and split by a pattern; anything else in the file raises ValueError.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
    if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"] \
            or len(splits) != 1 or spec["decoder"] is not None:
        raise ValueError(f"{path} is not a lower-casing byte-level tokenizer with word ends")
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    return {"vocab": model["vocab"], "merges": merges, "suffix": model["end_of_word_suffix"],
            "pattern": splits[0]["pattern"]["Regex"],
            "special": {t["content"]: t["id"] for t in spec["added_tokens"]}}


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PrefixEncoder:
    """Encodes and decodes texts with one tokenizer."""

    def __init__(self, spec: dict) -> None:
        import ahocorasick

        self.vocab, self.special, self.suffix = spec["vocab"], spec["special"], spec["suffix"]
        self.names = {i: t for t, i in chain(self.vocab.items(), self.special.items())}
        self.letters = byte_letters()
        self.pattern = regex.compile(spec["pattern"].replace(r"\s", SPACE))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}  # rank of the merge that makes a token
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(spec["merges"]):
            pair, token = (self.vocab[a], self.vocab[b]), self.vocab[a + b]
            self.merged.setdefault(pair, (rank, token))
            if token not in self.made:
                self.made[token], self.parts[token] = rank, pair
        self.fits: dict[int, bool] = {}
        self.ends: dict[int, list[tuple[int, int]]] = {}
        self.starts: dict[int, list[tuple[int, int]]] = {}
        sound: set[int] = set()  # tokens that their own text is encoded to
        self.automaton = ahocorasick.Automaton()
        for text, token in sorted(self.vocab.items(), key=lambda x: self.made.get(x[1], -1)):
            if token in self.parts:
                a, b = self.parts[token]
                if a not in sound or b not in sound or self.meeting(a, b) != (a, b):
                    continue
            sound.add(token)
            word = text.removesuffix(self.suffix) + END if text.endswith(self.suffix) and text != self.suffix else text
            self.automaton.add_word(word, (len(word), token))
        self.automaton.make_automaton()
        self.shown = {b: letter for b, letter in enumerate(self.letters)}
        self.words: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while merging builds it, first
        to last, each with the rank of the merge that ends its time."""
        found, until = [(token, NO_RANK)], NO_RANK
        while token in self.parts:
            until, token = self.made[token], self.parts[token][side]
            found.append((token, until))
        return found[::-1]

    def meeting(self, left: int, right: int) -> tuple[int, int] | None:
        """The first two tokens, one from each side of the border, that merging would
        join while it builds ``left`` and ``right`` side by side; None if it never does."""
        ends = self.ends.get(left) or self.ends.setdefault(left, self.edge(left, 1))
        starts = self.starts.get(right) or self.starts.setdefault(right, self.edge(right, 0))
        i = j = 0
        while True:
            (a, until_a), (b, until_b) = ends[i], starts[j]
            joined = self.merged.get((a, b))
            # Of equal ranks the merge further left comes first.
            if joined and joined[0] < until_a and joined[0] <= until_b:
                return a, b
            if until_a <= until_b:
                if until_a == NO_RANK:
                    return None
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in byte letters."""
        size, fits = len(word) + 1, self.fits
        last, lengths = [-1] * (size + 1), [0] * (size + 1)  # for each prefix
        for end, (length, token) in self.automaton.iter(word + END):
            if lengths[end + 1]:
                continue
            start = end + 1 - length
            if start:
                if not lengths[start]:
                    continue
                pair = last[start] << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.meeting(last[start], token) is None
                if not fit:
                    continue
            last[end + 1], lengths[end + 1] = token, length
        ids, at = [], size
        while at:
            ids.append(last[at])
            at -= lengths[at]
        ids.reverse()
        return ids

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a text without special tokens, split into words by the pattern."""
        if not piece.isascii():
            # Letters are lower-cased one by one, so a capital sigma has one small form.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        piece, ids = piece.lower(), []
        # Letters alone are one word of the pattern.
        for word in [piece] if piece.isalpha() else self.pattern.findall(piece):
            ids += self.encode_word(word.encode("utf-8").decode("latin-1").translate(self.shown))
        return ids

    def encode(self, text: str) -> list[list[int]]:
        """Ids of a text, as one list per stretch between white space."""
        if self.specials is not None and "<|" in text and len(pieces := self.specials.split(text)) > 1:
            return [x for p in pieces for x in ([[self.special[p]]] if p in self.special else self.encode(p))]
        if SEPARATORS.search(text):
            return [self.encode_piece(text)]
        if len(self.words) > CACHED_WORDS:  # words not seen since the last change are forgotten
            self.words, self.older = {}, self.words
            if len(self.fits) > 4 * CACHED_WORDS:
                self.fits.clear()
        known, out = self.words, []
        for word in text.split():
            ids = known.get(word)
            if ids is None:
                ids = self.older.get(word) or self.encode_piece(word)
                if len(word) < 100:
                    known[word] = ids
            out.append(ids)
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens' own text, joined by spaces, as a tokenizer without a decoder gives it."""
        return " ".join(map(self.names.__getitem__, ids))


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every text, and the text that decoding those ids gives.

    Returns ``id_col``, ``ids array<int>`` and ``decoded string``, one row per input row.
    A null or empty text has no ids and decodes to the empty string; repeated rows and
    null ids are kept; other columns are not read. The tokenizer file is read where this
    function is called and sent to the tasks. Equal words are encoded once per task.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def make():
        encoder = PrefixEncoder(spec.value)

        def work(batch: pa.RecordBatch) -> dict:
            counts, flat, decoded = [0], [], []
            for text in batch.column(1).to_pylist():
                ids = list(chain.from_iterable(encoder.encode(text or "")))
                counts.append(len(ids))
                flat.append(np.array(ids, np.int32))
                decoded.append(encoder.decode(ids))
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(np.concatenate(flat)))
            return {"id": batch.column(0), "ids": ids, "decoded": decoded}
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_slices(docs.select(id_col, text_col), f"`{id_col}` {kind}, ids array<int>, decoded string", make)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per document: token count, and digests of its ids and of their decoded text."""
    coded = encode_documents(docs, tokenizer_path or default_tokenizer())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_tokens(read_table(spark, data_dir, "documents"))
