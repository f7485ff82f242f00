"""Phrase mining against counting every phrase in memory."""

import random
import re
from collections import Counter

from lakeshore.llm import phrases

SCHEMA = "doc_id long, text string, lang string, size int, times int"  # two extra columns named like inner ones


def expected(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, found in counts.items():
        ranked = []
        for phrase, a in found.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(n >= a and len(p) > len(phrase) and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))
                   for p, n in found.items() if n >= least):
                continue
            cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_phrases_equal_a_count_of_all(spark):
    # Words made up for this test; few of them, so that phrases repeat.
    rng, rows = random.Random(7), [(None, None), ("xx", ""), ("xx", " \t.\n"), (None, "É é É é É é"), ("yy", "a a a a a a a a a")]
    for _ in range(120):
        words = [rng.choice(["Ka", "lo", "mi", "ré", "st-un", "ka", "zz"]) for _ in range(rng.randint(1, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in words)
        rows.append((rng.choice(["xx", "yy", None]), text + "one of a kind phrase" * (rng.random() < 0.3)))
    docs = spark.createDataFrame([(i, t, lang, 1, 2) for i, (lang, t) in enumerate(rows)], SCHEMA)
    for least, top in ((3, 10_000), (8, 5)):
        found = phrases.mine_phrases(docs, least, top).collect()
        assert sorted(map(tuple, found)) == expected(rows, least, top)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(3_000_000_000_007, 900_000_000_000_001, 5_000_000_000_003, 7_000_000_000_011), (500, 1000, 500, 500)]
    found = spark.createDataFrame(rows, "a long, n long, l long, r long").select("*", phrases.score().alias("score")).collect()
    assert [r.score for r in found] == [1000 * a * n // (l * r) for a, n, l, r in rows]


def test_no_documents_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
