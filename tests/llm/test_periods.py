"""Periodic runs against a comparison of every place with every period."""

import random

import numpy as np

from lakeshore.llm import periods

SCHEMA = "doc_id long, text string, runs int, start int"  # two extra columns named like inner ones


def all_runs(words, shortest=12):
    size, found = len(words), []
    for period in range(1, size // 2 + 1):
        i = 0
        while i + period < size:
            j = i
            while j + period < size and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            smaller = any(all(words[x] == words[x + q] for x in range(i, i + length - q)) for q in range(1, period))
            if length >= max(shortest, 2 * period) and not smaller:
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(rng, letters, size):
    words = [rng.choice(letters) for _ in range(size)]
    if size and rng.random() < 0.7:
        first, period = rng.randrange(size), rng.randint(1, 9)
        for i in range(first + period, size):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_comparison_of_all_places():
    rng = random.Random(1)
    for _ in range(400):
        words = periodic_words(rng, range(rng.randint(1, 5)), rng.randint(1, 50))
        for shortest in (2, 12):
            assert list(map(tuple, periods.runs_of(np.array(words), shortest).tolist())) == all_runs(words, shortest)


def test_runs_and_collapsed_texts_of_documents(spark):
    # Words made up for this test.
    rng = random.Random(2)
    texts = [None, "", " \t\n", "x", "a " * 40, "a " * 11, "é b\r\nc " * 9]
    texts += [" ".join(periodic_words(rng, [f"w{k}" for k in range(rng.choice((2, 5, 60)))], rng.randint(0, 80))) for _ in range(150)]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(None, texts[4], 1, 2)]
    found = periods.periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (texts[4 if r.doc_id is None else r.doc_id] or "").encode().split()
        runs = all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert list(map(tuple, r.runs)) == runs
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_digests_name_the_longest_run(spark):
    text = "x y " * 10 + "end " + "p q " * 10 + "z"
    docs = spark.createDataFrame([(1, text, 0, 0), (2, "no runs", 0, 0)], SCHEMA)
    one, two = periods.run_digests(docs).orderBy("doc_id").collect()
    assert one[:6] == (1, 2, 0, 20, 2, 10000) and two[:6] == (2, 0, None, None, None, None)
    assert two.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_no_documents_have_no_runs(spark):
    assert periods.run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
