"""Text operators on small rows, against brute force, a library's answer or an exact round trip."""

import hashlib
from pathlib import Path
import random
import re
from itertools import chain

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import bpe, chat, contamination, duplicates, language, licences, neighbours, pages, quality, repeats

DOCS = "doc_id long, text string, bits int, size int"  # two extra columns with names the operators use inside


def invented_texts(count: int, seed: int) -> list[str]:
    """Random words made up for these tests, with copies, near copies and shared passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(("ka", "lo", "mi", "ré", "st", "un")) for _ in range(rng.randint(1, 4)))
    words = lambda n: [word() for _ in range(n)]
    shared, out = words(30), []
    for _ in range(count):
        kind = rng.random()
        if out and kind < 0.2:
            out.append(rng.choice(out))
        elif out and kind < 0.5:
            near = rng.choice(out).split(" ")
            near[rng.randrange(len(near))] = word()
            out.append(" ".join(near))
        else:
            out.append(" ".join(words(rng.randint(1, 60)) + (shared if kind > 0.8 else [])))
    return out


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t", "x", "same text", "same text", "naïve " * 3000, "\x00\x1c 日本語 😀"]


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = bpe.default_tokenizer()
    texts = ODD + ["I'm Ready, WE'LL go 12345!!", "<|endoftext|>a<|startoftext|>", "aaaaaaaaaaaaaaaaaaa", *invented_texts(40, 1)]
    known = Tokenizer.from_file(path)
    for r in bpe.encode_documents(documents(spark, texts), path).collect():
        want = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == known.decode(want, skip_special_tokens=False)


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = ODD + invented_texts(150, 2)
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0d]+", t or "")
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in duplicates.document_groups(documents(spark, texts)).collect()}
    assert found == {i: (g, len(sets[i])) for i, g in enumerate(group)}


def test_texts_that_share_an_id_keep_their_own_links(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(5, a), (5, b), (8, b + " more"), (9, a + " more"), (9, a + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in duplicates.document_groups(docs).select("doc_id", "component_id").collect()} == {(5, 5), (8, 5), (9, 5)}


def test_repeats_equal_a_scan_of_every_window(spark):
    texts = ODD + invented_texts(60, 3)
    seen, want = {}, {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if seen.setdefault(raw[s:s + 100], (i, s)) != (i, s):
                gone[s:s + 100] = b"\x01" * 100
        want[i] = (sum(gone), hashlib.sha256(bytes(x for x, g in zip(raw, gone) if not g)).hexdigest())
    got = {r.doc_id: (r.n_removed, r.kept_sha256) for r in repeats.document_repeats(documents(spark, texts)).collect()}
    assert got == want


def test_conversations_read_back_exactly(spark):
    # Invented for this test: texts full of control strings, neighbours of one role, nulls.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a\\|b<\\|im_sep|>\\"),
             (1, 2, "assistant", "<|im_sep|><"), (1, 3, "us\ner", None), (2, 0, None, "x"), (2, 0, None, "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(rows).select("conv_id", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
                                                 chat.trained_text(F.col("segments")).alias("trained"))
    for r in out.collect():
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id]
        assert r.trained == "".join(t[3] for t in turns if t[0] == r.conv_id and t[2] == "assistant")


def test_benchmark_passages_with_a_substituted_word(spark):
    words = [f"w{i}" for i in range(400)]
    item = words[:24]
    changed = item[:11] + ["other"] + item[12:]
    texts = [" ".join(words[100:150] + x + words[200:260]) for x in (item, changed, item[:6])] + [None, "", " ".join(words[300:])]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = contamination.find_contamination(documents(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [(0, 7, 24), (1, 7, 22)]


def test_short_benchmark_items_at_every_place(spark):
    words = [f"w{i}" for i in range(40)]
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in (3, 6, 7, 8, 9, 10)}
    bench = spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id long, text string")
    texts = [" ".join(words[:before] + x + words[20:]) for x in items.values() for before in range(4)]
    texts += [" ".join(items[3]), " ".join(items[7][1:]), " ".join(items[7][2:])]
    found = contamination.find_contamination(documents(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [
        (4 * i + before, n, n) for i, n in enumerate(items) for before in range(4)] + [(24, 3, 3), (25, 7, 6)]


def test_long_benchmark_item_is_compared_whole(spark):
    item = " ".join(f"w{i}" for i in range(300))
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.overlap for r in contamination.find_contamination(documents(spark, [f"before {item} after"]), bench).collect()] == [300]


def test_licence_notices(spark):
    texts = ["words here\nReleased under the MIT license", "licensed under CC BY-NC 4.0!", "the license to write at length", None, ""]
    found = licences.scan_licences(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in found) == [(0, 1, "MIT"), (1, 0, "CC-BY-NC-4.0")]


def test_licence_texts_and_notices_inside_lines(spark):
    full = {k: (Path(licences.__file__).parent / "licence_texts" / f"{k}.txt").read_text() for k in ("MIT", "BSD-2-Clause", "GPL-3.0")}
    mit = full["MIT"].replace("AUTHORS", "WRITERS")
    texts = ["Copyright 2024 Acme Inc. All rights reserved.", "Some words on the matter.\nIt works. Released under the MIT\nLicense.",
             f"A title\n{mit}\n{mit}", full["BSD-2-Clause"], "Intro " + " ".join(full["GPL-3.0"].split()) + " and more",
             "All rights reserved.\nAll rights reserved."]
    found = licences.scan_licences(documents(spark, texts)).collect()
    second = 2 + mit.count("\n")
    assert sorted((r.doc_id, r.line, r.licence) for r in found) == [
        (0, 0, "All rights reserved"), (1, 1, "MIT"), (2, 1, "MIT"), (2, second, "MIT"), (3, 0, "BSD-2-Clause"), (4, 0, "GPL-3.0"),
        (5, 0, "All rights reserved"), (5, 1, "All rights reserved")]
    assert next(r.notice for r in found if r.doc_id == 1) == "It works. Released under the MIT\nLicense."


def test_main_text_of_pages(spark):
    # Invented for this test: a page with everything that does not belong to the article.
    html = ("<html><head><title>t</title><script>if (a < b) c()</script></head><body><nav><a>Home</a></nav>"
            "<div class='cookie-notice'>Accept?</div><article><h1>A &amp; B</h1><p>Long   text &eacute; of some length here."
            "<div class=ad>Buy</div><p>Sho<b>rt</b>.</p><section class='comments'><p>First!</p></section></article>"
            "<aside>More</aside><form>Mail</form><footer>End</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", ""), (4, "w", "plain")], "page_id long, url string, html string")
    assert [r.text for r in pages.extract_pages(rows).orderBy("page_id").collect()] == [
        "A & B Long text é of some length here. Short.", "", "", "plain"]


@pytest.mark.parametrize("start, end", [
    ('<div class="content has-sidebar">', "</div>"), ('<main class="no-sidebar">', "</main>"), ('<div id="page-sidebar-right">', "</div>"),
    ('<article class="post comments-open">', "</article>"), ('<article class="share">', "</article>")])
def test_wrappers_named_after_side_matter_keep_their_article(start, end):
    text = "A sentence of the article that is long enough to count as running text."
    page = f"<body><div class='menu'><a>Home</a></div>{start}<p>{text}</p><p>{text}</p><div class='ad'>Buy</div>{end}</body>"
    assert pages.main_text(page) == f"{text} {text}"


def test_short_parts_of_an_article_stay():
    text = "A sentence of the article that is long enough to count as running text. " * 9
    title, menu = "<h1>Title</h1>", "<div><a href='/'>Home</a><br><a href='/b'>All the other pages</a></div>"
    entry = f"{title}<div class='entry-content'><p>{text}</p><p>{text}</p></div><p>Closing words</p>"
    want = f"Title {text}{text}Closing words"
    assert pages.main_text(f"<body>{menu}<article>{entry}</article>{menu}</body>") == want
    assert pages.main_text(f"<body>{menu}<main><div>{entry}</div></main></body>") == want
    assert pages.main_text(f"<body>{menu}<div>{entry}</div></body>") == want
    sections = f"<section><p>{text}</p><p>{text}</p></section><section><p>The second section.</p></section>"
    assert pages.main_text(f"<body>{sections}</body>") == f"{text}{text}The second section."


ARTICLE = "A sentence of the article that is long enough to count as running text."


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><body><nav><a>Home</a></nav><article><p>{0}</p><p>{0}</p></article></body></html>",
    "<head><title>t</title><article><p>{0}<p>{0}</article>",
    "<body><form action='/'><div class='menu'><a>Home</a></div><div><p>{0}</p><p>{0}</p></div><input></form></body>",
    "<body><article><p class=share>Tell all<p>{0}<p>{0}</article></body>",
    "<body><article><ul><li class=share>Tell all<li>{0}<li>{0}</ul></article></body>",
    "<body><table><tr><td class=ads>Buy<td>{0}<tr><td>{0}</table></body>",
    "<body><article><p>{0}</p><p>{0}</p><div hidden>Secret</div><ol class=commentlist><li>First</ol></article></body>",
    "<body><div class=cookiebar>Accept</div><div><p>{0}</p><ins class=adsbygoogle>Buy</ins><p>{0}</p></div></body>"])
def test_pages_with_tags_left_out_keep_their_article(page):
    assert pages.main_text(page.format(ARTICLE)) == f"{ARTICLE} {ARTICLE}"


def test_articles_do_not_depend_on_optional_end_tags():
    # Made-up pages in which each end tag that HTML allows to omit is left out at random.
    rng = random.Random(3)
    for _ in range(200):
        end = lambda tag: f"</{tag}>" if rng.random() < 0.5 else ""
        rows = "".join(f"<p>{ARTICLE}{end('p')}" for _ in range(3)) + f"<ul><li>One{end('li')}<li>Two{end('li')}</ul>"
        page = (f"<html><head><title>t</title>{end('head')}<body><ul class='menu'><li><a>Home</a>{end('li')}<li><a>All</a>{end('li')}</ul>"
                f"<article><p class='share'>Tell all{end('p')}{rows}</article><footer><p>End{end('p')}</footer>{end('body')}{end('html')}")
        assert pages.main_text(page) == " ".join([ARTICLE] * 3 + ["One Two"])


def test_long_comments_are_not_the_article():
    page = f"<body><article><p>A short article, all in one line.</p><div id='comments'><p>{'So many words. ' * 50}</p></div></article></body>"
    assert pages.main_text(page) == "A short article, all in one line."


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((600, 32)).astype(np.float32)
    points[100:140] = points[0]  # copies: ties go to the smaller id
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (1000, [])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0)
    got, hits = {}, 0
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[0] == list(range(100, 110)) and got[100] == [0, *range(101, 110)]
    for q, ids in got.items():
        far = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(600), far))[:10].tolist()))
    assert len(got) == 6 and hits >= 0.9 * 60


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    layer = {k: v.astype(np.float64) for k, v in language.new_layer(rng, 3).items()}
    steps, weight, trace = rng.integers(0, 5, (6, 4)), rng.standard_normal((6, 4, 3)), []
    language.run_layer(layer, steps, trace)
    grads = language.layer_gradients(layer, steps, trace, weight)
    for name, place in (("state_back", (1, 2)), ("gate_back", (0, 4)), ("gate_in", (2, 1)), ("state_in", (3, 0))):
        loss = []
        for change in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in layer.items()}
            moved[name][place] += change
            loss.append((language.run_layer(moved, steps) * weight).sum())
        assert (loss[0] - loss[1]) / 2e-2 == pytest.approx(grads[name][place], rel=0.02, abs=2e-3)


def test_held_out_accuracy(spark, sf_mid):
    from lakeshore.sources.tables import read_table

    docs, labels = read_table(spark, sf_mid, "documents"), read_table(spark, sf_mid, "labels")
    found = language.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = quality.document_quality(docs, labels).join(labels, "doc_id").filter("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, []).withColumn("lang", F.lit(None).cast("string"))
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (duplicates.document_groups(none), repeats.document_repeats(none), language.document_languages(none),
                   quality.document_quality(none, labels), contamination.find_contamination(none, bench),
                   licences.scan_licences(none), bpe.document_tokens(none),
                   neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0
