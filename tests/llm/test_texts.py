"""Language-model scores, classifiers, page texts and boilerplate lines."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import html_text, language_model, line_dedup, quality, queries, toxicity


def test_word_scores_equal_brute_force_and_pairs_help(spark, odd_docs):
    draw = random.Random(2)
    # Invented phrases, so that a word tells much about the next one.
    phrases = ["red fox runs", "old mill stands", "far hill sleeps", "cold rain falls"]
    texts = [" ".join(draw.choice(phrases) for _ in range(12)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, "Unseen", None])), "doc_id long, text string")
    fold = F.col("doc_id") % 10
    rows = language_model.score_texts(docs, held_out=fold == 0, tuning=fold == 1).collect()
    words = {r.doc_id: [*(r.text or "").lower().split(), None] for r in docs.collect()}
    counts = Counter(w for k, own in words.items() if k % 10 for w in own)
    n, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(words)
    for r in rows:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.train_tokens) == (len(words[r.doc_id]), n)
        assert r.n_known == sum(counts[w] > 0 for w in words[r.doc_id])
    held_out = [r for r in rows if r.held_out and r.doc_id < 60]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    found = language_model.score_texts(odd_docs, held_out=fold == 0, tuning=fold == 1).collect()
    assert len(found) == odd_docs.count() and all(r.score < 0 for r in found)


def test_counting_distinct_pairs_takes_little_memory():
    hashes = np.random.default_rng(1).integers(0, 2**63, 1 << 18, dtype=np.uint64)
    hashes = np.append(hashes, hashes[:1000])
    tracemalloc.start()
    try:
        found, places = language_model._distinct(hashes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found[places] == hashes).all() and (np.diff(found) > 0).all()
    assert peak < 40 * len(hashes)


def test_classifiers_learn_planted_signs(spark, odd_docs):
    draw = random.Random(4)
    vocabulary = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "ir", "ost")]
    rows = []
    for k in range(400):
        words = [draw.choice(vocabulary) for _ in range(40)]
        if k % 4 == 0:
            words[draw.randrange(40)] = "zzinsult"  # a made-up insult
        text = " ".join(words)
        rows.append((k, " ".join(w + "***" for w in words) if k % 5 == 0 else text))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select(
        "doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"), (F.col("doc_id") % 5 > 0).cast("int").alias("quality")
    )
    learn = F.col("doc_id") < 300
    found = toxicity.toxicity_scores(docs, labels, learn).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in found) >= 97
    found = quality.quality_scores(docs, labels, learn).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 5 > 0) for r in found) >= 97
    for scores in (toxicity.toxicity_scores, quality.quality_scores):
        assert scores(odd_docs, labels, learn).count() == odd_docs.count()
        assert {r.score for r in scores(odd_docs, labels.limit(0), learn).collect()} == {0.5}


def test_quality_learns_from_every_labelled_document(spark):
    # Made-up measures: one kind is rare, and every document has a number of its own.
    rows = [(k, int(k % 50 > 0), [float(k == j) for j in range(len(quality.MEASURES))]) for k in range(3000)]
    rows = [(k, label, [float(k), *x[1:]]) for k, label, x in rows]
    measured = spark.createDataFrame(rows, "doc_id long, label int, measures array<double>")
    pairs = quality.meetings(measured, good=2940, bad=60, group_rows=50, least=1).collect()
    leads = {round(row.lead[0]) for row in pairs}
    assert len(pairs) >= 2 * 2940 and 0 not in leads
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('ab cd ', 1 + cast(id % 3 as int)) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    assert quality.measured_labels(docs, labels, F.col("doc_id") >= 0).count() == 20_000


def test_page_text_is_the_article(spark):
    page = """<!DOCTYPE html><title>t</title><script>var x="</p>";</script><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
    line<br>goes on.<p>Number {k}</p><p>Share this page</p><div id=comments><p>Nice!</p></div></article>
    <aside>Side</aside><footer>(c)</footer>"""
    rows = [(k, f"http://a.example/{k}", page.replace("{k}", str(k))) for k in range(6)]
    rows += [(6, "http://b.example/", page), (7, None, None), (8, "x", "<p>plain<p>text"), (None, None, "<"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_text.extract_text(pages).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert text[6] == "A & B\nFirst bold line goes on.\nNumber {k}\nShare this page"
    assert text[3] == "Number 3"  # what all pages of the host share is its template
    assert (text[7], text[8], text[None]) == ("", "plain\ntext", "<")


def test_templates_come_from_all_different_pages(spark):
    # Made-up pages: 40 copies of one story with other menus and adverts, and 9 other stories.
    page = "<nav>Menu {0}</nav><div class=ad>Buy {0}</div><div><p>{1}</p><p>{2}</p></div><p>Printed here</p>"
    texts = [page.format(k, "Copied story", "Its end") for k in range(40)]
    texts += [page.format(k, f"Story {k}", f"End {k}") for k in range(9)]
    rows = [(k, f"http://a.example/{k}", text) for k, text in enumerate(texts)]
    # Hosts of three pages have a template too.
    rows += [(100 + k, f"http://h{k // 3}.example/{k}", page.format(k, f"Story {k}", "x" * k)) for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert {text[k] for k in range(40)} == {"Copied story\nIts end"}
    assert text[41] == "Story 1\nEnd 1"
    assert all(text[100 + k] == f"Story {k}\n{'x' * k}".strip() for k in range(60))


def test_a_story_outside_article_elements_stays():
    # A made-up page whose comments are articles.
    page = "<main></main><div><h1>Title</h1><p>The story.</p></div><div id=comments><article>Nice!</article></div>"
    assert html_text.main_text(page, set()) == "Title\nThe story."


@pytest.mark.parametrize(
    "start",
    [
        "<body class='no-sidebar'>",
        "<body class=sidebar>",
        "<div class='page has-header'>",
        "<div class='widget'>",
        "<form id=page>",
        "<head><meta charset=utf-8><body>",
        "<main class=widget>",
    ],
)
def test_page_wrappers_are_no_menus(start):
    # A made-up page.
    page = f"{start}<div class='site-header'>Menu</div><h1>Title</h1><p>The story.</p><div class=ad>Buy!</div>"
    assert html_text.main_text(page, set()) == "Title\nThe story."


@pytest.mark.parametrize("words", [1, 3, 1000])
def test_names_count_alike_at_every_length(words):
    # Made-up pages: a lone text in a widget, and an advert beside a short article.
    text = " ".join(["word"] * words)
    assert html_text.main_text(f"<div class=widget>{text}</div>", set()) == text
    assert html_text.main_text(f"<div class=widget><article>{text}</article></div>", set()) == text
    assert html_text.main_text(f"<div class=ad>{text}</div><article><p>Hi</article>", set()) == "Hi"


def test_an_article_keeps_its_own_header():
    # A made-up page.
    page = "<header>Site</header><article><header><h1>Title</h1></header><p>The story.</p></article>"
    assert html_text.main_text(page, set()) == "Title\nThe story."


def test_lines_of_many_sites_go(spark, odd_docs):
    rows = [(k, f"own {k}\n All rights reserved. \n\nof nine" if k < 9 else f"own {k}\nAll rights reserved.", f"s{k}") for k in range(12)]
    docs = spark.createDataFrame([*rows, (20, None, None), (21, "All rights reserved.", None)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs, min_sites=10).collect()}
    assert found[0].text == "own 0\n\nof nine" and found[0].n_removed == 1 and found[11].text == "own 11"
    assert (found[20].text, found[21].text, found[21].n_removed) == ("", "", 1)
    assert line_dedup.remove_boilerplate(odd_docs).count() == odd_docs.count()


def test_notices_go_though_one_source_has_a_third_of_all_documents(spark, scratch_dir):
    notice = "Released under the MIT License."
    # Every third document has the notice, and one source has a third of all documents.
    rows = [
        (k, f"own {k}\n{notice}" if k % 3 == 0 else f"own {k}\ncopied {k // 15}", "busy" if k % 9 < 3 else f"s{k // 3 % 8}")
        for k in range(60)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    sources = {source for _, text, source in rows if notice in text}
    assert 6 <= len(sources) < 10
    found = queries.documents_without_boilerplate(spark, scratch_dir).collect()
    assert len(found) == 60 and not any(notice in r.text for r in found)
    assert all(r.text.startswith(f"own {r.doc_id}") for r in found)
