"""Quality, language and page models on held-out rows, and their odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hoopla.llm import languages, quality, queries, web_pages
from tests.conftest import data_dir
from tests.llm.samples import ODD_TEXTS, frame


def test_quality_on_held_out_documents(spark):
    root = data_dir("sf0.01")
    rows = queries.document_quality(spark, root).join(queries.read_table(spark, root, "labels"), "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.98


def test_quality_of_odd_texts_and_without_labels(spark):
    documents = frame(spark, ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_quality(documents, labels)
    rows = {r["doc_id"]: r["score"] for r in quality.score_quality(documents, model).collect()}
    assert len(rows) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in rows.values())
    assert rows[0] == rows[1] == rows[2] == 0


def test_line_marginals_equal_summing_over_all_labellings():
    rng = np.random.default_rng(1)
    lines = quality.Lines(np.array([0, 4, 4, 6]), np.ones(6), rng.normal(size=(6, quality.N_FEATURES)))
    model = quality.QualityModel(rng.normal(size=quality.N_FEATURES) / 5, rng.normal(size=(2, 2)))
    got, _ = quality.forward_backward(model, lines)
    odds = lines.features @ model.emission
    for low, high in ((0, 4), (4, 6)):
        total, good = 0.0, np.zeros(high - low)
        for code in range(1 << (high - low)):
            labels = [(code >> k) & 1 for k in range(high - low)]
            weight = np.exp(sum(odds[low + k] * y for k, y in enumerate(labels))
                            + sum(model.transition[a, b] for a, b in zip(labels, labels[1:], strict=False)))
            total, good = total + weight, good + weight * np.array(labels)
        np.testing.assert_allclose(got[low:high], good / total)


def test_language_on_held_out_documents_and_odd_texts(spark):
    root = data_dir("sf0.01")
    documents = queries.read_table(spark, root, "documents").select("doc_id", "lang")
    rows = queries.document_language(spark, root).join(documents, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.97
    texts = frame(spark, ODD_TEXTS).withColumn("lang", F.lit("xx"))
    model = languages.train_languages(texts, F.lit(True))
    got = {r["doc_id"]: r["lang_pred"] for r in languages.detect_languages(texts, model).collect()}
    assert [got[i] for i in range(len(ODD_TEXTS))] == ["und"] * 4 + ["xx"] * 4 + ["und", "xx"]


def test_page_text_keeps_the_article_only(spark):
    pages = [  # made-up pages
        '<html><head><title>T</title><script>"</p>"</script></head><body><nav><ul><li><a href=/x>Home</a></ul></nav>'
        '<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One <b>two</b>\n three<p>Four'
        '<div class="ad">Buy</div><form><p>Mail</form></article><section class="comments"><p>Nice</section>'
        "<aside><p>Side</aside><footer>&copy; x</footer>",
        None, "", "<p", "<!-- only", "<div>" * 3000,
    ]
    rows = spark.createDataFrame([(i, p, "t") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in web_pages.extract_pages(rows).collect()}
    assert got == {0: "A & B\nOne two three\nFour", **{i: "" for i in range(1, len(pages))}}


def test_page_text_goes_on_after_elements_that_are_empty_or_never_closed(spark):
    inner = {  # made-up markup between two paragraphs, none of which is text of the article
        "<svg class='a>b' />": "",
        '<svg/><p>Between<svg viewBox="0 0 1 1"><title/><style>a{}</style><text>Icon</text></svg>': "Between\n",
        "<svg><svg><text>In</text></svg><text>Out</text></svg>": "",
        "<noscript><img src=x>": "",
        "<noscript><img src=x><p>Between<noscript>Off</noscript>": "Between\n",
        "<template>": "",
        "<select>": "",
        "<svg><path d=x>": "",
        "<svg-icon></svg-icon><select-box></select-box>": "",
        "<script>'<svg>'</script><svg/><script>'</svg>'</script>": "",
        "<noscript>Off</noscript><template><p>Off</template><select><option>Off</select>": "",
    }
    pages = [f"<body><nav><a href=/>Home</a></nav><article><p>First part{x}<p>Second part</article></body>" for x in inner]
    pages.append("<article><p>First part<script>'<p>never closed")
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in web_pages.extract_pages(rows).collect()}
    assert got == dict(enumerate([*(f"First part\n{x}Second part" for x in inner.values()), "First part"]))


def test_page_text_of_unusual_layouts(spark):
    story = "<p>The first of two paragraphs about rivers and the towns beside them.</p><p>The second one goes on for a while.</p>"
    text = "The first of two paragraphs about rivers and the towns beside them.\nThe second one goes on for a while."
    pages = {  # made-up pages
        f"<div class='gdpr'>We value your privacy.</div><div class='content'>{story}</div>": text,
        f"<article>{story}</article><div id='disqus_thread'><p>Nice story!</p></div>": text,
        f"<div class='topbar'>Call us</div><article>{story}</article>": text,
        f"<table><tr><td><a href=a>Home</a> <a href=b>News</a></td></tr><tr><td>{story}</td></tr></table>": text,
        f"<article>{story}<p>a &<b>lt;</b> b &lt; c</article>": f"{text}\na &lt; b < c",
        "<b>" * 30_000 + "</i>" * 30_000 + f"<article>{story}</article>": text,
    }
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in web_pages.extract_pages(rows).collect()}
    assert got == dict(enumerate(pages.values()))


def test_node_marginals_equal_summing_over_all_labellings():
    rng = np.random.default_rng(2)
    tree = web_pages.Tree()
    for parent, tag in ((-1, ""), (0, "div"), (0, "p"), (1, "p"), (1, "nav"), (4, "li")):
        tree.add(parent, tag)
    model = web_pages.PageModel(rng.normal(size=web_pages.N_FEATURES), rng.normal(size=(2, 2)))
    nodes, features = web_pages._inputs(tree)
    own = np.bincount(nodes, model.own[features])
    total, content = 0.0, np.zeros(6)
    for code in range(64):
        labels = np.array([(code >> k) & 1 for k in range(6)])
        weight = np.exp(own @ labels + sum(model.tie[labels[p], labels[i]] for i, p in enumerate(tree.parent) if p >= 0))
        total, content = total + weight, content + weight * labels
    np.testing.assert_allclose(web_pages.content_marginals(model, tree)[0], content / total)
