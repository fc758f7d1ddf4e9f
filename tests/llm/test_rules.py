"""Source mixing, URL rules, base counts, page text and the learned classifiers on small made-up rows."""

import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hydrospark.llm import language, mixing, toxicity, weak_labels
from hydrospark.llm.main_text import extract, extract_main_text
from hydrospark.llm.samples import even_sample
from hydrospark.llm.target_likelihood import base_counts, judge_quality
from hydrospark.llm.url_rules import judge_urls


def test_targets_fill_sources_up_to_their_limit(spark):
    sizes = {None: 40, "a": 10, "b": 1000, "c": 5, "é": 300, "z": 0}
    got = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), (5, 2, 1), 1.5, 2.0).collect()}
    names = sorted((s for s in sizes if s), key=lambda s: s.encode()) + [None]
    weight, full, total = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}, set(), 1.5 * sum(sizes.values())
    while True:  # share again until no source is above its limit
        rest = total - sum(2 * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s in share if share[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert got == pytest.approx(share | {s: 2 * sizes[s] for s in full})


def test_mix_takes_whole_copies_near_the_target(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b  c").alias("text"),
                                    F.when(F.col("id") % 4 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"), F.lit(1).alias("size"))
    first, again = (mixing.mix_sources(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                                                   F.first("target").alias("target")).collect() for _ in range(2))
    assert sorted(first, key=str) == sorted(again, key=str) and all(abs(r.taken / r.target - 1) < 0.1 for r in first)
    assert mixing.mixed_corpus(docs).columns == docs.columns and mixing.mix_sources(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = {"https://a.EXAMPLE.org/es/1?x": ("example.org/es/", "block"), "https://example.org/en/12": ("example.org/en/1", "block"),
            "http://b.org/en/2#y": ("org/", "allow"), "http://x.com/fr/casino": ("com/fr/", "allow"), "http://x.com/de/": ("com/de/", "block"),
            "http://notexample.net/en/": (None, "allow"), "http://casino-win.net/": (None, "block"), "http://org.net/": (None, "allow"),
            "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls] + [("no scheme", "old")], "url string, rule string")
    got = judge_urls(pages).collect()
    assert len(got) == len(urls) + 1 and all((r.rule, r.verdict) == urls[r.url] for r in got)


def test_base_counts_match_a_plain_count(spark):
    texts = [None, "", " \n ", "a", "a b c a b c x", "a a a a a", "x y\n\nx y\n \nx y", "é# *ü\t%\x0bz", "one two three " * 30]
    rows = base_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words)), text
    assert judge_quality(spark.createDataFrame([], "text string")).count() == 0


def test_likelihood_counts_every_character_ngram(spark):
    rng = np.random.default_rng(2)
    words = ["the", "tree", "time", "tale", "tune", "tröte", "tide", "tone", "tape", "t😀e"]
    texts = [" ".join(rng.choice(words, 60)) + "." for _ in range(20)]
    texts.append(" ".join(rng.choice(words, 60)) + " " + "A1b2" * 1000)  # a made-up run of encoded data
    got = {r.text: r for r in judge_quality(spark.createDataFrame([(x,) for x in [*texts, "to", None]], "text string"),
                                            F.col("text").endswith(".")).collect()}
    grams = {x: [x[k:k + 3] for k in range(len(x) - 2)] for x in texts}
    raw, good = (Counter(g for x in part for g in grams[x]) for part in (texts, texts[:-1]))
    shift = np.log(16384 + raw.total()) - np.log(16384 + good.total())
    for x in texts:
        assert got[x].target_score == pytest.approx(np.mean([np.log((good[g] + 1) / (raw[g] + 1)) + shift for g in grams[x]]), abs=1e-3)
    assert [got[x].kept for x in texts] == [True] * 20 + [False] and got["to"].target_score == got[None].target_score == 0


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
      <nav class="menu"><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav><div class="ad">Buy  this now, it is cheap and good!</div>
      <article><header><h1>A &lt;title&gt;</h1></header><p>First <b>bold</b> &amp;
      more.<br>Next<p>Unclosed paragraph with <a href=x>a link</a>.<div class="share">Share</div><p>Short.</p>
      <section id="comments"><p>A long comment by some reader, longer than the text itself is, and of no use here.</p></section></article>
      <aside>Side</aside><script>var x = "</p>";</script><footer>&copy; Me</footer>"""
    assert extract(page) == "A <title>\nFirst bold & more. Next\nUnclosed paragraph with a link.\nShort."
    assert [extract(x) for x in (None, "", "<p>", "plain  text", "<" * 5000)][:4] == ["", "", "", "plain text"]


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(1, 5, 3)), rng.normal(size=(3, 3))
    weight = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        p = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        weight[np.arange(4), path] += p
    marginal, moved = language.forward_backward(scores, moves, np.array([4]))
    assert np.allclose(marginal[0, :4], weight / weight.sum(axis=1, keepdims=True)) and abs(moved.sum() - 3) < 1e-9


def test_grammar_tells_aimed_from_denied_and_reported_insults():
    cases = {("insult",): "insult", ("target", "insult"): "aimed insult", ("target", "negation", "insult"): "denied",
             ("report", "target", "insult"): "reported", ("threat", "target"): "aimed threat", ("threat",): "threat"}
    assert all(toxicity.clause_findings(list(k))[-1] == v for k, v in cases.items())


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_held_out_accuracy(labelled):
    docs, labels = labelled
    held_out = language.remainder(4) == 2
    found = language.identify_languages(docs, ~held_out).where(held_out & F.col("lang").isNotNull())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    held_out = language.remainder(5) == 0
    found = toxicity.score_toxicity(docs.drop("score"), labels, ~held_out).where(held_out).join(labels, "doc_id")
    assert found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.97
    found = weak_labels.classify_quality(docs).join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("kept").cast("int")).cast("int"))).first()[0] > 0.9


def test_each_word_of_a_text_in_two_languages_has_its_own_label(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = language.remainder(4) == 2
    words = {}
    for row in docs.where(held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()).collect():
        plain = [w for w in row.text.split() if w.isalpha()][:15]
        if len(plain) == 15:
            words.setdefault(row.lang, []).append(plain)
    # Made-up texts that change their language once, after 15 words, joined from documents that aren't learned from.
    pairs = [(a, b, x + y) for a in words for b in words if a != b for x, y in zip(words[a][:10], words[b][:10])]
    rows = [(-k - 1, " ".join(text), None) for k, (_, _, text) in enumerate(pairs)] + [(-1001, "12 34", None), (-1002, None, None)]
    found = language.identify_languages(docs.unionByName(spark.createDataFrame(rows, docs.schema)), ~held_out, each_word=True)
    got = {r.doc_id: r.word_langs for r in found.where("doc_id < 0").collect()}
    right = [got[-k - 1][i] == (a if i < 15 else b) for k, (a, b, _) in enumerate(pairs) for i in range(30)]
    assert len(pairs) >= 50 and np.mean(right) > 0.95
    assert all(len(got[-k - 1]) == 30 for k in range(len(pairs))) and got[-1001] == got[-1002] == []


def test_rare_languages_are_in_the_training_sample(spark):
    lang = F.when(F.col("id") % 1500 == 7, "b").otherwise("a")
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), lang.alias("lang"), F.lit("some text").alias("text"))
    sample = even_sample(docs, "lang", 1500)
    assert Counter(sample["lang"].to_pylist())["b"] == 20 and 1300 < len(sample) <= 1650
    assert len(even_sample(docs.limit(100), "lang", 1500)) == 100


def test_classifiers_take_odd_rows(spark):
    rows = [(None, None, None), (1, "", "en"), (1, "12 34", "en"), (2, "some words here", None), (3, "wörter", "de"), (3, "wörter", "de")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, score string")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 0), (None, 1)], "doc_id bigint, toxic int")
    for table in (docs, docs.limit(0)):
        n = table.count()
        got = language.identify_languages(table, F.lit(True)).collect()
        assert len(got) == n and all(r.lang_pred == "und" for r in got if not r.text or r.text == "12 34")
        assert toxicity.score_toxicity(table, labels, F.lit(True)).where("score between 0 and 1").count() == n
        assert weak_labels.classify_quality(table).count() == n
    assert not toxicity.learn_lexicon(pa.array(["a b"]), np.array([False])).size


def test_names_of_headings_and_inline_elements_are_free():
    page = """<body><div class="menu">Home</div><div><h2 id="related-work">Related work</h2><p>A share costs
        <span class="share-price">12.50</span> and <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds for all of them.</p>
        <h2 id="search">Search</h2><p>A long enough paragraph about looking for things in a large heap of hay.</p></div>
        <div class="comments"><p>First!</p></div></body>"""
    assert extract(page) == ("Related work\nA share costs 12.50 and x=2 holds for all of them.\nSearch\n"
                             "A long enough paragraph about looking for things in a large heap of hay.")


@pytest.mark.parametrize("tags", ["</p></b></section>", "<center>", "<header>", "<section></div></p>", "<b><i>"])
def test_stray_and_unclosed_tags_take_linear_time(tags):
    start = time.process_time()
    assert extract(tags * (100_000 // tags.count("<")) + "<p>end") in ("end", "")
    assert time.process_time() - start < 10


def test_pages_without_text_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, None, "old", 5), (2, "<p>a  b", "old", 5), (2, "<p>a  b", "old", 5)], "page_id bigint, html string, text string, n_chars int")
    got = extract_main_text(pages)
    assert sorted((r.page_id, r.text, r.n_chars) for r in got.collect()) == [(1, "", 0), (2, "a b", 3), (2, "a b", 3)]
    assert extract_main_text(pages.limit(0)).count() == 0
