"""Ranked search against scores worked out row by row, on small made-up rows."""

import math
import random
import re
from collections import Counter

from hydrospark.llm import ranked_search
from hydrospark.llm.ranked_search import ranked_documents


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranking(docs, items, top):
    """All scores of all documents, sorted."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, t in items}:
        asked = [t for i, text in set(items) if i == item for t in terms(text)]
        scores = []
        for doc, c in counts:
            m = 75 + (25 * c.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                        for t in asked if t in c)
            scores += [(-score, doc is None, doc)] * (score > 0)
        out += [(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top])]
    return sorted(out, key=str)


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(5)
    common = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(6000)]
    docs = [(k, " ".join(rng.choices(common, k=rng.choice([1, 5, 40, 300])))) for k in range(400)]
    docs += [(k + 1000, docs[k][1]) for k in range(60)]  # equal scores
    docs += [(None, docs[3][1]), (7, docs[7][1]), (2000, None), (2001, ""), (2002, " .,! \n"), (2003, "W1-w2_Éa é W1"), (2004, "w1 " * 50000)]
    items = [(k, " ".join(rng.choices(common, k=12))) for k in range(30)]
    items += [items[0], (1, "W1 w1 w2"), (50, None), (51, ""), (52, "never seen"), (None, "w1 éa É")]
    tables = (spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id bigint, text string, rank int").repartition(5),
              spark.createDataFrame([(a, b, 1) for a, b in items], "item_id bigint, text string, doc_id int"))
    want = ranking(docs, [i for i in items if i[1] is not None], 20)
    assert sorted(map(tuple, ranked_documents(*tables).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 400)  # several passes
    monkeypatch.setattr(ranked_search, "SKETCH", 16)  # loose bounds
    assert sorted(map(tuple, ranked_documents(*tables).collect()), key=str) == want


def test_empty_tables_give_no_ranking(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
