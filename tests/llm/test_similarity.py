"""Near-duplicates, components, benchmark leaks and chat snapshots against brute force on small made-up rows."""

import random
import re

import numpy as np

from hydrospark.llm.chats import render_conversations
from hydrospark.llm.components import connected_components
from hydrospark.llm.decontaminate import _seed_rows, alignment, contaminated_documents, rare_seeds, without_contamination
from hydrospark.llm.near_duplicates import near_duplicates, without_near_duplicates


def made_up_text(rng, n, words=3000):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def edited(rng, text, share):
    return " ".join(f"x{rng.randrange(9999)}" if rng.random() < share else w for w in text.split(" "))


def groups(texts, size, percent):
    """component of each text by comparing all pairs."""
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[k] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {k: k for k in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label, {k: len(v) for k, v in sets.items()}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for base in range(12):  # chains of edits, so that the ends of a group may differ
        text = made_up_text(rng, rng.choice([2, 30, 200, 400]))
        for _ in range(8):
            texts[len(texts)] = text
            text = edited(rng, text, 0.02)
    texts |= {900: None, 901: "", 902: " \n", 903: "One", 904: "oNE", 905: "two words"}
    rows = [(k, t, 1) for k, t in texts.items()] + [(0, texts[0], 1), (None, texts[1], 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    got = near_duplicates(docs, 3, 85).collect()
    want, sizes = groups({k: t and t.lower() for k, t in texts.items()}, 3, 85)
    assert len(got) == len(rows)
    assert all(r.component_id == want[r.doc_id] and r.n_shingles == sizes[r.doc_id] and r.kept == (r.doc_id == r.component_id)
               for r in got if r.doc_id is not None)
    left = without_near_duplicates(docs)
    ids = [r.doc_id for r in left.collect()]
    want, _ = groups({k: t and t.lower() for k, t in texts.items()}, 5, 80)
    assert left.columns == docs.columns and sorted(x for x in ids if x is not None) == sorted(set(want.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1, k) for k in range(2, 30)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {k: 100 for k in chain} | {k: 1 for k in range(1, 30)} | {200: 200, 201: 200}


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(30):
        a, b = rng.integers(0, 4, 12), rng.integers(0, 4, 20)
        table = np.zeros((13, 21))
        for i in range(1, 13):
            for j in range(1, 21):
                table[i, j] = max(0, table[i - 1, j] - 1, table[i, j - 1] - 1,
                                  table[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1))
        assert abs(alignment(a, b) - table.max() / 24) < 1e-12


def test_leaks_are_found_despite_edits(spark):
    rng = random.Random(8)
    items = [(k, made_up_text(rng, 30).capitalize() + ".") for k in range(6)] + [(6, None), (7, "too short")]
    around = lambda x: made_up_text(rng, 300) + "\n" + x + " " + made_up_text(rng, 200)
    rows = [(0, around(items[0][1])), (1, around(edited(rng, items[1][1], 0.1))), (2, items[2][1].upper()), (3, around("")),
            (4, None), (5, ""), (6, "too short"), (None, around(items[3][1])), (0, "another text")]
    docs = spark.createDataFrame([(*r, r[0]) for r in rows], "doc_id bigint, text string, score bigint")
    benchmark = spark.createDataFrame(items + items[:1], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.score for r in contaminated_documents(docs, benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 2), (None, 3)} and got[0, 0] == 1.0 and 0.5 <= got[1, 1] <= 1
    assert sorted(r.text or "" for r in without_contamination(docs, benchmark).collect()) == sorted(
        [rows[3][1], "", "", "too short", "another text"])
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_edited_copies_are_found_beside_exact_ones(spark):
    rng = random.Random(4)
    item = made_up_text(rng, 39).split(" ")
    changed = [f"x{k}" if k % 5 == 4 else w for k, w in enumerate(item)]  # no more than four words in a row stay
    docs = [(k, made_up_text(rng, 100) + " " + " ".join(x) + " " + made_up_text(rng, 100)) for k, x in enumerate([item, changed])]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                 spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string"))
    assert {r.doc_id: round(r.score, 6) for r in got.collect()} == {0: 1.0, 1: round((2 * 32 - 7) / 78, 6)}


def test_documents_that_begin_inside_an_item_are_found(spark):
    rng = random.Random(5)
    item = made_up_text(rng, 40).split(" ")
    docs = [(k, " ".join(item[k:]) + " " + made_up_text(rng, 100)) for k in (1, 10, 20, 21)]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                 spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string"))
    assert {r.doc_id: r.score for r in got.collect()} == {1: 39 / 40, 10: 30 / 40, 20: 20 / 40}


def test_snapshots_collapse_to_the_longest_conversation(spark):
    # Made-up chat turns.
    turns = ["hi", "hello", "how are you", "fine"]
    rows = [(c, k, "user" if k % 2 == 0 else "assistant", turns[k]) for c, n in ((5, 2), (6, 4), (4, 4), (7, 1)) for k in range(n)]
    rows += [(8, 0, "user", "hi"), (8, 1, "assistant", None), (9, 0, None, "alone"), (9, 0, None, "alone"), (None, 0, "user", "x")]
    rows += [(10, k, "user", str(k)) for k in range(2500)] + [(11, k, "user", str(k)) for k in range(2000)]
    got = render_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {r.conv_id for r in got} == {4, 8, 9, 10}
    text = {(r.conv_id, r.part): r.text for r in got}
    assert text[9, 0] == "<|unknown|>\nalone<|end|>\n" and text[4, 0].count("<|end|>") == 4
    assert "".join(text[10, p] for p in range(3)) == "".join(f"<|user|>\n{k}<|end|>\n" for k in range(2500))


def test_edited_copies_near_the_limit_match_all_pairs(spark):
    """One text edited a little, up to the limit and beyond it, so that buckets hold many groups."""
    rng = random.Random(8)
    base = made_up_text(rng, 300)
    texts = {k: edited(rng, base, rng.choice([0.005, 0.02, 0.03, 0.05, 0.1])) for k in range(150)}
    got = near_duplicates(spark.createDataFrame(texts.items(), "doc_id bigint, text string"), 3, 85).collect()
    want, _ = groups(texts, 3, 85)
    assert {r.doc_id: r.component_id for r in got} == want and 3 < len(set(want.values())) < 150


def test_null_roles_and_texts_are_values_of_their_own(spark):
    rows = [(1, 0, None, "user"), (2, 0, "user", None), (3, 0, None, None), (4, 0, "user", "user")]
    got = render_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert sorted(r.conv_id for r in got.collect()) == [1, 2, 3, 4]
    assert render_conversations(got.limit(0).selectExpr("conv_id", "part as turn", "text as role", "text")).count() == 0


def test_common_phrases_bring_no_documents_together(spark):
    rng, phrase = random.Random(6), "which of the following is "
    items = spark.createDataFrame([(k, phrase + made_up_text(rng, 20)) for k in range(60)], "item_id bigint, text string")
    kept = rare_seeds(items.mapInArrow(_seed_rows("text"), "item_id bigint, seed bigint, item_place bigint"))
    assert kept.where("item_place < 2").count() == 0 and kept.select("item_id").distinct().count() == 60


def test_edited_copies_are_found_beside_exact_ones(spark):
    """At least nine in ten of the copies that aligning everything would find."""
    rng, phrase = random.Random(7), "which of the following is "
    items = {k: phrase + made_up_text(rng, rng.choice([12, 40])) for k in range(40)}
    docs, want = {}, set()
    for k, item in items.items():
        for share in (0, 0.1, 0.2, 0.3):
            docs[len(docs)] = f"{made_up_text(rng, 30)} {edited(rng, item, share)} {made_up_text(rng, 30)}"
            words = [np.array([hash(w) for w in t.split()]) for t in (item, docs[len(docs) - 1])]
            want |= {(len(docs) - 1, k)} if alignment(*words) >= 0.5 else set()
    got = contaminated_documents(spark.createDataFrame(docs.items(), "doc_id bigint, text string"),
                                 spark.createDataFrame(items.items(), "item_id bigint, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in got}
    assert got <= want and len(got) >= 0.9 * len(want)
