"""Token links against pairs found one by one, on small made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from hydrospark.llm import token_alignment
from hydrospark.llm.token_alignment import Vocabularies, align_tokens
from hydrospark.llm.vocabularies import piece_bytes, read_byte_level, tokenizer_file


@pytest.fixture(scope="module")
def both():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        return Vocabularies(read_byte_level(tokenizer_file("byte_bpe_50k.json")), model.read())


def spans(ids, of):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(of[i])))
        at = out[-1][2]
    return out


def links_by_hand(texts):
    """The expected rows, from the tokenizers' own libraries and a loop over all token pairs."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    model = tokenizer_file("piece_bpe_32k.model")
    b = sentencepiece.SentencePieceProcessor(model_file=model)
    bytes_a = {i: t for t, i in read_byte_level(tokenizer_file("byte_bpe_50k.json")).items()}
    bytes_b = piece_bytes(open(model, "rb").read())
    rows, held = [], Counter()
    for doc, text in texts:
        want = (" " + (text or "")).encode()
        left = spans(a.encode(" " + text, add_special_tokens=False).ids, bytes_a) if text else []
        right = spans(b.encode(text), bytes_b) if text else []
        if not text or any(b"".join(of[i] for i, *_ in side) != want for side, of in ((left, bytes_a), (right, bytes_b))):
            rows.append((doc, 0, 0, 0, [], ""))
            continue
        links = [(x, y) for x, s, e in left for y, t, f in right if s < f and t < e]
        ends = sorted({e for *_, e in left} & {e for *_, e in right})
        groups = [";".join("|".join(",".join(str(i) for i, s, e in side if lo < e <= hi) for side in (left, right))
                           for lo, hi in zip([0, *ends], ends))]
        rows.append((doc, len(left), len(right), len(ends), links, hashlib.sha256(groups[0].encode()).hexdigest()))
        held.update(set(links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return sorted(((doc, n_a, n_b, n, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), digest)
                   for doc, n_a, n_b, n, links, digest in rows), key=str)


# Made-up texts: plain, odd white space, special-token strings, byte fallback, other scripts.
TEXTS = ["The cat sat on the mat.", "the cat, the other cat", "aaaaaaa aaaa aaaaaaaaaaaaa", "  two  spaces   here \n\n\tend ", "<|endoftext|> <s> </s> <unk>",
         "Éaé ñandú straße 東京都 ไทย", "▁mark ▁", "x\x00y \x1c\x85 　z", "emoji \U0001F600\U0001F468‍\U0001F469", "", " ", None, "n" * 3000, "1234567 3.14"]


def test_links_equal_those_found_pair_by_pair(spark, both, monkeypatch):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(0, TEXTS[0]), (None, TEXTS[1])]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id bigint, text string, pairs int").repartition(3)
    want = links_by_hand(rows)
    assert sorted(map(tuple, align_tokens(docs, both).collect()), key=str) == want
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", 20)  # most pairs are joined
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 8)
    assert sorted(map(tuple, align_tokens(docs, both).collect()), key=str) == want
    assert align_tokens(docs.limit(0), both).count() == 0


def test_links_of_the_small_documents(spark, both):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).limit(60)
    rows = [(r.doc_id, r.text) for r in docs.collect() if len(r.text or "") < 4000]
    found = align_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), both)
    assert sorted(map(tuple, found.collect()), key=str) == links_by_hand(rows)
