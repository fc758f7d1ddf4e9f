"""Byte-pair encoding against the tokenizer's own library, and exact round trips, on small made-up texts."""

import hashlib
import random

import pytest
import tiktoken

from hydrospark.llm import byte_pairs
from hydrospark.llm.byte_pairs import decode_ids, document_tokens, encode_texts
from hydrospark.llm.vocabularies import SPLIT_PATTERN, read_ranks, tokenizer_file


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(2)
    texts = ["", " ", None, "a", "It's we'll 12345 x\x1cy\x85z　 \n\n  end  ", "<|endoftext|>", "Éaé straße 東京都 ไทย \U0001F600", "x" * 5000, "ab" * 700, "\0", "\ufffd \ufffd\ufffd"]
    for letters in ("ab", "aeinorst", "éßдж東", "a -=\n"):
        texts += ["".join(rng.choices(letters + " ", k=rng.choice([5, 60, 400]))) for _ in range(40)]
    return texts


@pytest.mark.parametrize("held", [1 << 19, 5, 0])
def test_ids_equal_the_librarys_and_decode_to_the_text(spark, ranks, library, monkeypatch, held):
    monkeypatch.setattr(byte_pairs, "HELD_WORDS", held)  # frequent words and others take different ways
    monkeypatch.setattr(byte_pairs, "WORDS_AT_ONCE", 50)
    rows = [*enumerate(made_up_texts()), (3, "a"), (None, "null id"), (None, None)]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id bigint, text string, ids int").repartition(4)
    got = decode_ids(encode_texts(docs, ranks), ranks).collect()
    want = [(k, library.encode_ordinary(t or ""), (t or "").encode()) for k, t in rows]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in got), key=str) == sorted(want, key=str)


def test_pairs_of_a_long_word_join_one_at_a_time(spark):
    # "ab" and "a" join before the next "ab" does, although all "ab" have the same rank.
    ranks = {bytes([b]): b for b in range(256)} | {b"aba": 256, b"ab": 257}
    library = tiktoken.Encoding("small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    [row] = encode_texts(spark.createDataFrame([(1, "ab" * 50)], "doc_id bigint, text string"), ranks).collect()
    assert row.ids == library.encode_ordinary("ab" * 50) == [256, ord("b")] * 25


def test_no_texts_give_no_rows(spark, ranks):
    assert encode_texts(spark.createDataFrame([], "doc_id bigint, text string"), ranks).count() == 0


def test_digests_of_documents(spark, library, tmp_path):
    rows = [(1, "Two words"), (2, None), (3, "l'été  dernier")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_tokens(spark, str(tmp_path)).collect():
        text = dict(rows)[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
