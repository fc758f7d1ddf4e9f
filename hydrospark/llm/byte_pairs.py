"""Byte-level BPE: ranked merges within each distinct word's bytes, and decoding by joining token bytes."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.stored import stored
from hydrospark.llm.vocabularies import SPLIT_PATTERN, read_ranks, tokenizer_file
from hydrospark.llm.words import list_array, slices

#: Words whose ids every task holds, the most frequent first, and the longest of them in characters.
HELD_WORDS, HELD_LENGTH = 1 << 19, 64
#: Distinct words that one task counts in memory before it hands them on.
WORDS_AT_ONCE = 1 << 18


def merged_ids(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word: of all adjacent tokens that form a token together, those with the lowest rank join
    first, and the first of them on ties.

    A heap holds the pairs, so a long word takes little more time for each byte than a short one.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    # Tokens by their first byte: where the next one begins, and the one before. -1: no token begins here.
    after, before = [*range(1, n + 1), -1], [*range(-1, n)]
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = after[start]
        if middle < 0 or after[middle] != end:
            continue  # one of the two has joined another token since
        after[start], after[middle], before[end] = end, -1, start
        for left, right in ((before[start], end), (start, after[end])):
            if left >= 0 and right >= 0 and (joined := word[left:right]) in ranks:
                heappush(pairs, (ranks[joined], left, right))
    return [ranks[word[i:after[i]]] for i in range(n) if after[i] > 0]


def _id_lists(words: Iterable[str], ranks: dict[bytes, int]) -> pa.ListArray:
    return pa.array([merged_ids(w.encode(), ranks) for w in words], pa.list_(pa.int32()))


def _word_counts(pattern: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = regex.compile(pattern), Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(words.findall(text or ""))
            if len(found) > WORDS_AT_ONCE:
                yield table()
                found = Counter()
        yield table()

    return count


def _gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start:start + size]``, one after another."""
    ends = np.cumsum(size)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]


def _encoder(docs: DataFrame, ranks: dict[bytes, int], pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of doc_id and text to doc_id and ids, which holds the ids of the frequent words of ``docs``."""
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("word"), _id_lists(batch.column("word").to_pylist(), ranks)], names=["word", "ids"])

    counts = docs.select("text").mapInArrow(_word_counts(pattern), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counts.where((F.col("n") > 1) & (F.length("word") <= HELD_LENGTH)).orderBy(F.desc("n"), "word").limit(HELD_WORDS)
    parts = docs.sparkSession.sparkContext.defaultParallelism
    held = stored(frequent.select("word"), "frequent-words").repartition(parts).mapInArrow(encode_words, "word string, ids array<int>").toArrow()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = regex.compile(pattern)
        ids = held.column("ids").combine_chunks()
        held_ids, held_size = ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        known = {w: k for k, w in enumerate(held.column("word").to_pylist())}
        for batch in slices(batches, "text"):
            found, cuts, others = [], [0], {}
            for text in batch.column("text").to_pylist():
                cut = words.findall(text or "")
                at = list(map(known.get, cut))
                if None in at:
                    at = [others.setdefault(cut[k], len(known) + len(others)) if x is None else x for k, x in enumerate(at)]
                found += at
                cuts.append(len(found))
            new = _id_lists(others, ranks)
            flat, size = np.concatenate([held_ids, new.flatten().to_numpy()]), np.concatenate([held_size, new.value_lengths().to_numpy()])
            word = np.array(found, np.int64)
            edges = np.concatenate([[0], np.cumsum(size[word])])[cuts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), list_array(_gather(flat, (np.cumsum(size) - size)[word], size[word]), edges, pa.int32())],
                                             names=["doc_id", "ids"])

    return encode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The token ids of each text: doc_id and ids (array of int), one row for each row of ``docs``.

    ``pattern`` cuts a text into words, which are encoded separately. Strings of special tokens are plain text.

    - Null and empty texts have no ids. Repeated rows get equal results. Other columns aren't read.

    Words that occur more than once are counted over all texts, and the ``HELD_WORDS`` most frequent are encoded once
    and held by every task. A document's other words are encoded where they are, so texts are never shuffled.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoder(docs, ranks, pattern), "doc_id bigint, ids array<int>")


def _token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    out = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        out[i] = token
    return out


def _decoded(ranks: dict[bytes, int]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(ranks)
        for batch in batches:
            decoded = [b"".join(map(token.__getitem__, ids.tolist())) if ids is not None else b""
                       for ids in batch.column("ids").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return decode


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Join the bytes of each row's tokens: doc_id, ids and decoded (binary). Null ids decode to no bytes."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(ranks), "doc_id bigint, ids array<int>, decoded binary")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in batch.column("ids").to_numpy(zero_copy_only=False)]
        decoded = [hashlib.sha256(x).hexdigest() for x in batch.column("decoded").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(batch.column("ids").value_lengths(), pa.int64()), pa.array(ids, pa.string()),
                                          pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of all ``documents``."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encode, decode = _encoder(docs, ranks, SPLIT_PATTERN), _decoded(ranks)
    # One step, so that a task never runs two Python workers at once.
    return docs.mapInArrow(lambda batches: _digests(decode(encode(batches))), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
