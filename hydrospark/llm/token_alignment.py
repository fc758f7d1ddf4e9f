"""Alignment of two tokenizers' tokens over the same text, with corpus-wide counts of linked token pairs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.stored import stored
from hydrospark.llm.vocabularies import SPLIT_PATTERN, piece_bytes, read_byte_level, tokenizer_file
from hydrospark.llm.words import list_array, slices

#: Irregular pairs whose counts every task holds, the most frequent first. Rarer ones are joined.
HELD_PAIRS = 1 << 22
#: Pairs that one task adds up in memory before it hands them on.
PAIRS_AT_ONCE = 1 << 21


@dataclass
class Vocabularies:
    """Two tokenizers. A is byte-level BPE given by its ranks, B a sentencepiece model given by its file's content."""

    ranks: dict[bytes, int]
    model: bytes

    def __getstate__(self):
        return {"ranks": self.ranks, "model": self.model}

    @cached_property
    def a(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        out = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            out[i] = token
        return out

    @cached_property
    def bytes_b(self) -> list[bytes]:
        return piece_bytes(self.model)

    @cached_property
    def same_b(self) -> np.ndarray:
        """For each A id, the B id with the same bytes, or -1."""
        first: dict[bytes, int] = {}
        for i, piece in enumerate(self.bytes_b):
            first.setdefault(piece, i)
        return np.array([first.get(token, -1) if token else -1 for token in self.bytes_a], np.int64)

    @cached_property
    def written(self) -> list[bytes]:
        """Every token id as text with the mark after it: A ids before "," and "|", then B ids before "," and ";"."""
        return [b"%d%s" % (i, mark) for ids, marks in ((self.bytes_a, (b",", b"|")), (self.bytes_b, (b",", b";")))
                for mark in marks for i in range(len(ids))]


def _tokens(texts: list[str | None], both: Vocabularies) -> tuple[list[list[int]], list[list[int]]]:
    """Token ids of each text by A and by B; none where either doesn't give back the text's bytes."""
    of_a, of_b = [], both.b.encode([t or "" for t in texts], num_threads=1)
    for k, text in enumerate(texts):
        want = " " + (text or "")
        a = both.a.encode_ordinary(want) if text and of_b[k] else []
        want = want.encode()
        if not a or b"".join(map(both.bytes_b.__getitem__, of_b[k])) != want or b"".join(map(both.bytes_a.__getitem__, a)) != want:
            a, of_b[k] = [], []
        of_a.append(a)
    return of_a, of_b


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(x) for x in lists], np.int64)
    return np.fromiter((i for x in lists for i in x), np.int64, size.sum()), np.concatenate([[0], np.cumsum(size)])


def _aligned(both: Vocabularies):
    """Counts, groups and distinct links of each document."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_a, length_b = (np.array([len(x) for x in y], np.int64) for y in (both.bytes_a, both.bytes_b))
        size_a, size_b = len(length_a), len(length_b)
        for batch in slices(batches, "text"):
            # The tokens of all texts in one row. Both sides cover the same bytes, so byte offsets agree throughout.
            (a, first_a), (b, first_b) = map(_flat, _tokens(batch.column("text").to_pylist(), both))
            end_a, end_b = np.cumsum(length_a[a]), np.cumsum(length_b[b])
            cut = np.zeros((2, (end_a[-1] if len(a) else 0) + 1), bool)
            cut[0, end_a] = cut[1, end_b] = True
            last_a, last_b = cut[1, end_a], cut[0, end_b]  # tokens that end a group

            at = np.repeat(np.arange(len(b)), length_b[b])  # the B token over each byte
            low, high = at[end_a - length_a[a]], at[end_a - 1]
            links = high - low + 1
            linked = np.concatenate([[0], np.cumsum(links)])
            pair = np.repeat(a * size_b, links) + b[np.arange(linked[-1]) + np.repeat(low - linked[:-1], links)]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(linked[first_a]))
            each, times = np.unique(owner * (size_a * size_b) + pair, return_counts=True)
            edges = np.searchsorted(each, np.arange(batch.num_rows + 1) * (size_a * size_b))

            # A group is written as its A tokens, then its B tokens.
            groups_a, groups_b = (np.concatenate([[0], np.cumsum(x)]) for x in (last_a, last_b))
            upto_a, upto_b = (np.concatenate([[0], np.flatnonzero(x) + 1]) for x in (last_a, last_b))
            code = np.empty(len(a) + len(b), np.int64)
            code[np.arange(len(a)) + upto_b[groups_a[:-1]]] = a + size_a * last_a
            code[np.arange(len(b)) + upto_a[groups_b[:-1] + 1]] = b + 2 * size_a + size_b * last_b
            written = list(map(both.written.__getitem__, code.tolist()))
            digests = [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if i < j else ""
                       for i, j in zip(first_a[:-1] + first_b[:-1], first_a[1:] + first_b[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(np.diff(x), pa.int64()) for x in (first_a, first_b, groups_a[first_a], linked[first_a])),
                pa.array(digests, pa.string()), list_array(each % (size_a * size_b), edges, pa.int64()), list_array(times, edges, pa.int64()),
            ], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return align


def _pair_counts(same_b: np.ndarray, size_b: int):
    """Documents that hold each pair, added up within a task: links of equal tokens in a vector with a place for each
    A id, the others as a table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal, parts, held = np.zeros(len(same_b), np.int64), [], 0
        own = np.arange(len(same_b)) * size_b + same_b

        def table(pairs: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(docs, pa.int64())], names=["pair", "docs"])

        for batch in batches:
            pairs = batch.column("pairs").flatten().to_numpy()
            is_equal = own[pairs // size_b] == pairs
            equal += np.bincount(pairs[is_equal] // size_b, minlength=len(equal))
            parts.append(np.unique(pairs[~is_equal], return_counts=True))
            held += len(parts[-1][0])
            if held > PAIRS_AT_ONCE:
                parts = [_added(parts)]
                held = len(parts[0][0])
                if held > PAIRS_AT_ONCE // 2:
                    yield table(*parts[0])
                    parts, held = [], 0
        if parts:
            yield table(*_added(parts))
        seen = np.flatnonzero(equal)
        yield table(own[seen], equal[seen])

    return count


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, np.concatenate([n for _, n in parts]))
    return pairs, total


def _scored(pairs: np.ndarray, docs: np.ndarray, best: np.ndarray, size_b: int):
    """Per document, sums over the links whose counts are held, and the other links as lists."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            edges = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())])
            at = np.minimum(np.searchsorted(pairs, each), max(len(pairs) - 1, 0))
            known = pairs[at] == each if len(pairs) else np.zeros(len(each), bool)
            count = np.where(known, docs[at], 0) if len(pairs) else np.zeros(len(each), np.int64)
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times * (known & (count == best[each // size_b])), times * count, ~known)]
            rest = [list_array(x[~known], sums[2][edges], pa.int64()) for x in (each, times)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")),
                 *(pa.array(np.diff(x[edges])) for x in sums[:2]), *rest],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum", "pairs", "times"])

    return score


def align_tokens(docs: DataFrame, both: Vocabularies) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how common the links between them are.

    A encodes a space and the text, B the text (it adds the space itself). Byte offsets where both end a token cut the
    tokens into groups; tokens whose bytes overlap are linked. Returns a row per document: doc_id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links to the partner that the A token is linked with in most documents, ties
    included), count_sum (over the links, the documents that hold the same pair linked) and groups_sha256, a digest of
    the groups written like ``a1,a2|b1;a3|b2,b3``.

    - Null and empty texts, and those whose bytes either tokenizer doesn't give back, have zeros and no digest.
    - Repeated rows are documents of their own. Columns other than doc_id and text aren't read.

    Most links join tokens of equal bytes. Their documents are counted in one number for each A id, so only the other
    pairs are shuffled, after each task has added up its own.
    """
    size_b, columns = len(both.bytes_b), ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    found = docs.select("doc_id", "text").mapInArrow(
        _aligned(both), ", ".join(f"{c} bigint" for c in columns) + ", groups_sha256 string, pairs array<bigint>, times array<bigint>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = found.select("pairs").mapInArrow(_pair_counts(both.same_b, size_b), "pair bigint, docs bigint")
    counts = stored(counts.groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-counts", narrow=True)

    best = np.zeros(len(both.bytes_a), np.int64)  # one number for each A id
    top = counts.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("docs").alias("docs")).toArrow()
    best[top.column("a").to_numpy()] = top.column("docs").to_numpy()
    held = counts if counts.count() <= HELD_PAIRS else counts.orderBy(F.desc("docs"), "pair").limit(HELD_PAIRS)
    held = held.toArrow().sort_by("pair")
    scored = found.mapInArrow(
        _scored(held.column("pair").to_numpy(), held.column("docs").to_numpy(), best, size_b),
        "row bigint, " + ", ".join(f"{c} bigint" for c in columns)
        + ", groups_sha256 string, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>")
    result = [*columns, "n_best", "count_sum", "groups_sha256"]
    if counts.count() <= HELD_PAIRS:
        return scored.select(result)

    scored = stored(scored, "scored")
    tops = docs.sparkSession.createDataFrame(pa.table({"a": np.flatnonzero(best), "most": best[best > 0]}))
    rest = (scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair")
            .withColumn("a", F.expr(f"pair div {size_b}")).join(tops, "a").groupBy("row")
            .agg(F.sum(F.when(F.col("docs") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("docs")).alias("more_sum")))
    return (scored.join(rest, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).select(result))


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between byte-level and piece tokens in all ``documents``."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        both = Vocabularies(read_byte_level(tokenizer_file("byte_bpe_50k.json")), model.read())
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), both)
