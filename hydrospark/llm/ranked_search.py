"""Ranked lexical search with hashed max-sketches: cheap upper bounds choose the documents that are scored exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.llm.stored import stored
from hydrospark.llm.words import ALPHANUMERIC, LOWER_A_TO_Z, Words, find_words, list_array, slices

#: Places of a sketch. More places give tighter bounds, so fewer documents are scored exactly.
SKETCH = 512
#: Bytes of item text searched for in one pass over the documents; more items take more passes.
BLOCK_BYTES = 4 << 20
#: Candidates scored at once, in the order of their bounds.
STEP = 64
#: Sorts rows without a doc_id behind all others.
_NO_ID = np.iinfo(np.int64).max


def _terms(texts: pa.Array) -> Words:
    found = find_words(texts, ALPHANUMERIC)
    found.text = LOWER_A_TO_Z[found.text]
    return found


class Searches:
    """The items of one block as counts of distinct terms. ``terms`` holds the sorted hashes of all their terms."""

    def __init__(self, items: pa.Table):
        table = items.sort_by("item_id").combine_chunks()
        self.ids = table.column("item_id").unique().to_pylist()
        row = {item: k for k, item in enumerate(self.ids)}
        found = _terms(table.column("text").combine_chunks()) if len(table) else None
        self.terms = np.unique(found.hashes()) if found else np.zeros(0, np.uint64)
        self.of_item: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2] * len(self.ids)
        if found:
            owner = np.array([row[i] for i in table.column("item_id").to_pylist()], np.int64)[found.owner()]
            at = np.searchsorted(self.terms, found.hashes())
            for k in range(len(self.ids)):
                self.of_item[k] = np.unique(at[owner == k], return_counts=True)


def _document_terms(terms: np.ndarray):
    """Per document with terms: their number, and those that the searches ask for with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _terms(batch.column("text"))
            hashes = found.hashes()
            at = np.searchsorted(terms, hashes)
            asked = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == hashes) if len(terms) else np.zeros(0, np.int64)
            each, tf = np.unique(found.owner()[asked] * len(terms) + at[asked], return_counts=True)
            edges = np.searchsorted(each, np.arange(batch.num_rows + 1) * len(terms))
            full = pa.array(np.flatnonzero(found.count))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(found.count, pa.int64()),
                list_array((each % max(len(terms), 1)).astype(np.int32), edges, pa.int32()),
                list_array(tf, edges, pa.int64())], names=["doc_id", "n", "terms", "tf"]).take(full)

    return count


def _best(rows: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` rows (score, doc_id) with the highest scores; of equal scores, the lowest ids."""
    return rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:top]]


def _search(searches: Searches, weight: np.ndarray, n_docs: int, n_terms: int, top: int):
    """Each task's ``top`` documents per item.

    A document's sketch keeps, in each place, the highest impact among the terms hashed to it. The sum of an item's
    places is never below the document's score, so documents are scored in descending order of that bound, until
    no bound reaches the worst score still needed.
    """
    place = (searches.terms % np.uint64(SKETCH)).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64) for _ in searches.ids]
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            term, tf = (batch.column(c).flatten().to_numpy() for c in ("terms", "tf"))
            size = batch.column("terms").value_lengths().to_numpy()
            start = np.concatenate([[0], np.cumsum(size)])
            m = 100 - 25 + (25 * batch.column("n").to_numpy() * n_docs) // n_terms
            impact = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * np.repeat(m, size)))
            sketch = np.zeros((SKETCH, len(ids)), np.int64)
            np.maximum.at(sketch, (place[term], np.repeat(np.arange(len(ids)), size)), impact)
            asked = np.zeros(len(weight), np.int64)
            for k, (terms, times) in enumerate(searches.of_item):
                bound = np.zeros(len(ids), np.int64)
                for at, n in zip(place[terms], times):
                    bound += n * sketch[at]
                least = best[k][-1, 0] if len(best[k]) == top else 1
                order = np.flatnonzero(bound >= least)
                order = order[np.argsort(-bound[order], kind="stable")]
                asked[terms] = times
                for at in range(0, len(order), STEP):
                    some = order[at:at + STEP]
                    if bound[some[0]] < (best[k][-1, 0] if len(best[k]) == top else 1):
                        break
                    # All terms of the chosen documents in one row of numbers, then one sum for each document.
                    length = size[some]
                    ends = np.cumsum(length)
                    of = np.arange(ends[-1]) + np.repeat(start[some] - ends + length, length)
                    score = np.add.reduceat(asked[term[of]] * impact[of], ends - length)
                    rows = np.stack([score, ids[some]], axis=1)[score > 0]
                    best[k] = _best(np.concatenate([best[k], rows]), top)
                asked[terms] = 0
        item = np.repeat(np.arange(len(best)), [len(b) for b in best])
        rows = np.concatenate([np.zeros((0, 2), np.int64), *best])
        yield pa.RecordBatch.from_arrays([
            pa.array(searches.ids, pa.int64()).take(pa.array(item)), pa.array(rows[:, 1], mask=rows[:, 1] == _NO_ID),
            pa.array(rows[:, 0])], names=["item_id", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    searches = Searches(items.toArrow())
    counts = stored(docs.select("doc_id", "text").mapInArrow(
        _document_terms(searches.terms), "doc_id bigint, n bigint, terms array<int>, tf array<bigint>"), "document-terms")
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row per asked term at most
    df = np.zeros(len(searches.terms), np.int64)
    df[holders.column("term").to_numpy()] = holders.column("count").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    return (counts.where(F.size("terms") > 0)
            .mapInArrow(_search(searches, weight, n_docs, n_terms, top), "item_id bigint, doc_id bigint, score bigint"))


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for each item by weighted, length-adjusted term matches: item_id, rank, doc_id and score.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case. A term's
    weight falls with the documents that hold it; each further occurrence in a document counts less, and more so in
    longer documents. Only scores above 0 are listed. rank runs from 1; equal scores rank by ascending doc_id.

    - Null and empty texts have no terms. They match nothing and don't count as documents.
    - Rows of ``items`` with one item_id are searched for together; exact repeats count once.
    - Each row of ``docs`` is a document, also if its doc_id repeats. Those without a doc_id come last among equals.
    - Other columns aren't read.

    The documents' texts are read once for every ``BLOCK_BYTES`` of item text. Every task keeps ``top`` documents an
    item, and those meet in one ranking.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = None
    for k in range(blocks):
        part = _search_block(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k), top)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best ``documents`` for each item of ``benchmark``."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked_documents(docs, items)
