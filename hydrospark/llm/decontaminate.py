"""Training documents that contain benchmark items: shared n-gram seeds, then local alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.llm.stored import stored
from hydrospark.llm.words import ALPHANUMERIC, Words, find_words, list_array, slices, windows

#: Words in a seed.
SEED_WORDS = 4
#: Seeds in a row of which the rarer ones are looked for.
STRETCH = 12
#: Share of an item that must align, as its alignment score over that of an unchanged copy.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2.0, -1.0, -1.0

#: Bits of the filter that documents' n-grams pass first. Its size is fixed; a long benchmark only lets more pass.
FILTER_BITS = 1 << 24


def _words(texts: pa.Array) -> Words:
    return find_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _seed_rows(column: str):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            words = _words(batch.column(column))
            runs, starts = windows(words.hashes(), words.first, SEED_WORDS)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            place = np.arange(len(runs)) - np.repeat(starts[:-1], np.diff(starts))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(runs.view(np.int64)),
                                              pa.array(place, pa.int64())], names=["item_id", "seed", "item_place"])

    return seeds


def rare_seeds(seeds: DataFrame) -> DataFrame:
    """The seeds that few other items hold, from every stretch of an item.

    Of each ``STRETCH`` seeds in a row those stay that no more items hold than the stretch's median. So a phrase that
    many items share brings no document together with all of them, while an edited copy still meets its item on the
    seeds around each edit. How many documents hold a seed doesn't matter.
    """
    held = seeds.groupBy("seed").agg(F.count_distinct("item_id").alias("items"))
    stretch = Window.partitionBy("item_id", F.floor(F.col("item_place") / STRETCH))
    return (seeds.join(held, "seed").withColumn("usual", F.median("items").over(stretch))
            .where("items <= usual").select("item_id", "seed", "item_place"))


def _filter_bits(seeds: DataFrame) -> np.ndarray:
    """One byte-packed bit per possible remainder of a seed; set where the benchmark has such a seed."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in (seeds.select((F.pmod("seed", F.lit(FILTER_BITS)) + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator()):
        part = np.frombuffer(row["bits"], np.uint8)
        at = (row["bucket"] - 1) * len(part)  # Spark numbers bits and buckets from 1
        bits[at:at + len(part)] = part
    return bits


def _hits(bits: np.ndarray):
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = _words(batch.column("text"))
            runs, starts = windows(words.hashes(), words.first, SEED_WORDS)
            bit = (runs.view(np.int64) % FILTER_BITS)
            found = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            edges = np.searchsorted(found, starts)
            rows = np.flatnonzero(np.diff(edges))
            if not len(rows):
                continue
            place = found - starts[np.searchsorted(starts, found, side="right") - 1]
            edges = np.concatenate([edges[rows], edges[rows[-1] + 1:rows[-1] + 2]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("text").take(pa.array(rows)),
                 list_array(runs.view(np.int64)[found], edges, pa.int64()), list_array(place, edges, pa.int64())],
                names=["doc_id", "text", "seeds", "places"])

    return hits


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences, over the score of the whole item with itself.

    Gaps within a row follow from a running maximum, so each row of the table is computed at once.
    """
    slope = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        paired = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        above = np.maximum(row + GAP, 0.0)
        above[1:] = np.maximum(above[1:], paired)
        row = np.maximum.accumulate(above + slope) - slope
        best = max(best, float(row.max()))
    return best / (MATCH * len(item)) if len(item) else 0.0


def best_alignment(item: np.ndarray, text: np.ndarray, shifts: np.ndarray) -> float:
    """The best alignment of the item near any place where a seed suggests that a copy begins."""
    best, slack = 0.0, len(item) // 2 + 2
    covered = -len(item) - 1  # below every shift; those of a copy that lacks its first words can be negative
    for shift in np.unique(shifts):
        if shift <= covered:
            continue
        # Seeds of one copy that was edited suggest beginnings close together; one passage covers them.
        covered = shift + slack
        best = max(best, alignment(item, text[max(shift - slack, 0):covered + len(item) + slack]))
    return best


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, items = _words(batch.column("text")), _words(batch.column("item"))
        in_text, in_item = texts.hashes(), items.hashes()
        scores = [best_alignment(in_item[items.first[k]:items.first[k + 1]], in_text[texts.first[k]:texts.first[k + 1]],
                                 np.array(shifts)) for k, shifts in enumerate(batch.column("shifts").to_pylist())]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "text_key", "item_id")), pa.array(scores, pa.float64())],
                                         names=["doc_id", "text_key", "item_id", "score"])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited or not: doc_id, item_id, score and text_key.

    score is 1 for an unchanged copy, and falls with each changed, missing or added word. text_key is the
    xxhash64 of the document's text.

    Runs of four words of an item are its seeds. A document that shares one of an item's rarer seeds is aligned with it
    around each such place. Rare means that few items hold the seed (see :func:`rare_seeds`), however many documents
    do: an edited copy may share only seeds that exact copies elsewhere make frequent.

    - Letters and digits count; case and punctuation don't. Items of fewer than four words have no seeds and match
      nothing. Neither do null texts.
    - Repeated documents or items give one row for each pair. Rows with a null doc_id are reported with null.
    - Other columns aren't read.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    seeds = stored(rare_seeds(items.mapInArrow(_seed_rows("text"), "item_id bigint, seed bigint, item_place bigint")), "seeds")
    found = stored(docs.select("doc_id", "text").where("text is not null").mapInArrow(
        _hits(_filter_bits(seeds)), "doc_id bigint, text string, seeds array<bigint>, places array<bigint>"), "hits")
    key = F.xxhash64("text").alias("text_key")
    hits = found.select("doc_id", key, F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select(
        "doc_id", "text_key", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    pairs = (hits.join(seeds, "seed").groupBy("doc_id", "text_key", "item_id")
             .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")))
    texts = found.select(F.col("doc_id").alias("d"), key.alias("k"), "text").dropDuplicates(["d", "k"])
    return (pairs.join(texts, pairs["doc_id"].eqNullSafe(texts["d"]) & (pairs["text_key"] == texts["k"]))
            .join(items.withColumnRenamed("text", "item"), "item_id")
            .select("doc_id", "text_key", "text", "item_id", "item", "shifts")
            .mapInArrow(_aligned, "doc_id bigint, text_key bigint, item_id bigint, score double")
            .where(F.col("score") >= least_score).groupBy("doc_id", "text_key", "item_id").agg(F.max("score").alias("score")))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    leaks = stored(contaminated_documents(docs, benchmark).select("doc_id", "text_key").distinct(), "leaks").toDF("d", "k")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["d"]) & (F.xxhash64(docs["text"]) == leaks["k"]), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ``documents`` and ``benchmark`` items that they contain."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated_documents(docs, benchmark).drop("text_key")
