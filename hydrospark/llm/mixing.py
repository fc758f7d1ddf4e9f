"""Mixing sources to target weights: how often each document is repeated so that its source meets its share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.llm.stored import stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that the mix wants from each source.

    ``sizes`` has a row per source: source, source_size. Sources in code-point order, null last, weigh
    ``weights``, repeating, and share ``share`` times all words. A source gives at most ``most`` times its
    size; what exceeds that is shared again among the others by weight until no source is above its limit.

    The shared amount per unit of weight has a closed form. Let the sources be sorted by limit per weight.
    If the first k are full, the rest get (total - their limits) / (remaining weight) each, and the right k
    is the one that makes this largest.
    """
    # These windows hold one row per source, not per document.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limits = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * float(share)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (limits.withColumn("unit", (F.col("total") - full) / open_weight)
            .withColumn("unit", F.max("unit").over(Window.partitionBy()))
            .select("source", "source_size",
                    F.greatest(F.lit(0.0), F.least("limit", F.col("unit") * F.col("weight"))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Decide how many copies of every document the mix takes.

    Adds size (words; 0 for a null text), source_size, target (words wanted from the source) and copies to
    the columns of ``docs``. With rate = target / source_size, a document is taken floor(rate) times, and
    once more if a hash of its doc_id and text, read as a number from 0 to 1, is below the rest of the rate.
    So reruns agree, and no document depends on another one's draw.

    - A null source is a source of its own. Sources without words have rate 0.
    - Repeated rows get the same draw. An empty table gives an empty result.
    - The names size, source_size, target and copies are replaced if ``docs`` has them.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    totals = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    targets = stored(source_targets(totals, weights, share, most), "targets").withColumnRenamed("source", "target_source")
    rate = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * 2.0 ** -53
    return (docs.join(targets, docs["source"].eqNullSafe(targets["target_source"]))
            .drop("target_source").withColumn("size", word_count("text"))
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")))


def mixed_corpus(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` says, with its columns unchanged."""
    mixed = mix_sources(docs, **settings)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document of ``documents`` when sources weigh 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
