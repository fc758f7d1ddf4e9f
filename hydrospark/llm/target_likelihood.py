"""Quality rules: base counts, and how much more a text resembles trusted text than the raw corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets that hashed character n-grams fall into; bounds the size of the model.
BUCKETS = 1 << 14
#: Characters in an n-gram.
GRAM = 3
#: Documents whose mean log-likelihood ratio per n-gram is below this are rejected.
THRESHOLD = -0.35

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the same text."""
    def from_hashes(hashes: Column) -> Column:
        windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                              lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _with(placed, lambda p: F.filter(
            p, lambda x, k: (x["h"] == F.get(p, k + 1)["h"]) | (x["h"] == F.get(p, k - 1)["h"])))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), from_hashes)


def base_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed from the column text.

    Words are runs of characters other than ASCII white space; a null text has none. A document fails with fewer
    than 50 words, or if more than half of its words lie in repeated three-word windows.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    counts = _with(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                             _repeated_words(w).cast("bigint").alias("n_repeat_words")))
    return (docs.withColumn("counts", counts)
            .withColumn("n_words", F.col("counts.n_words"))
            .withColumn("word_chars", F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"))
            .withColumn("n_dup_lines", _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))
            .withColumn("n_repeat_words", F.col("counts.n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .drop("counts"))


def _characters(text: Column) -> Column:
    """The text with four bytes for each character, so that any n-gram is found without counting from the start."""
    return F.encode(F.coalesce(text, F.lit("")), "UTF-32")


def _places(characters: Column) -> Column:
    """Where each n-gram of the text begins, as a byte number from 1. White space counts like other characters."""
    last = F.length(characters) - 4 * GRAM + 1
    return F.when(last > 0, F.sequence(F.lit(1), last, F.lit(4))).otherwise(F.array().cast("array<int>"))


def _bucket(characters: Column, place: Column) -> Column:
    """The bucket number of the n-gram that begins at ``place``."""
    return F.hash(F.substring(characters, place, F.lit(4 * GRAM))).bitwiseAND(F.lit(BUCKETS - 1))


def well_formed(text: Column) -> Column:
    """Whether a text looks edited: it ends its sentences, and has few symbols and few capitals."""
    chars = F.length(F.translate(text, " \t\n\x0b\x0c\r", ""))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS + "!", ""))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return (chars >= 200) & (100 * symbols <= chars) & (10 * capitals <= chars) & F.rtrim(text).rlike(r"[.?]$")


def likelihood_ratios(docs: DataFrame, trusted: Column) -> DataFrame:
    """One row with the column ratios: per bucket, log of its share in trusted text over its share in all text.

    Counts cover every n-gram of every document. One is added to each count, so that no share is zero.
    """
    places = (docs.select(_characters(F.col("text")).alias("characters"), F.coalesce(trusted, F.lit(False)).cast("int").alias("trusted"))
              .select("characters", "trusted", F.explode_outer(_places(F.col("characters"))).alias("place"))
              .where("place is not null"))
    counts = (places.groupBy((_bucket(F.col("characters"), F.col("place")) + F.col("trusted") * BUCKETS).alias("marked"))
              .agg(F.count("*").alias("n"))
              .groupBy((F.col("marked") % BUCKETS).alias("bucket"))
              .agg(F.sum(F.when(F.col("marked") >= BUCKETS, F.col("n"))).alias("good"), F.sum("n").alias("raw")))
    filled = (docs.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
              .select("bucket", (F.coalesce("good", F.lit(0)) + 1.0).alias("good"), (F.coalesce("raw", F.lit(0)) + 1.0).alias("raw")))
    row = filled.agg(F.sort_array(F.collect_list(F.struct("bucket", "good", "raw"))).alias("b"),
                     F.sum("good").alias("all_good"), F.sum("raw").alias("all_raw"))
    return row.select(F.transform("b", lambda x: F.log(x["good"] / F.col("all_good")) - F.log(x["raw"] / F.col("all_raw")))
                      .alias("ratios"))


def judge_quality(docs: DataFrame, trusted: Column | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Add the base counts, target_score and kept to every row of ``docs``.

    Two multinomials over all character n-grams, hashed, are counted, one from trusted documents (by default those that
    are ``well_formed``) and one from all. target_score is a document's mean log-likelihood ratio per n-gram.
    A document is kept if the base rules pass and the score reaches ``threshold``.

    - A null or empty text has no words, fails the base rules and has score 0, like any text shorter than an n-gram.
    - Every row is judged by its text alone, so repeated rows agree. Added names replace existing columns.
    """
    ratios = likelihood_ratios(docs, well_formed(F.col("text")) if trusted is None else trusted)
    # The model has BUCKETS numbers whatever the input, so it goes into the plan as one constant array.
    ratio = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios.first()["ratios"])), ",").cast("array<double>")
    mean = _with(_characters(F.col("text")), lambda c: _with(_places(c), lambda places: F.coalesce(F.try_divide(
        F.aggregate(places, F.lit(0.0), lambda total, k: total + F.get(ratio, _bucket(c, k))), F.size(places)), F.lit(0.0))))
    return (base_counts(docs).withColumn("target_score", mean)
            .withColumn("kept", ~F.col("base_failed") & (F.col("target_score") >= threshold)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and the quality verdict for every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).drop("text")
