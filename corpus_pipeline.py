"""From raw documents to a training mix: language, quality, near-duplicates, benchmark leaks and source weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm import decontaminate, language, mixing, near_duplicates, target_likelihood
from hydrospark.llm.stored import stored

#: Documents whose language has a lower mean probability over their words than this have no clear language. Of held-out
#: documents in learned languages fewer than one in a thousand score less; most texts in other languages do.
LEAST_LANGUAGE = 0.5


def clear_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; those without letters, without text or without a clear language go.

    Repeated rows share their fate.
    """
    found = language.identify_languages(docs, F.lit(True))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE)).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and resemble trusted text."""
    return target_likelihood.judge_quality(docs).where("kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontaminate.without_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target asks for."""
    return mixing.mixed_corpus(docs)


STAGES = [("language", clear_language), ("quality", good_quality), ("near-duplicates", distinct_documents),
          ("decontamination", no_benchmark_leaks), ("mix", weighted_mix)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
