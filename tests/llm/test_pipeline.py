"""All stages of the corpus pipeline on the small tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_some_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == docs.columns and 0 < mixed.select("doc_id").distinct().count() < docs.count()


def test_texts_in_an_unlearned_language_go(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null and text rlike '[a-z]'")
    unlabelled = docs.withColumn("lang", F.when(F.col("lang") != "en", F.col("lang")))
    kept = corpus_pipeline.clear_language(spark, unlabelled, folder)
    share = {r.known: r.n for r in kept.groupBy(F.col("lang").isNotNull().alias("known")).agg(F.count("*").alias("n")).collect()}
    assert share[True] >= 0.99 * docs.where("lang <> 'en'").count()
    assert share.get(False, 0) <= 0.2 * docs.where("lang = 'en'").count()
