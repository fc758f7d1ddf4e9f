"""Quality classifier from weak labels: heuristics vote, their accuracies are estimated, and a linear scorer learns the result."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from hydrospark.llm.samples import labelled_sample
from hydrospark.llm.words import Words, find_words, slices

#: Rows that the scorer is fitted on, at most 1.1 times as many. The labellers' accuracies come from all rows.
TRAINING_ROWS = 4000
FEATURES = 1 << 15
#: Share of good documents assumed before any vote, and accuracy that a labeller starts with.
GOOD_SHARE, FIRST_ACCURACY = 0.8, 0.8

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>!{}[]\\^~_=+@"])
_CAPITAL = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_STOP = np.isin(np.arange(256), [ord(c) for c in ".?"])


def _same_as_previous(words: Words) -> np.ndarray:
    hashes = words.hashes()
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][words.count > 0]] = False
    return same


def votes(texts: pa.Array) -> np.ndarray:
    """One column a labeller: 1 for good, -1 for bad, 0 for no opinion.

    Five call a text bad: for words that end in symbols, words in capitals, words that repeat the one before, few
    different words, and very short or long words. The sixth calls orderly sentences good.
    """
    words = find_words(texts)
    if not len(words.start):
        return np.zeros((len(texts), 6), np.int8)
    second = np.minimum(words.start + 1, words.end - 1)
    last = words.text[words.end - 1]
    marks = np.stack([_SYMBOL[last], _CAPITAL[words.text[words.start]] & _CAPITAL[words.text[second]] & (second > words.start),
                      _same_as_previous(words), _STOP[last], words.end - words.start], axis=1)
    n = np.maximum(words.count, 1)
    symbol, capital, repeated, stop, length = (words.totals(marks) / n[:, None]).T
    order = np.lexsort((hashes := words.hashes(), owner := words.owner()))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order], new, len(n)) / n

    orderly = (symbol < 0.03) & (capital < 0.1) & (repeated < 0.03) & (stop > 0.01) & (stop < 0.4)
    bad = [symbol > 0.15, capital > 0.4, repeated > 0.15, (n >= 50) & (distinct < 0.1), (length < 2) | (length > 15)]
    out = np.stack([*(-x.astype(np.int8) for x in bad), orderly.astype(np.int8)], axis=1)
    out[words.count == 0] = 0
    return out.astype(np.int8)


@dataclass
class VoteModel:
    """Share of good documents, and per labeller and class the chances of the votes -1, 0 and 1."""

    good: float
    chances: np.ndarray  # labellers x classes (bad, good) x votes

    def posterior(self, cast: np.ndarray) -> np.ndarray:
        """Probability that documents with these votes are good."""
        at = cast.astype(int) + 1
        joint = np.stack([np.log(self.chances[np.arange(at.shape[1]), c, at]).sum(axis=1) + np.log(p)
                          for c, p in ((0, 1 - self.good), (1, self.good))])
        return 1 / (1 + np.exp(np.clip(joint[0] - joint[1], -50, 50)))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns and how many documents have them."""
    wrong = (1 - FIRST_ACCURACY) / 2
    start = np.array([[FIRST_ACCURACY, wrong, wrong], [wrong, wrong, FIRST_ACCURACY]])
    model = VoteModel(GOOD_SHARE, np.repeat(start[None], patterns.shape[1], axis=0))
    for _ in range(rounds):
        good = model.posterior(patterns)
        chances = np.empty_like(model.chances)
        for c, weight in enumerate((counts * (1 - good), counts * good)):
            for v in (-1, 0, 1):
                # A few assumed votes by the starting accuracy keep "good" the class that labellers call good.
                chances[:, c, v + 1] = weight @ (patterns == v) + 5 * start[c, v + 1]
        model = VoteModel(float(np.clip((counts @ good + 8) / (counts.sum() + 10), 1e-3, 1 - 1e-3)),
                          chances / chances.sum(axis=2, keepdims=True))
    return model


def _features(words: Words) -> np.ndarray:
    """Hashed features of each word: its ends with punctuation and case, and whether it repeats the word before."""
    hashed, start, end = words.span_hash(), words.start, words.end
    spans = [(start, np.minimum(start + 2, end)), (np.maximum(end - 1, start), end), (np.maximum(end - 3, start), end)]
    columns = [(hashed(a, b) + np.uint64(104729 * k)) % np.uint64(FEATURES - 2) for k, (a, b) in enumerate(spans)]
    return np.stack([*columns, FEATURES - 2 + _same_as_previous(words)], axis=1).astype(np.int32)


@dataclass
class LinearScorer:
    """A weight per hashed feature; a text's score is the logistic function of the mean over its words."""

    weights: np.ndarray
    constant: float = 0.0

    def score(self, words: Words, features: np.ndarray) -> np.ndarray:
        mean = words.totals(self.weights[features].sum(axis=1)) / np.maximum(words.count, 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.constant, -30, 30)))


def fit_scorer(texts: pa.Array, good: np.ndarray, epochs: int = 15, step: float = 0.5) -> LinearScorer:
    """Logistic regression on probabilities instead of labels, by stochastic gradient steps."""
    scorer, squares = LinearScorer(np.zeros(FEATURES)), np.full(FEATURES, 1e-6)
    batch = pa.RecordBatch.from_arrays([texts, pa.array(good)], names=["text", "good"])
    parts = [(w := find_words(p.column("text")), _features(w), p.column("good").to_numpy())
             for p in slices(iter([batch]), "text", 1 << 19)]
    for _ in range(epochs):
        for words, features, truth in parts:
            if len(words.start):
                error = (truth - scorer.score(words, features)) * (words.count > 0)
                share = np.repeat(error / np.maximum(words.count, 1), words.count) / len(truth)
                slope = np.bincount(features.ravel(), np.repeat(share, features.shape[1]), FEATURES)
                squares += slope ** 2
                scorer.weights += step * slope / np.sqrt(squares)
                scorer.constant += step * error.mean()
    return scorer


def classify_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add weak_label, score and kept to every row of ``docs``, from its column text. No given labels are used.

    Six heuristics vote on every document. Expectation-maximisation over the counts of all vote patterns estimates how
    often each is right, which gives every pattern a probability of being good: weak_label. A linear scorer over hashed
    word features learns it and gives score; a document is kept if score reaches ``threshold``.

    - A text without words gets no votes; its score is 0 and it isn't kept.
    - Repeated rows get equal results. Existing columns with the added names are replaced.
    """
    docs = docs.drop("weak_label", "score", "kept")

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, counts = np.unique(votes(batch.column("text")), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.int32())), pa.array(counts, pa.int64())],
                                             names=["votes", "n"])

    # At most three votes to the power of six labellers: 729 rows.
    rows = (docs.select("text").mapInArrow(patterns, "votes array<int>, n bigint").groupBy("votes").agg(F.sum("n").alias("n"))
            .orderBy("votes").collect())
    cast = np.array([r["votes"] for r in rows], np.int8).reshape(len(rows), -1 if rows else 6)
    model = estimate_accuracies(cast, np.array([r["n"] for r in rows], float))
    sample = labelled_sample(docs.select("doc_id", "text").where("text is not null"), TRAINING_ROWS)
    texts = sample["text"].combine_chunks()
    scorer = LinearScorer(np.zeros(FEATURES))
    if len(sample):
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text")
        scorer = fit_scorer(texts, model.posterior(np.concatenate([votes(p.column("text")) for p in parts])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            score = np.where(words.count > 0, scorer.score(words, _features(words)), 0.0)
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {
                "weak_label": pa.array(model.posterior(votes(batch.column("text")))), "score": pa.array(score),
                "kept": pa.array((score >= threshold) & (words.count > 0))})

    added = [StructField("weak_label", DoubleType()), StructField("score", DoubleType()), StructField("kept", BooleanType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each of ``documents`` by the scorer that learns from weak labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return classify_quality(docs).drop("text")
