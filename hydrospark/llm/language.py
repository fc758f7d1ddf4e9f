"""Language of every word by a linear-chain conditional random field, and of every document by its words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from hydrospark.llm.samples import even_sample
from hydrospark.llm.words import LETTERS, Words, find_words, list_array, mix, slices

#: Rows the field is fitted on, at most 1.1 times as many. More rows hardly change its accuracy.
TRAINING_ROWS = 1500
#: Hashed features of a word's start, end, middle and whole.
FEATURES = 1 << 16
#: Words in a chain. Longer texts are several chains, so that many advance side by side.
CHAIN = 64
#: Words of one text that stay together when training texts of several languages are joined.
PIECE = 24

EPOCHS, STEP, SHRINK = 4, 0.5, 1e-6


def word_features(words: Words) -> np.ndarray:
    """Feature numbers of every word: affixes of 1 to 4 bytes, two inner n-grams and the word itself."""
    hashed, start, end = words.span_hash(), words.start, words.end
    spans = [(start, np.minimum(start + k, end)) for k in (1, 2, 3, 4)]
    spans += [(np.maximum(end - k, start), end) for k in (1, 2, 3, 4)]
    spans += [(np.minimum(start + k, end), np.minimum(start + k + 3, end)) for k in (2, 4)] + [(start, end)]
    return np.stack([(hashed(a, b) + np.uint64(7919 * k)) % np.uint64(FEATURES) for k, (a, b) in enumerate(spans)],
                    axis=1).astype(np.int32)


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the number of its chain and its place in it."""
    place = np.arange(len(words.start)) - np.repeat(words.first[:-1], words.count)
    per_text = -(-words.count // CHAIN)
    before = np.concatenate([[0], np.cumsum(per_text)])[:-1]
    return np.repeat(before, words.count) + place // CHAIN, place % CHAIN


def forward_backward(scores: np.ndarray, moves: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities at each place of each chain, and expected counts of moves between labels.

    ``scores`` is (chains, places, labels); places from ``length`` on are padding. Messages are scaled to sum 1.
    """
    n, places, labels = scores.shape
    weight = np.exp(scores - scores.max(axis=2, keepdims=True))
    weight[np.arange(places)[None, :] >= length[:, None]] = 1.0
    step = np.exp(moves - moves.max())
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        x = (ahead[:, t - 1] @ step) * weight[:, t]
        ahead[:, t] = x / x.sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        x = (back[:, t + 1] * weight[:, t + 1]) @ step.T
        x = np.where((t + 1 < length)[:, None], x, 1.0)
        back[:, t] = x / x.sum(axis=1, keepdims=True)
    marginal = ahead * back
    marginal /= marginal.sum(axis=2, keepdims=True)
    moved = np.zeros((labels, labels))
    for t in range(1, places):
        live = t < length
        pair = ahead[live, t - 1, :, None] * step * (weight[live, t] * back[live, t])[:, None, :]
        moved += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return marginal, moved


@dataclass
class LanguageField:
    """Learned labels, word-feature weights (features x labels) and weights of moves between labels."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every word, and the expected moves."""
        chain, place = _chains(words)
        length = np.bincount(chain)
        scores = np.zeros((len(length), CHAIN, len(self.labels)), np.float32)
        scores[chain, place] = sum(self.weights[features[:, k]] for k in range(features.shape[1]))
        marginal, moved = forward_backward(scores, self.moves, length)
        return marginal[chain, place], moved


def fit_language_field(texts: pa.Array, labels: list[str]) -> LanguageField:
    """Fit on whole texts, every word labelled with its document's language, by stochastic gradient ascent.

    Each text has one language. So that the field also learns how languages change within a text, texts are cut into
    pieces, and pieces of different texts are joined.
    """
    names = sorted(set(labels))
    field = LanguageField(names, np.zeros((FEATURES, len(names)), np.float32), np.zeros((len(names), len(names))))
    squares = np.full(field.weights.shape, 1e-3, np.float32)
    known = np.array([names.index(x) for x in labels])
    batch = pa.RecordBatch.from_arrays([pc.utf8_lower(texts), pa.array(known)], names=["text", "label"])
    for _ in range(EPOCHS):
        for part in slices(iter([batch]), "text", 1 << 19):
            words = find_words(part.column("text"), LETTERS)
            if not len(words.start):
                continue
            truth = np.repeat(part.column("label").to_numpy(), words.count)
            piece = (np.arange(len(truth)) - np.repeat(words.first[:-1], words.count)) // PIECE + (words.owner() << 32)
            order = np.argsort(mix(piece.astype(np.uint64)), kind="stable")
            features, truth = word_features(words)[order], truth[order]
            joined = replace(words, first=np.array([0, len(truth)]))
            marginal, moved = field.marginals(joined, features)
            error = -marginal
            error[np.arange(len(truth)), truth] += 1
            flat = features.ravel()
            for k in range(len(names)):
                slope = np.bincount(flat, np.repeat(error[:, k], features.shape[1]), FEATURES) / len(truth)
                slope -= SHRINK * field.weights[:, k]
                squares[:, k] += slope ** 2
                field.weights[:, k] += STEP * slope / np.sqrt(squares[:, k])
            seen = np.zeros_like(field.moves)
            chain, _ = _chains(joined)
            np.add.at(seen, (truth[:-1][chain[1:] == chain[:-1]], truth[1:][chain[1:] == chain[:-1]]), 1)
            field.moves += STEP * ((seen - moved) / len(truth) - 1e-2 * field.moves)
    return field


def identify_languages(docs: DataFrame, learn_from: Column, each_word: bool = False) -> DataFrame:
    """Predict the language of every text: the columns of ``docs`` with lang_pred and score.

    The field learns from text and lang of the rows where ``learn_from`` holds and lang isn't null, from equally many
    of each language as far as there are. Predictions use the text alone. Forward-backward gives each word its label
    probabilities, so a text that changes language gets the label that holds most of it; score is that label's mean
    probability over all words. With ``each_word``, the column word_langs has the likeliest label of every word (run of
    letters), in order.

    - A null text, or one without a letter, is ``und`` with score 0 and has no word labels. So is every text if nothing can be learned.
    - ``docs`` needs doc_id, text and lang; columns of the same names as the results are replaced.
    """
    known = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sample = even_sample(known, "lang", TRAINING_ROWS)
    field = (fit_language_field(sample["text"].combine_chunks(), sample["lang"].to_pylist()) if len(sample)
             else LanguageField([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0))))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(pc.utf8_lower(batch.column("text")), LETTERS)
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            labels, edges = np.zeros(0, int), np.zeros(batch.num_rows + 1, int)
            if field.labels and len(words.start):
                marginal = field.marginals(words, word_features(words))[0]
                labels, edges = marginal.argmax(axis=1)[lettered[words.owner()]], np.concatenate([[0], np.cumsum(words.count * lettered)])
                held = words.totals(marginal)
                found = lettered & (words.count > 0)
                best[found] = held[found].argmax(axis=1)
                score[found] = np.clip(held[found].max(axis=1) / words.count[found], 0, 1)
            names = np.array([*field.labels, "und"], object)
            columns = {n: batch.column(n) for n in batch.schema.names if n != "lettered"}
            columns |= {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)}
            if each_word:
                columns["word_langs"] = list_array(names[labels], edges, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    docs = docs.drop("lang_pred", "score", *["word_langs"] * each_word)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         *[StructField("word_langs", ArrayType(StringType()))] * each_word])
    return docs.withColumn("lettered", lettered).mapInArrow(predict, schema)


def remainder(parts: int) -> Column:
    """crc32 of doc_id as text, modulo ``parts``: splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each of ``documents``, learned from the three quarters that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(remainder(4) == 2, F.lit(False))
    return (identify_languages(docs, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
