"""Toxicity of documents by a weighted grammar of clauses, with a lexicon and weights learned from labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from hydrospark.llm.language import remainder
from hydrospark.llm.samples import labelled_sample
from hydrospark.llm.words import LETTERS, Words, find_words, mix, slices

#: Labelled rows that the lexicon and the weights are fitted on, at most 1.1 times as many.
TRAINING_ROWS = 4000
#: Bytes of the word beginnings that may be learned, so that inflected forms count. 0 stands for whole words.
STEMS = (0, 4, 5, 6)
#: A term enters the lexicon if so many toxic documents hold it, and toxic ones do so many times as often as others.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 20.0

CLAUSE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n"])

#: Words of English, German, French and Spanish that play a part in a clause.
ROLES = {
    "threat": "kill hurt destroy punish burn beat shoot stab töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    "target": "you your he him she her they them du ihr dich euch sie tu te vous toi ils elles tú te vosotros ellos ellas usted",
    "negation": "not never no isn aren wasn don nicht nie kein keine pas jamais aucun nunca jamás ningún",
    "report": "said says wrote told called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SYMBOLS = ("other", "insult", *ROLES)

Arcs = dict[tuple[int, str], tuple[int, str]]
#: Each transducer reads a clause's symbols in state 0 and rewrites insults and threats. What has no arc passes unchanged.
TARGETS: Arcs = {(0, "target"): (1, "target"), (1, "insult"): (1, "aimed insult"), (1, "threat"): (1, "aimed threat"),
                 (0, "threat"): (2, "threat"), (2, "target"): (1, "aimed threat"),
                 (0, "insult"): (3, "insult"), (3, "target"): (1, "aimed insult")}
NEGATION: Arcs = {(0, "negation"): (1, "negation")} | {
    (1, x): (0, "denied") for x in ("insult", "aimed insult", "threat", "aimed threat")}
REPORT: Arcs = {(0, "report"): (1, "report")} | {
    (1, x): (1, "reported") for x in ("insult", "aimed insult", "threat", "aimed threat")}
#: What a clause can add to a document's score; each has a learned weight.
FINDINGS = ("insult", "aimed insult", "threat", "aimed threat", "denied", "reported")


def compose(first: dict, second: Arcs, symbols: tuple[str, ...] = SYMBOLS) -> dict:
    """The transducer that feeds what ``first`` writes to ``second``; its states are pairs of theirs."""
    arcs, waiting, seen = {}, [(0, 0)], {(0, 0)}
    while waiting:
        a, b = state = waiting.pop()
        for symbol in symbols:
            to_a, middle = first.get((a, symbol), (a, symbol))
            to_b, out = second.get((b, middle), (b, middle))
            arcs[state, symbol] = (to_a, to_b), out
            if (to_a, to_b) not in seen:
                seen.add((to_a, to_b))
                waiting.append((to_a, to_b))
    number = {s: k for k, s in enumerate(sorted(seen, key=lambda s: s != (0, 0)))}
    return {(number[s], x): (number[to], out) for (s, x), (to, out) in arcs.items()}


GRAMMAR = reduce(compose, (NEGATION, REPORT), TARGETS)


def clause_findings(symbols: list[str]) -> list[str]:
    """What the composed grammar writes for a clause's symbols, without symbols that score nothing."""
    state, found = 0, []
    for symbol in symbols:
        state, out = GRAMMAR[state, symbol]
        if out in FINDINGS:
            found.append(out)
    return found


def _terms(words: Words) -> np.ndarray:
    """For each word, the hashes of the whole word and of its beginnings; a shorter word has 0 for those."""
    hashed, length = words.span_hash(), words.end - words.start
    return np.stack([np.where(length > n, hashed(words.start, np.minimum(words.start + (n or length), words.end)) + np.uint64(n), 0)
                     for n in STEMS], axis=1)


_ROLE_WORDS = {int(h): role for role, text in ROLES.items() for h in find_words(pa.array([text]), LETTERS).hashes()}


@dataclass
class ToxicityModel:
    """Sorted hashes of insulting terms, a weight for each finding, and a constant."""

    lexicon: np.ndarray
    weights: np.ndarray
    constant: float

    def findings(self, texts: pa.Array) -> np.ndarray:
        """How often each of ``FINDINGS`` occurs in each text, as log(1 + count)."""
        words = find_words(pc.utf8_lower(texts), LETTERS)
        out = np.zeros((len(texts), len(FINDINGS)))
        if not len(words.start):
            return out
        terms = _terms(words)
        insult = np.isin(terms, self.lexicon).any(axis=1)
        role = np.isin(terms[:, 0], np.array(list(_ROLE_WORDS), np.uint64))
        # Clauses end at punctuation and at the end of a text.
        clause = np.cumsum(CLAUSE_ENDS[words.text])[words.start] + words.owner() * (len(words.text) + 1)
        threat = role & np.isin(terms[:, 0], np.array([h for h, r in _ROLE_WORDS.items() if r == "threat"], np.uint64))
        scored = np.isin(clause, clause[insult | threat])
        owner, at = words.owner(), np.flatnonzero((insult | role) & scored)
        cuts = np.flatnonzero(np.diff(clause[at])) + 1
        for part in np.split(at, cuts) if len(at) else []:
            for found in clause_findings(["insult" if insult[i] else _ROLE_WORDS[int(terms[i, 0])] for i in part]):
                out[owner[part[0]], FINDINGS.index(found)] += 1
        return np.log1p(out)

    def score(self, findings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(findings @ self.weights + self.constant, -30, 30)))


def learn_lexicon(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Hashes of words and beginnings of words that mark toxic texts.

    Copies of a text would make its other words look telling, so texts with the same two lowest word hashes count once.
    The term that explains the most toxic texts is taken first; texts with three known terms ask for no more.
    """
    parts, sketch, done = [], np.zeros(len(texts), np.uint64), 0
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
        words = find_words(pc.utf8_lower(part.column("text")), LETTERS)
        terms, full = _terms(words), np.flatnonzero(words.count)
        for salt in (1, 2) if len(full) else ():
            lowest = np.minimum.reduceat(mix(terms[:, 0] + np.uint64(salt)), words.first[:-1][full])
            sketch[full + done] = mix(sketch[full + done] + lowest)
        parts.append((terms, words.owner() + done))
        done += part.num_rows
    if not parts:
        return np.zeros(0, np.uint64)
    terms, owner = (np.concatenate(x) for x in zip(*parts))
    del parts
    single = np.zeros(len(texts), bool)
    single[np.unique(sketch, return_index=True)[1]] = True
    use = single[owner]
    bad = np.unique(terms[use & toxic[owner]])
    pairs = [np.unique(np.stack([np.searchsorted(bad, column[known]), owner[known]], axis=1), axis=0)
             for column in terms.T if (known := use & np.isin(column, bad) & (column != 0)).any()]
    if not pairs:
        return np.zeros(0, np.uint64)
    term, text = np.concatenate(pairs).T
    n_toxic, n_clean = max((single & toxic).sum(), 1), max((single & ~toxic).sum(), 1)
    hits, misses = (np.bincount(term[toxic[text] == t], minlength=len(bad)) for t in (True, False))
    good = (hits >= LEAST_DOCUMENTS) & ((hits + 0.5) / n_toxic >= LEAST_RATIO * (misses + 0.5) / n_clean)
    keep = good[term] & toxic[text]
    term, text = term[keep], text[keep]
    chosen, known = [], np.zeros(len(texts), int)
    while len(term):
        gain = np.bincount(term[known[text] < 3], minlength=len(bad))
        best = int(gain.argmax())
        if gain[best] < LEAST_DOCUMENTS:
            break
        chosen.append(bad[best])
        known[text[term == best]] += 1
        term, text = term[term != best], text[term != best]
    return np.sort(np.array(chosen, np.uint64))


def fit_toxicity(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Learn the lexicon, then the weights of findings by logistic regression with Newton steps."""
    model = ToxicityModel(learn_lexicon(texts, toxic), np.zeros(len(FINDINGS)), -3.0)
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [model.findings(part.column("text")) for part in slices(iter([batch]), "text")]
    if not parts or toxic.all() or not toxic.any():
        return model
    x = np.column_stack([np.concatenate(parts), np.ones(len(texts))])
    beta = np.zeros(x.shape[1])
    shrink = np.diag([0.1] * len(FINDINGS) + [1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + shrink, x.T @ (toxic - p) - shrink @ beta)
    model.weights, model.constant = beta[:-1], float(beta[-1])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to every row of ``docs``, from its text alone.

    ``labels`` has doc_id and toxic. The model learns from labelled rows of ``docs`` where ``learn_from`` holds.

    A clause's insults, threats, targets, negations and words of reported speech pass through composed transducers,
    which tell an insult aimed at someone from one that is denied or quoted. Each finding has a learned weight.

    - Null and empty texts have no findings and get the lowest usual score. Without labels, scores stay low.
    - If labels of a doc_id differ, toxic wins. Existing columns score and predicted are replaced.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic_label"))
    known = docs.select("doc_id", "text").where(learn_from & F.col("text").isNotNull())
    sample = labelled_sample(known.join(marks, "doc_id"), TRAINING_ROWS)
    model = fit_toxicity(sample["text"].combine_chunks(), sample["toxic_label"].to_numpy() == 1)
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = model.score(model.findings(batch.column("text")))
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {
                "score": pa.array(score), "predicted": pa.array(score >= 0.5).cast(pa.int32())})

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each of ``documents``, learned from the four fifths of the labels that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(remainder(5) == 0, F.lit(False))
    return (score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
