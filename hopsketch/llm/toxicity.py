"""Toxicity by non-negative positive-unlabelled learning.

Only texts confirmed as toxic carry a label; all others are unlabelled and
hold an unknown part of toxic ones.  With the class prior p, the risk of a
scorer is p * R(positives as 1) + max(0, R(unlabelled as 0) - p * R(positives
as 0)); the maximum keeps the corrected negative risk from being driven below
zero.  The scorer is linear in the presence of words and of word beginnings,
which inflected insults share; numpy trains it by gradient descent on a bounded
sample, and tasks score whole texts with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hopsketch.llm.texts import hash_beginnings, hash_words, slices, utf8

#: Score from which a text counts as toxic.
TOXIC = 0.7
#: Bytes of a word's beginning.
BEGINNING = 8
#: A word is an input if that many texts have it and its log-likelihood ratio is this high.
LEAST_TEXTS, LEAST_RATIO = 4, 9.0


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of their beginnings, and the first word of each text."""
    data, offsets = utf8(column)
    words, starts, firsts = hash_words(data, offsets, lower=True)
    return words, hash_beginnings(data, offsets, starts, BEGINNING), firsts


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word hashes, their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of being toxic per text; a text without a known word gets that of the bias."""
        *terms, firsts = _terms(column)
        total, found = np.full(len(column), self.bias), []
        for words in terms if len(self.words) else []:
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == words)
            found.append((np.searchsorted(firsts, hit, "right") - 1) * len(self.words) + at[hit])
        if found:
            once = np.unique(np.concatenate(found))
            total += np.bincount(once // len(self.words), self.weights[once % len(self.words)], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_pu(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, features: int = 1024,
           steps: int = 400) -> ToxicityModel:
    """Train on texts given as arrays of distinct word hashes.

    The inputs are at most ``features`` words: those whose shares of the two
    samples differ most by the log-likelihood ratio, which is fair to words
    that only a small group of texts, such as those in a rare language, has.
    """
    if not positives or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0 if not positives else 0.0)
    texts = positives + unlabelled
    words, place = np.unique(np.concatenate(texts), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    n = len(positives)
    p, u = (np.bincount(place[own], minlength=len(words)) for own in (row < n, row >= n))
    ratio = 2 * sum(np.where(k > 0, k * np.log(np.maximum(k, 1) * len(texts) / ((p + u) * size)), 0)
                    for k, size in ((p, n), (u, len(unlabelled))))
    ratio[p + u < LEAST_TEXTS] = 0
    chosen = np.argsort(-ratio, kind="stable")[:features]
    chosen = np.sort(chosen[ratio[chosen] > LEAST_RATIO])
    column = np.full(len(words), -1)
    column[chosen] = np.arange(len(chosen))
    used = column[place] >= 0
    x = np.zeros((len(texts), len(chosen)), np.float32)
    x[row[used], column[place[used]]] = 1

    w, b = np.zeros(len(chosen)), np.log(prior / (1 - prior))
    m, v = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        s = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32) + b, -30, 30)))
        as_zero = -np.log(np.maximum(1 - s, 1e-9))
        negative = as_zero[n:].mean() - prior * as_zero[:n].mean()
        pull = np.empty(len(texts))
        if negative >= 0:
            # Log loss: the slope is s - 1 for label 1 and s for label 0.
            pull[:n], pull[n:] = prior * ((s[:n] - 1) - s[:n]) / n, s[n:] / len(unlabelled)
        else:
            pull[:n], pull[n:] = prior * s[:n] / n, -s[n:] / len(unlabelled)
        g = np.append(pull.astype(np.float32) @ x + 1e-4 * w, pull.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel(words[chosen], w, float(b))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, beginnings, firsts = _terms(batch.column("text"))
        sets = [np.unique(np.append(words[a:b], beginnings[a:b])).tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sets, pa.binary())], ["toxic", "words"])


def learns(held_out: int = 1, parts: int = 3) -> F.Column:
    """True for rows whose labels may be learnt from: crc32 of the id as text, modulo ``parts``, isn't ``held_out``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts != held_out


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> ToxicityModel:
    """Fit on at most ``sample`` toxic and twice as many unlabelled texts, drawn by a hash of the id.

    The class prior is the share of toxic texts among all labelled ones.  Held-out rows take no part.
    """
    known = labels.where(learns() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0]
    prior = min(max(share or 0.0, 1e-3), 0.5)
    order = F.xxhash64("doc_id", F.lit(5))
    toxic = known.where("toxic = 1").select("doc_id").distinct().orderBy(order).limit(sample)
    ids = docs.where(learns()).select("doc_id").orderBy(order, "doc_id").limit(2 * sample)
    chosen = toxic.withColumn("toxic", F.lit(1)).unionByName(ids.withColumn("toxic", F.lit(0)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
            .mapInArrow(_distinct_words, "toxic int, words binary").toArrow())
    texts = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
    marks = rows["toxic"].to_pylist()
    return fit_pu([t for t, y in zip(texts, marks) if y], [t for t, y in zip(texts, marks) if not y], prior)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) for every row of ``docs`` (doc_id, text); null counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
