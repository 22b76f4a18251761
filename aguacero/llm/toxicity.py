"""Toxic documents and their offending sentences, learned from document labels alone.

A document is a bag of sentences. Each sentence gets a probability from its
words, and the document is toxic if any sentence is (noisy-or):

    p(document) = 1 - prod(1 - p(sentence))

Labels exist for documents only; fitting the noisy-or to them tells the model
which sentences carry the blame, so it can point at them later.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aguacero.llm.filtering import keep_rows
from aguacero.llm.samples import labelled_sample

SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]*")
WORD = re.compile(r"\w+")
SCORES = ("doc_id long, score double, n_offending long, "
          "offending array<struct<start:long,end:long,score:double>>")


def softplus(z):
    return np.logaddexp(0.0, z)


@dataclass(frozen=True)
class SentenceModel:
    """Logit of a sentence: ``bias`` plus the weight of each of its distinct words."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None, threshold: float) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability and the sentences at or above ``threshold``, as (start, end, p).

        Offsets are code points, end exclusive. An empty or null text scores as
        one empty sentence.
        """
        text = text or ""
        plain = float(softplus(self.bias))
        lower = text.lower()
        if self.weights.keys().isdisjoint(WORD.findall(lower)):
            return float(-np.expm1(-plain)), []
        total, found = plain, []
        for m in SENTENCE.finditer(text):
            hits = [self.weights[w] for w in set(WORD.findall(m[0].lower())) if w in self.weights]
            if hits:
                z = self.bias + sum(hits)
                total += float(softplus(z))
                p = float(1 / (1 + np.exp(-z)))
                if p >= threshold:
                    found.append((m.start(), m.end(), p))
        return float(-np.expm1(-total)), found


def fit(examples: Iterable[tuple[str, int]], min_documents: int = 4, steps: int = 400,
        rate: float = 0.1, l1: float = 2e-4) -> SentenceModel:
    """Fit sentence weights so that the noisy-or of each document matches its label.

    Only words in at least ``min_documents`` examples that lean towards toxic
    documents can get a weight: a sentence is offending for what it says, not
    for what it leaves out. Sentences without such words share one small
    constant per document, so that long clean documents don't add up to a toxic
    one. With one class only, the result is a constant.
    """
    texts, labels = zip(*examples, strict=True) if (examples := list(examples)) else ((), ())
    y = np.array(labels, float)
    if not len(y) or y.min() == y.max():
        return SentenceModel({}, 6.0 if len(y) and y[0] else -6.0)
    seen, toxic = Counter(), Counter()
    for text, label in examples:
        words = set(WORD.findall(text.lower()))
        seen.update(words)
        if label:
            toxic.update(words)
    base = y.mean()
    chosen = {w: i for i, w in enumerate(sorted(
        w for w, n in toxic.items()
        if seen[w] >= min_documents and n - base * seen[w] > 2.5 * np.sqrt(base * (1 - base) * seen[w])))}
    # one row per sentence with a chosen word; one slot per document for all others
    doc_of, row_of, word_of = [], [], []
    for d, text in enumerate(texts):
        for m in SENTENCE.findall(text):
            if ids := {chosen[w] for w in WORD.findall(m.lower()) if w in chosen}:
                row_of += [len(doc_of)] * len(ids)
                word_of += ids
                doc_of.append(d)
    doc_of, row_of, word_of = (np.array(x, np.int64) for x in (doc_of, row_of, word_of))
    weights, bias = np.zeros(len(chosen)), -2.0
    size = len(chosen) + 1
    mean, square = np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        z = bias + np.bincount(row_of, weights[word_of], len(doc_of))
        total = softplus(bias) + np.bincount(doc_of, softplus(z), len(y))
        # d(loss)/d(total) of the log loss of 1 - exp(-total)
        slope = np.where(y == 1, -1 / np.maximum(np.expm1(np.minimum(total, 50)), 1e-9), 1.0) / len(y)
        by_row = slope[doc_of] / (1 + np.exp(-z))
        grad = np.append(np.bincount(word_of, by_row[row_of], len(chosen)),
                         by_row.sum() + slope.sum() / (1 + np.exp(-bias)))
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = np.maximum(0, weights - move[:-1] - rate * l1)
        bias -= move[-1]
    return SentenceModel({w: float(weights[i]) for w, i in chosen.items() if weights[i] > 0.05}, float(bias))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8000,
          max_chars: int = 40_000_000) -> SentenceModel:
    """Fit on a bounded sample of labelled documents (columns ``doc_id`` and ``toxic``)."""
    return fit(labelled_sample(docs, labels, "toxic", max_rows, max_chars))


def score_documents(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """One row per document: its score and its offending sentences with their places.

    Reads ``doc_id`` and ``text`` only. Null and empty texts get the score of
    one empty sentence; repeated rows give repeated results; an empty table
    gives an empty one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [model.score(t.as_py(), threshold) for t in batch.column(1)]
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "score": pa.array([s for s, _ in results], pa.float64()),
                "n_offending": pa.array([len(x) for _, x in results], pa.int64()),
                "offending": pa.array(
                    [[{"start": a, "end": b, "score": p} for a, b, p in x] for _, x in results],
                    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))),
            })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, SCORES)


def without_toxic(docs: DataFrame, model: SentenceModel, reject: float = 0.7) -> DataFrame:
    """The documents that score below ``reject``, with all their columns."""
    return keep_rows(docs, lambda: lambda texts: [model.score(t, 1.0)[0] < reject for t in texts])
