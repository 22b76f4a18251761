"""Text quality by logistic regression over hashed word n-grams.

Weights are learned one document at a time by follow-the-regularised-leader
(FTRL-proximal), which keeps most of them at exactly zero; a document's score is
the sparse dot product of its n-grams with the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aguacero.llm.samples import labelled_sample
from aguacero.llm.tokens import word_hashes


def features(text: str | None, bits: int) -> np.ndarray:
    """Distinct hashed word unigrams and bigrams of the whole text.

    Runs of symbols count as words. Texts that repeat each word, and texts in
    capitals, have a feature of their own, whatever their words.
    """
    data = (text or "").encode("utf-8", "replace")
    words, _, _ = word_hashes(data, symbols=True)
    parts = [words, words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]]
    if len(words) > 1 and (words[:-1] == words[1:]).mean() > 0.1:
        parts.append(np.ones(1, np.uint64))
    letters = np.frombuffer(data, np.uint8) & 0xDF
    if len(data) and data.upper() == data and ((letters >= 65) & (letters <= 90)).any():
        parts.append(np.full(1, 2, np.uint64))
    mixed = np.concatenate(parts) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed >> np.uint64(64 - bits)).astype(np.int64)


def _values(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sparse vector of a document: its features at unit length together, and a constant at 0."""
    ids = ids[ids != 0]
    return np.append(ids, 0), np.append(np.full(len(ids), 1 / np.sqrt(max(len(ids), 1))), 1.0)


def probability(weights: np.ndarray, text: str | None) -> float:
    """Probability of good quality, for ``weights`` of a power of two features."""
    ids, x = _values(features(text, len(weights).bit_length() - 1))
    return float(1 / (1 + np.exp(-np.clip(weights[ids] @ x, -35, 35))))


def fit(examples: Iterable[tuple[str, int]], bits: int = 20, epochs: int = 6, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights of ``2 ** bits`` hashed features, by FTRL-proximal over ``examples`` in order."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    examples = [(*_values(features(t, bits)), y) for t, y in examples]

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for ids, x, y in examples:
            w = weights(z[ids], n[ids])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            z[ids] += g - (np.sqrt(n[ids] + g * g) - np.sqrt(n[ids])) / alpha * w
            n[ids] += g * g
    return weights(z, n).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8000,
          max_chars: int = 40_000_000) -> np.ndarray:
    """Fit on a bounded sample of labelled documents (columns ``doc_id`` and ``quality``)."""
    return fit(labelled_sample(docs, labels, "quality", max_rows, max_chars))


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    Reads ``doc_id`` and ``text`` only. Null and empty texts score by the
    constant feature alone; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [probability(shared.value, t.as_py()) for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, "doc_id long, score double")
