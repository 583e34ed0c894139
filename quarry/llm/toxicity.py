"""Toxicity scores from a sparse logistic regression fitted with FTRL-proximal.

Features are hashed words, word pairs and pairs that skip a word, each counted
once per text.  The learner keeps a rate for every feature and drives the
weights of features without evidence to exactly zero, so the fitted model is a
short list that is sent to every executor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_slices
from quarry.llm.features import labelled_sample, scored, word_grams

BITS = 20
# The labelled sample: at most so many texts of at most so many characters.
SAMPLE_TEXTS = 8000
SAMPLE_CHARS = 20_000
PASSES = 3
# Learning rate, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 3.0, 0.1
# Share of toxic texts that is assumed when there is no label to learn from.
PRIOR = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    features: np.ndarray
    weights: np.ndarray


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the model to a bounded sample of labelled texts; the same rows give the same model."""
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, SAMPLE_TEXTS, SAMPLE_CHARS)

    def features(batches):
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            owner, found = word_grams(batch.column("text"), BITS)
            pairs = np.unique((owner << BITS) | found)
            cuts = np.searchsorted(pairs, np.arange(1, batch.num_rows) << BITS)
            own = [(p & ((1 << BITS) - 1)).astype("<i4").tobytes() for p in np.split(pairs, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(own, pa.binary()), batch.column("label")], names=["id", "features", "label"])

    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(features, f"id {kind}, features binary, label int").orderBy(F.xxhash64("id"), "id", "label").collect()
    return fit_ftrl([np.frombuffer(r["features"], dtype="<i4") for r in rows], [r["label"] for r in rows])


def fit_ftrl(texts: list[np.ndarray], labels: list[int]) -> ToxicityModel:
    """Online logistic regression over distinct features of each text; the bias has no penalty.

    Without any text the model gives every text the score ``PRIOR``.
    """
    if not labels:
        return ToxicityModel(float(np.log(PRIOR / (1 - PRIOR))), np.empty(0, np.int64), np.empty(0))
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = 0.0
    for _ in range(PASSES):
        for own, label in zip(texts, labels):
            weights = _weights(z[own], n[own])
            bias = -bias_z * ALPHA / (BETA + bias_n**0.5)
            gradient = _sigmoid(bias + weights.sum()) - label
            root = np.sqrt(n[own])
            n[own] += gradient**2
            z[own] += gradient - (np.sqrt(n[own]) - root) / ALPHA * weights
            bias_z += gradient - ((bias_n + gradient**2) ** 0.5 - bias_n**0.5) / ALPHA * bias
            bias_n += gradient**2
    weights = _weights(z, n)
    kept = np.flatnonzero(weights)
    return ToxicityModel(-bias_z * ALPHA / (BETA + bias_n**0.5), kept, weights[kept])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
    return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the likelihood, 0 to 1, that each text is toxic.

    The whole text is read.  A text without words, null included, scores by the
    share of toxic texts alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scored(docs, text_col, out, lambda texts: toxicity_scores(shared.value, texts))


def toxicity_scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    owner, found = word_grams(texts, BITS)
    if len(model.features):
        at = np.minimum(np.searchsorted(model.features, found), len(model.features) - 1)
        hit = model.features[at] == found
        pairs = np.unique(owner[hit] * len(model.features) + at[hit])
        owner, at = np.divmod(pairs, len(model.features))
        total = np.bincount(owner, model.weights[at], minlength=len(texts))
    else:
        total = np.zeros(len(texts))
    return _sigmoid(model.bias + total)
