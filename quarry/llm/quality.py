"""Quality scores by a vote of the nearest labelled texts in a latent-semantic space.

Texts are counted as words, token shapes and shape pairs, weighted by rarity, and
projected on the main directions of a labelled sample.  Every text is compared
with every labelled one, block by block, and its nearest neighbours vote with
the cosine of the angle between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.features import hashed_words, labelled_sample, scored, token_shapes

# Words and shapes are hashed to two to the power of this each.
BITS = 12
FEATURES = 2 << BITS
DIRECTIONS = 48
NEIGHBOURS = 15
# The labelled sample: at most so many texts of at most so many characters.
SAMPLE_TEXTS = 4000
SAMPLE_CHARS = 20_000
# Texts compared with the whole sample at once.
BLOCK = 512


@dataclass(frozen=True)
class QualityModel:
    """``vectors`` has a unit row for each labelled text; ``project`` takes weighted counts to the same space."""

    project: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit the space and keep the labelled vectors of a bounded sample; the same rows give the same model."""
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, SAMPLE_TEXTS, SAMPLE_CHARS)

    def counts(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                own = [row.astype("<f2").tobytes() for row in damped_counts(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(own, pa.binary()), part.column("label")], names=["id", "counts", "label"])

    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(counts, f"id {kind}, counts binary, label int").orderBy(F.xxhash64("id"), "id", "label").collect()
    table = np.empty((len(rows), FEATURES), dtype=np.float32)
    for n, r in enumerate(rows):
        table[n] = np.frombuffer(r["counts"], dtype="<f2")
    return fit_space(table, np.array([r["label"] for r in rows], dtype=np.float32))


def damped_counts(texts: pa.Array) -> np.ndarray:
    """The logarithm of the count of every feature in each text: first its words, then its shapes."""
    kinds = [np.bincount((owner << BITS) | found, minlength=len(texts) << BITS) for owner, found in (kind(texts, BITS) for kind in (hashed_words, token_shapes))]
    return np.log1p(np.hstack([counts.reshape(len(texts), 1 << BITS) for counts in kinds])).astype(np.float32)


def fit_space(counts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Latent directions by a randomised singular value decomposition with a fixed seed."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = counts * rarity
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    size = min(DIRECTIONS + 10, *weighted.shape) if len(weighted) else 0
    basis = np.random.default_rng(11).standard_normal((weighted.shape[1], size)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0] if size else basis
    directions = basis @ np.linalg.svd(weighted @ basis, full_matrices=False)[2].T[:, :DIRECTIONS] if size else basis
    return QualityModel((rarity[:, None] * directions).astype(np.float32), unit(weighted @ directions), labels)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; a row of zeros stays."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the likelihood, 0 to 1, that each text is of good quality.

    The whole text is read.  A text without words, null included, resembles no
    labelled one and gets 0; with no labelled text at all, every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scored(docs, text_col, out, lambda texts: quality_scores(shared.value, texts))


def quality_scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    scores = np.zeros(len(texts))
    near = min(NEIGHBOURS, len(model.labels))
    for at in range(0, len(texts) if near else 0, BLOCK):
        vectors = unit(damped_counts(texts.slice(at, BLOCK)) @ model.project)
        cosines = vectors @ model.vectors.T
        best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        votes = np.maximum(np.take_along_axis(cosines, best, axis=1), 0)
        scores[at : at + BLOCK] = (votes * model.labels[best]).sum(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
    return np.clip(scores, 0, 1)
