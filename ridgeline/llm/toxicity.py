"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

The probability that a text's grade exceeds k is sigmoid(score - threshold k).
The score is one weighted sum for all grades, so the ordered thresholds share
their weights.  Features are words and five-byte word beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.words import ALPHANUMERIC, row_blocks, split_words, text_buffer
from ridgeline.session import ship_package

GRADES = 4
_BEGINNING = 5


@dataclass
class SeverityModel:
    """Sorted feature codes, their weights, and the ordered thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, scores: np.ndarray) -> np.ndarray:
        """Per score the probabilities that the grade exceeds 0, 1, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature codes and their text rows, one for each occurrence."""
    words, begins = split_words(data, offsets, ALPHANUMERIC), split_words(data, offsets, ALPHANUMERIC, _BEGINNING)
    return np.concatenate([words.codes, begins.codes ^ np.uint64(1)]), np.tile(words.owners(), 2)


def _counted(codes: np.ndarray, rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and log-scaled count of the chosen features."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    at = np.minimum(np.searchsorted(features, codes), len(features) - 1)
    hit = features[at] == codes
    cells, counts = np.unique(rows[hit] * len(features) + at[hit], return_counts=True)
    return cells // len(features), cells % len(features), np.log1p(counts)


def fit_severity(texts: list[str | None], toxic: np.ndarray, features: int = 1024, steps: int = 500, penalty: float = 1e-4) -> SeverityModel:
    """Fit on labelled texts.

    The features are those whose presence differs most between toxic and other
    texts.  Toxic texts are graded 1 to 3 by thirds of how many occurrences of
    toxic features they hold; others are 0.
    """
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    codes, rows = _features(data, offsets)
    order = np.lexsort((rows, codes))
    order = order[np.concatenate([[True], (np.diff(codes[order]) != 0) | (np.diff(rows[order]) != 0)])[:len(order)]]
    names, place = np.unique(codes[order], return_inverse=True)
    label = toxic.astype(bool)[rows[order]]
    with_toxic, with_clean = np.bincount(place, label, len(names)), np.bincount(place, ~label, len(names))
    rate = (with_toxic + 0.5) / (toxic.sum() + 1), (with_clean + 0.5) / (len(toxic) - toxic.sum() + 1)
    gain = np.where(with_toxic + with_clean >= 5, (rate[0] - rate[1]) ** 2 / (rate[0] + rate[1]), 0)
    best = np.sort(np.argsort(-gain, kind="stable")[:features])
    best = best[gain[best] > 0]
    chosen = names[best]

    row, column, value = _counted(codes, rows, chosen)
    matrix = np.zeros((len(texts), len(chosen)), dtype=np.float32)
    matrix[row, column] = value
    strength = np.bincount(row, np.expm1(value) * (rate[0] > 4 * rate[1])[best][column], minlength=len(texts)) if len(row) else np.zeros(len(texts))
    grade = np.zeros(len(texts), dtype=np.int64)
    if toxic.any():
        cuts = np.quantile(strength[toxic > 0], [1 / 3, 2 / 3])
        grade[toxic > 0] = 1 + np.searchsorted(cuts, strength[toxic > 0], side="left")

    weights, cuts = np.zeros(len(chosen)), np.arange(GRADES - 1, dtype=float)
    moment, spread = np.zeros(len(chosen) + len(cuts)), np.zeros(len(chosen) + len(cuts))
    upper = np.arange(GRADES - 1) == grade[:, None]
    lower = np.arange(GRADES - 1) == grade[:, None] - 1
    for step in range(1, steps + 1):
        below = 1 / (1 + np.exp(np.clip((matrix @ weights)[:, None] - cuts, -50, 50)))
        top = np.where(upper.any(axis=1), (below * upper).sum(axis=1), 1.0)
        low = (below * lower).sum(axis=1)
        slope = below * (1 - below) / np.maximum(top - low, 1e-9)[:, None]
        by_cut = (slope * lower - slope * upper) / len(texts)
        change = np.concatenate([-(by_cut.sum(axis=1) @ matrix) + penalty * weights, by_cut.sum(axis=0)])
        moment = 0.9 * moment + 0.1 * change
        spread = 0.99 * spread + 0.01 * change ** 2
        move = 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:len(weights)]
        cuts = np.maximum.accumulate(cuts - move[len(weights):])
    return SeverityModel(chosen, weights, cuts)


def _scorer(model: SeverityModel):
    def score(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in row_blocks(offsets):
                row, column, value = _counted(*_features(data, offsets[first:last + 1]), model.features)
                exceed = model.exceed(np.bincount(row, value * model.weights[column], minlength=last - first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(exceed.sum(axis=1)),
                     pa.array((exceed >= 0.5).sum(axis=1)), pa.array(exceed[:, 0] >= 0.5)],
                    ["doc_id", "severity", "grade", "toxic"])
    return score


def score_severity(docs: DataFrame, labels: DataFrame, sample: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, severity, grade, toxic`` of every whole text.

    The model learns from at most ``sample`` toxic and ``sample`` other
    documents of ``labels(doc_id, toxic)``, those with the smallest id hashes.
    ``severity`` is the expected grade (0 to 3), ``grade`` the median one and
    ``toxic`` whether a grade above 0 is likelier than not.  Text that is null
    or empty gets the severity of a text without any feature.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.where("toxic = 1").limit(sample).union(known.where("toxic = 0").limit(sample))
    rows = (docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id").select("text", "toxic").toArrow())
    model = fit_severity(rows["text"].to_pylist(), np.asarray(rows["toxic"], dtype=np.int64))
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        _scorer(model), "doc_id long, severity double, grade long, toxic boolean")
