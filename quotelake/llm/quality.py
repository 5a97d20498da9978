"""Quality of documents, line by line: a linear-chain conditional random field.

Every line is labelled good or bad.  Its score adds learned weights of binned
measurements of the line itself, of the line before and of the line after.
Learned transitions say how often the label changes.  A document's quality is the
share of its bytes in good lines, by forward-backward marginals, turned into a
probability that is calibrated on the training documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.crf import forward_backward
from quotelake.llm.rows import map_texts
from quotelake.llm.sample import labelled_sample
from quotelake.llm.text import SPACED, mix, range_hashes, utf8, word_ranges

#: Training documents of each label.
SAMPLE = 800
BINS = 12
EPOCHS = 30

_LINE = np.arange(256) != 10
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LOWER = np.array([97 <= b <= 122 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_HIGH = np.array([b >= 0x80 for b in range(256)])
_STOP = np.array([chr(b) in ".,;:" for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)]) & ~_STOP


class QualityModel(NamedTuple):
    """Bin edges, weights (measurement and position x bin x label), log transitions, calibration, and the score of empty texts."""

    edges: np.ndarray
    weights: np.ndarray
    transition: np.ndarray
    calibration: np.ndarray
    empty: float


def measure_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Measurements of every line (rows): shares of character kinds, word lengths and repetition."""
    size = (ends - starts).astype(float)
    shares = []
    for kind in (_UPPER, _LOWER, _DIGIT, _HIGH, _STOP, _MARK):
        total = np.append(0, np.cumsum(kind[data], dtype=np.int64))
        shares.append((total[ends] - total[starts]) / size)
    word_start, word_end = word_ranges(data, starts, SPACED & _LINE)
    line = np.searchsorted(starts, word_start, "right") - 1
    words = np.bincount(line, minlength=len(starts)).astype(float)
    hashes = range_hashes(data, word_start, word_end)
    distinct = np.zeros(len(starts))
    keys = np.unique(mix(hashes) ^ mix(line.astype(np.uint64)), return_index=True)[1]
    distinct += np.bincount(line[keys], minlength=len(starts))
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]))
    some = np.maximum(words, 1)
    return np.stack(
        [*shares, np.log1p(size), np.log1p(words), size / some, distinct / some, np.bincount(line[again], minlength=len(starts)) / some], axis=1
    )


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Measurements, byte length and document of every line that isn't empty, and which lines are a document's first."""
    data, offsets = utf8(texts)
    starts, ends = word_ranges(data, offsets, _LINE)
    document = np.searchsorted(offsets, starts, "right") - 1
    first = np.append(True, document[1:] != document[:-1])[: len(starts)]
    return measure_lines(data, starts, ends), ends - starts, document, first


def _rows(measured: np.ndarray, first: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Weight rows of every line: one for each measurement of the line, of its predecessor and of its successor."""
    count = measured.shape[1]
    if not len(measured):
        return np.zeros((0, 3 * count), np.int64)
    own = np.stack([np.searchsorted(edges[i], measured[:, i]) for i in range(count)], axis=1)
    missing = np.full((1, count), BINS)
    before = np.concatenate([missing, own[:-1]])
    before[first] = BINS
    after = np.concatenate([own[1:], missing])
    after[np.append(first[1:], True)] = BINS
    return np.concatenate([own, before, after], axis=1) + np.arange(3 * count) * (BINS + 1)


def _good_share(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The length-weighted chance of good lines in each text; NaN without lines."""
    measured, size, document, first = _lines(texts)
    scores = model.weights[_rows(measured, first, model.edges)].sum(axis=1)
    good = forward_backward(scores, first, model.transition).marginals[:, 1] if len(size) else np.zeros(0)
    total = np.bincount(document, size, len(texts))
    with np.errstate(invalid="ignore"):
        return np.bincount(document, size * good, len(texts)) / np.where(total > 0, total, np.nan)


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def train(sample: pd.DataFrame, positive: float) -> QualityModel:
    """Fit to ``text, quality`` rows; ``positive`` is the share of good documents among all labelled ones."""
    texts, label = pa.array(sample["text"], pa.string()), sample["quality"].to_numpy(dtype=int)
    measured, size, document, first = _lines(texts)
    count = measured.shape[1]
    if not len(size) or len(set(label)) < 2:
        return QualityModel(np.zeros((count, BINS - 1)), np.zeros((3 * count * (BINS + 1), 2)), np.zeros((2, 2)), np.zeros(2), positive)
    edges = np.quantile(measured, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    rows = _rows(measured, first, edges)
    weights, transition = np.zeros((3 * count * (BINS + 1), 2)), np.zeros((2, 2))
    target = np.eye(2)[label[document]]
    inner = np.flatnonzero(~first)
    pairs = target[inner - 1].T @ target[inner]
    scale = 1.0 / (10.0 + np.bincount(rows.ravel(), minlength=len(weights)))
    for _ in range(EPOCHS):
        chain = forward_backward(weights[rows].sum(axis=1), first, transition)
        slope = target - chain.marginals
        for k in range(2):
            weights[:, k] += 0.3 * scale * np.bincount(rows.ravel(), np.repeat(slope[:, k], rows.shape[1]), len(weights))
        transition += (pairs - chain.transitions) / (10.0 + len(inner))
    model = QualityModel(edges, weights, transition, np.array([0.0, 1.0]), positive)
    share = _good_share(texts, model)
    seen = ~np.isnan(share)
    x, y = np.stack([np.ones(seen.sum()), _logit(share[seen])], axis=1), label[seen]
    balance = np.where(y == 1, positive / max(y.mean(), 1e-9), (1 - positive) / max(1 - y.mean(), 1e-9))
    line = np.array([0.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ line))
        line += np.linalg.solve((x.T * (balance * p * (1 - p))) @ x + 1e-3 * len(y) * np.eye(2), x.T @ (balance * (y - p)))
    return model._replace(calibration=line)


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> QualityModel:
    """A model from up to ``per_label`` texts of ``docs (doc_id, text)`` for either value of ``labels (doc_id, quality)``, 0 or 1."""
    labels = labels.select("doc_id", F.col("quality").cast("int")).where("quality in (0, 1)")
    positive = labels.agg(F.avg("quality")).first()[0]
    return train(labelled_sample(docs, "quality", per_label, labels=labels), 0.5 if positive is None else float(positive))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``doc_id, score``, the probability that the text is good.

    A null or empty text gets the share of good documents among the labelled ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        share = _good_share(texts, shared.value)
        chance = 1 / (1 + np.exp(-(shared.value.calibration[0] + shared.value.calibration[1] * _logit(share))))
        return [pa.array(np.where(np.isnan(share), shared.value.empty, chance))]

    return map_texts(docs, "score double", score)
