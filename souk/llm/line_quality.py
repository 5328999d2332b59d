"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features, and those of the lines beside it, speak
for one or the other, and a transition term lets neighbouring lines agree.
The marginal chances of all lines, weighted by length, make the document's share
of good text, which a logistic curve turns into the chance of label 1.

The field is fitted on a bounded sample of labelled documents (``SAMPLE``), each
line carrying its document's label.  Scoring reads every line of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.arrays import Slice, text_slices, words

#: Labelled documents to learn from at most, drawn by a hash of their id.
SAMPLE = 4_000
#: Longest stretch of lines that is one training sequence; longer texts give several.
STRETCH = 64
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!", b".,;:?", b"{}[]()=/\\_@^~+", b" \t\r\x0b\x0c"]
FEATURES = len(KINDS) + 3


class Model(NamedTuple):
    """Weights of a line's and its neighbours' features, agreement of neighbours, and the final curve."""

    weights: np.ndarray
    agreement: np.ndarray  # [previous state, state]; state 1 is good
    curve: tuple[float, float]


class Lines(NamedTuple):
    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def line_features(part: Slice) -> Lines:
    """Features of every line of the slice, with its neighbours' beside them; a text has one line at least."""
    data, count = part.data, len(part.offsets) - 1
    breaks = np.flatnonzero(data == 10) + 1
    breaks = breaks[~np.isin(breaks, part.offsets)]  # one at the very end of a text opens no line of its own
    starts = np.sort(np.concatenate([part.offsets[:-1], breaks]))
    ends = np.r_[starts[1:], len(data)]
    sizes = (ends - starts).astype(float)
    offsets = np.r_[0, np.cumsum(1 + np.bincount(np.searchsorted(part.offsets, breaks, "right") - 1, minlength=count))]
    own = np.zeros((len(starts), FEATURES))
    for k, kind in enumerate(KINDS):
        table = np.zeros(256, np.int64)
        table[list(kind)] = 1
        sums = np.r_[0, np.cumsum(table[data])]
        own[:, k] = sums[ends] - sums[starts]
    own /= np.maximum(sizes, 1)[:, None]
    found = words(part)
    again = np.r_[False, found.hashes[1:] == found.hashes[:-1]] if len(found.hashes) else np.zeros(0, bool)
    line = np.searchsorted(starts, found.starts, "right") - 1
    number = np.bincount(line, minlength=len(starts))
    own[:, -3] = np.bincount(line, again, len(starts)) / np.maximum(number, 1)
    own[:, -2] = np.log1p(number) / 5
    own[:, -1] = number > 0
    first, last = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    first[offsets[:-1]], last[offsets[1:] - 1] = True, True
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[last] = 0, 0
    return Lines(np.hstack([own, before, after, np.ones((len(own), 1))]), sizes, offsets)


def _passed(odds: np.ndarray, agreement: np.ndarray) -> np.ndarray:
    """Log odds of the next state, given those of this one."""
    return np.logaddexp(agreement[0, 1], odds + agreement[1, 1]) - np.logaddexp(agreement[0, 0], odds + agreement[1, 0])


def marginals(own: np.ndarray, offsets: np.ndarray, agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward log odds with each line's own, and backward ones without it; their sum is the marginal.

    All texts advance together, one line at a time.
    """
    forward, backward = own.copy(), np.zeros_like(own)
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    begin, end = offsets[:-1][order], offsets[1:][order] - 1
    longer = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")  # texts with more than t lines
    for t in range(1, sizes.max(initial=0)):
        a, b = begin[: longer[t]] + t, end[: longer[t]] - t
        forward[a] += _passed(forward[a - 1], agreement)
        backward[b] = _passed(own[b + 1] + backward[b + 1], agreement.T)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _shares(lines: Lines, model: Model) -> np.ndarray:
    """Each text's share of good characters."""
    forward, backward = marginals(lines.features @ model.weights, lines.offsets, model.agreement)
    weight = lines.lengths + 1
    good = np.r_[0, np.cumsum(weight * _sigmoid(forward + backward))][lines.offsets]
    return np.diff(good) / np.diff(np.r_[0, np.cumsum(weight)][lines.offsets])


def score_texts(part: Slice, model: Model) -> np.ndarray:
    share = _shares(line_features(part), model)
    return _sigmoid(model.curve[0] + model.curve[1] * share)


def fit(parts: list[Slice], labels: np.ndarray, steps: int = 400) -> Model:
    """Maximise the field's conditional likelihood by Adam, then fit the curve on whole texts."""
    table = [line_features(part) for part in parts]
    features = np.vstack([t.features for t in table]) if table else np.zeros((0, 3 * FEATURES + 1))
    lengths = np.concatenate([t.lengths for t in table]) if table else np.zeros(0)
    bounds = np.cumsum([0, *[n for t in table for n in np.diff(t.offsets)]])
    if len(set(labels.tolist())) < 2:
        level = 6.0 * (float(labels.mean()) * 2 - 1 if len(labels) else 0)
        return Model(np.zeros(features.shape[1]), np.zeros((2, 2)), (level, 0.0))
    state = np.repeat(labels, np.diff(bounds)).astype(float)
    offsets = np.concatenate([*[np.arange(a, b, STRETCH) for a, b in zip(bounds[:-1], bounds[1:])], [bounds[-1]]])
    joined = np.ones(len(state), bool)
    joined[offsets[:-1]] = False
    at = np.flatnonzero(joined)
    size = features.shape[1]
    values, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, steps + 1):
        agreement = values[size:].reshape(2, 2)
        own = features @ values[:size]
        forward, backward = marginals(own, offsets, agreement)
        slope = np.empty(size + 4)
        slope[:size] = features.T @ (state - _sigmoid(forward + backward))
        left, right = forward[at - 1], own[at] + backward[at]
        joint = np.stack([agreement[0, 0] + 0 * left, agreement[0, 1] + right, agreement[1, 0] + left, agreement[1, 1] + left + right])
        joint = np.exp(joint - joint.max(0))
        actual = np.bincount((state[at - 1] * 2 + state[at]).astype(int), minlength=4)
        slope[size:] = actual - (joint / joint.sum(0)).sum(1)
        slope = slope / len(state) - 1e-4 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model = Model(values[:size], values[size:].reshape(2, 2), (0.0, 1.0))
    share = _shares(Lines(features, lengths, bounds), model)
    design, curve = np.stack([np.ones_like(share), share], 1), np.zeros(2)
    for _ in range(50):  # Newton's method with a little ridge
        chance = _sigmoid(design @ curve)
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2)
        curve = curve + np.linalg.solve(bend, design.T @ (labels - chance) - 0.1 * curve)
    return Model(model.weights, model.agreement, (float(curve[0]), float(curve[1])))


def held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from up to ``sample`` labelled documents that are not held out."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    chosen = known.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").toArrow()
    return fit(list(text_slices(table.column("text"))), table.column("label").to_numpy())


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with ``score``: the chance, from 0 to 1, that a reader labels them good.

    Every row and column stays; a column named ``score`` is replaced.  Null and empty
    texts are one empty line and get a score too.
    """

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        column = pa.Array.from_pandas(texts, type=pa.large_string())
        return pd.Series(np.concatenate([np.zeros(0), *[score_texts(part, model) for part in text_slices(column)]]))

    return docs.withColumn("score", score(F.col("text").cast("string")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
