"""Marginals against all labellings of a short chain, and accuracy on texts the model has not seen."""

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from souk.llm.arrays import text_slices
from souk.llm.line_quality import fit_quality, held_out, line_features, marginals, score_quality


def test_marginals_match_enumeration():
    draw = np.random.default_rng(4)
    own, agreement, offsets = draw.normal(size=12), draw.normal(size=(2, 2)), np.array([0, 5, 6, 12])
    forward, backward = marginals(own, offsets, agreement)
    for a, b in zip(offsets[:-1], offsets[1:]):
        total, good = 0.0, np.zeros(b - a)
        for states in itertools.product((0, 1), repeat=b - a):
            score = sum(o for o, s in zip(own[a:b], states) if s) + sum(agreement[x, y] for x, y in zip(states, states[1:]))
            total += np.exp(score)
            good += np.exp(score) * np.array(states)
        assert np.allclose(1 / (1 + np.exp(-(forward + backward)[a:b])), good / total)


def test_every_text_has_lines():
    texts = [None, "", "a\nb", "\n", "c", "d\n"]
    lines = line_features(next(text_slices(pa.array(texts))))
    assert (np.diff(lines.offsets) >= 1).all() and lines.lengths.sum() == sum(len(t or "") for t in texts)


def made_up_rows(n):
    draw = random.Random(2)
    rows = []
    for k in range(n):
        good = draw.random() < 0.7
        lines = [" ".join(draw.choice(["the", "rain", "fell", "on", "Élan"]) for _ in range(8)) + "." for _ in range(draw.randrange(1, 9))]
        if not good:
            lines[draw.randrange(len(lines)) :] = [draw.choice(["BUY!! NOW!! CHEAP!!", "a | b | c |", "x*** y&&& z$$$", "so so so so so so"])] * 4
        rows.append((k, "\n".join(lines), int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_rows(1200)
    docs = spark.createDataFrame([(k, t, 9) for k, t, _ in rows] + [(5000, None, 1), (5001, "", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows] + [(1, None), (None, 1)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).withColumn("unseen", held_out(F.col("doc_id"))).collect()
    assert len(scored) == 1202 and all(0 <= r.score <= 1 for r in scored)
    truth = {k: q for k, _, q in rows}
    unseen = [(r.score >= 0.3) == bool(truth[r.doc_id]) for r in scored if r.unseen and r.doc_id in truth]
    assert len(unseen) > 150 and np.mean(unseen) > 0.95
    empty = labels.limit(0)
    assert score_quality(docs.limit(0), fit_quality(docs, empty)).count() == 0
