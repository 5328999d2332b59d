"""Repeated byte strings against a brute-force version over made-up rows."""

import random
from collections import Counter

from souk.llm.byte_repeats import remove_repeated_bytes


def brute(rows, length):
    texts = [(k, (t or "").encode()) for k, t in rows]
    times = Counter(b[i : i + length] for _, b in texts for i in range(len(b) - length + 1))
    out = []
    for k, b in texts:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if times[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((k, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(out)


def made_up_rows(seed):
    draw = random.Random(seed)
    some = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    shared = [some(draw.randrange(20, 90)) for _ in range(5)]
    rows = []
    for k in range(50):
        text = ""
        for _ in range(draw.randrange(4)):
            p = draw.choice(shared)
            text += some(draw.randrange(30)) + p[draw.randrange(5) : len(p) - draw.randrange(5)]
        rows.append((k, text))
    rows += [(100 + k, rows[7][1]) for k in range(3)]
    return rows + [(200, None), (201, ""), (202, "ab" * 300), (203, "z" * 31), (204, "z" * 24), (205, "q" * 25)]


def test_matches_brute_force(spark):
    for seed in range(2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, run string").repartition(5)
        got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, 24, 7).collect())
        assert got == brute(rows, 24)


def test_odd_rows(spark):
    text = "".join(chr(97 + i % 26) + str(i) for i in range(200))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "a")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_bytes - r.n_removed) for r in remove_repeated_bytes(docs).collect()), key=str)
    assert got == [(1, 0), (1, 0), (2, 1), (None, len(text))]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
