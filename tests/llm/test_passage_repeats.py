"""Repeated word passages against a brute-force version over made-up rows."""

import random

from souk.llm.passage_repeats import remove_repeated_passages

SPACES = " \t\n\x0b\x0c\r"


def brute(rows, window):
    texts = {k: [w for w in "".join(" " if c in SPACES else c for c in t or "").split(" ") if w] for k, t in rows}
    first = {}
    for k in sorted(texts):
        for i in range(len(texts[k]) - window + 1):
            first.setdefault(tuple(texts[k][i : i + window]), k)
    out = {}
    for k, ws in texts.items():
        gone = set()
        for i in range(len(ws) - window + 1):
            if first[tuple(ws[i : i + window])] < k:
                gone.update(range(i, i + window))
        out[k] = (len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone))
    return out


def made_up_rows(seed, n=60):
    draw = random.Random(seed)
    word = lambda: draw.choice(["a", "bé", "c d", "E", "e", "fgh", " "]) + str(draw.randrange(40))
    passages = [[word() for _ in range(draw.randrange(5, 40))] for _ in range(5)] + [["x"] * 30]
    rows = []
    for k in range(n):
        ws = []
        for _ in range(draw.randrange(4)):
            ws += [word() for _ in range(draw.randrange(12))]
            p = draw.choice(passages)
            ws += p[draw.randrange(3) : len(p) - draw.randrange(3)]
        rows.append((k * 7 - 5, "".join(w + draw.choice([" ", "\n", "\t ", "\r\n"]) for w in ws)))
    return rows + [(9000, None), (9001, ""), (9002, " \n"), (9003, "x " * 5000), (9004, "short")]


def test_matches_brute_force(spark):
    for seed in range(2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, windows int, block string").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, 8, 3).collect()}
        assert got == brute(rows, 8)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()), key=str)
    assert got == [(1, 0), (1, 0), (2, 20), (None, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
