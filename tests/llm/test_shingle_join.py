"""Links between shingle sets against a brute-force comparison of all pairs of made-up rows."""

import random

from souk.llm.shingle_join import link_similar_documents

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, size, percent):
    sets = {}
    for k, text in rows:
        ws = (text or "").translate(FOLD).split()
        sets[k] = {tuple(ws[i : i + size]) for i in range(max(1, len(ws) - size + 1))} if ws else set()
    part = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    return {k: (len(sets[k]), part[k]) for k in sets}


def made_up_rows(seed):
    draw = random.Random(seed)
    rows, key = [], 0
    for _ in range(12):
        base = [f"W{draw.randrange(300)}é" for _ in range(draw.choice([2, 12, 40, 90]))]
        for _ in range(draw.randrange(1, 9)):
            text = list(base)
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = draw.choice(["new", base[0].lower(), "W7é"])
            rows.append((key := key + draw.randrange(1, 4), " \n".join(text)))
    return rows + [(900, None), (901, ""), (902, " \t"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "x " * 3000), (907, "X " * 90)]


def test_matches_brute_force(spark):
    for seed, size, percent in ((1, 3, 90), (2, 5, 80), (3, 1, 60)):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int").repartition(4)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar_documents(docs, size, percent).collect()}
        assert got == brute(rows, size, percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (3, "a b c")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in link_similar_documents(docs).collect()), key=str)
    assert got == [(1, 1), (1, 1), (3, 1), (None, None)]
    assert link_similar_documents(docs.limit(0)).count() == 0
