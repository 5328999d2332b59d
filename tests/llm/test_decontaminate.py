"""Benchmark passages against a brute-force search over made-up rows."""

import random
import re

from pyspark.sql import functions as F

from souk.llm.decontaminate import benchmark_passages, find_benchmark_passages

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def brute(docs, items):
    found = set()
    for item, text in items:
        w = words(text)
        n = min(len(w), 10)
        wanted = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
        for doc, body in docs:
            d = words(body)
            found |= {(doc, item, i, n) for i in range(len(d) - n + 1) if tuple(d[i : i + n]) in wanted}
    return found


def made_up_rows(seed):
    draw = random.Random(seed)
    some = lambda n: [draw.choice(["É", "a", "B2", "ccc", "ñ"]) + str(draw.randrange(9)) for _ in range(n)]
    items = [(k, "  ".join(some(n))) for k, n in enumerate((1, 3, 7, 9, 10, 11, 14, 40, 60, 33))] + [(77, None), (78, ""), (79, "--")]
    docs = []
    for k in range(50):
        ws = some(draw.randrange(30))
        if k % 3:
            p = words(draw.choice(items[3:10])[1])
            ws += p[draw.randrange(4) :][: draw.choice([9, 10, 25])]
        docs.append((k, draw.choice([", ", " ", "\n"]).join(w.upper() if k % 2 and w[0] < "z" else w for w in ws + some(k % 4))))
    return docs + [(90, None), (91, ""), (92, "\x00!?"), (93, "a " * 4000)], items


def test_matches_brute_force(spark):
    docs, items = made_up_rows(5)
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int").repartition(4)
    got = find_benchmark_passages(d, spark.createDataFrame(items + items[:3], "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == brute(docs, items)


def test_report_and_empty_tables(spark, tmp_path):
    docs, items = made_up_rows(6)
    items = items[4:]
    d, b = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    d.write.parquet(f"{tmp_path}/documents.parquet")
    b.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = brute(docs, items)
    for r in benchmark_passages(spark, str(tmp_path)).collect():
        own = [x for x in found if x[0] == r.doc_id]
        assert r.n_words == len(words(dict(docs)[r.doc_id])) and r.n_items == len({x[1] for x in own})
        assert r.n_hit == len({i for x in own for i in range(x[2], x[2] + x[3])}) and r.contaminated == bool(own)
    assert find_benchmark_passages(d.limit(0), b).count() == find_benchmark_passages(d, b.limit(0)).count() == 0
    assert not [x for x in benchmark_passages(spark, str(tmp_path)).where(F.col("n_words").isNull()).collect()]
