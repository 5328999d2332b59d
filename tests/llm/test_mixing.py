"""The interleaving keeps every source within one block of its share, and keeps every row."""

from collections import Counter

from souk.llm.mixing import mix_sources, schedule


def test_sources_stay_within_one_block_of_their_weights():
    for weights in ([1], [5, 3, 2], [0.001, 1, 7, 7, 90], [1 / 3] * 3, [1] * 50 + [300], [94_000**0.5] + [4_900**0.5] * 19, [1e-6, 2, 3]):
        total = sum(weights)
        blocks = [int(60_000 * w / total) + 1 for w in weights]
        given = [0] * len(weights)
        ends = min(n * total / w for n, w in zip(blocks, weights))  # until then no source has run dry
        for slot, (k, block) in enumerate(schedule(blocks, weights), 1):
            assert block == given[k]
            given[k] += 1
            if slot <= ends:
                assert all(abs(n - slot * w / total) < 1 for n, w in zip(given, weights)), slot
        assert given == blocks and slot >= 60_000


def test_shares_grow_when_a_source_runs_dry():
    blocks, weights = [20_000, 1_000, 9_000], [1.0, 1.0, 2.0]
    given = [0, 0, 0]
    for slot, (k, _) in enumerate(schedule(blocks, weights), 1):
        given[k] += 1
        if 4_000 <= slot <= 13_000:
            ideal = [1_000 + (slot - 4_000) / 3, 1_000, 2_000 + (slot - 4_000) * 2 / 3]
            assert all(abs(n - x) < 1 for n, x in zip(given, ideal)), slot


def test_schedule_takes_every_block_once():
    blocks, weights = [30_000, 7, 400, 0, 12], [5.0, 1.0, 2.0, 1.0, 0.0]
    taken = list(schedule(blocks, weights))
    assert sorted(taken) == [(k, b) for k, n in enumerate(blocks) for b in range(n)]
    assert taken[-12:] == [(4, b) for b in range(12)]


def test_thousands_of_sources_are_mixed(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('s', id % 3000) as source")
    got = mix_sources(docs, block=2).collect()
    assert len({r.position for r in got}) == len(got) == 9000
    assert {r.slot for r in got} == set(range(6000))


def test_documents_follow_their_weights(spark):
    rows = [(k, None if k % 10 == 0 else "big" if k % 3 else "small", k) for k in range(9000)] + [(3, "small", 1), (None, "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot int").repartition(5)
    mixed = mix_sources(docs, {"big": 1, "small": 3}, block=4)
    got = sorted((r.position, r.source) for r in mixed.collect())
    assert Counter(s for _, s in got) == Counter(s for _, s, _ in rows) and len({p for p, _ in got}) == len(rows)
    start = Counter(s for _, s in got[:2000])
    assert abs(start["small"] - 1500) <= 4 and abs(start["big"] - 500) <= 4
    assert all(s is None for _, s in got[-900:])
    assert mix_sources(docs.limit(0)).count() == 0
