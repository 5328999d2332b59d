"""The stages in a row over a small corpus made up for the test."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    draw = random.Random(1)
    sentence = lambda: " ".join(f"{draw.choice(['rain', 'stone', 'river', 'Élan'])}{draw.randrange(900)}" for _ in range(30)) + "."
    texts = {k: "\n".join(sentence() for _ in range(4)) for k in range(300)}
    for k in range(100, 130):
        texts[k] = "BUY!! NOW!! " * 20
    item = sentence()
    texts[200], texts[201] = texts[7], texts[8] + " end"
    texts[210] += " " + item
    texts[220] += " password: hunter2hunter2"  # made up
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in texts.items()] + [(900, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(not 100 <= k < 130)) for k in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    gone = {*range(100, 130), 200, 201, 210}
    assert set(got) - {900} == set(range(300)) - gone
    assert got[220].text.endswith(" [secret]") and got[220].n_chars == len(got[220].text)
    assert all(got[k].text == texts[k] for k in got if k not in (220, 900))
    assert len({r.position for r in got.values()}) == len(got)


def test_rows_with_missing_or_repeated_ids_are_judged(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(1, text("a")), (1, text("a")), (None, text("a")), (2, text("b")), (2, text("c")), (None, text("d")), (None, text("d")), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path))
    want = [(1, text("a")), (2, text("b")), (2, text("c")), (3, None), (None, text("d"))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
    spark.createDataFrame([(1, text("c")), (2, text("d"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == [(1, text("a")), (2, text("b")), (3, None)]


def test_short_benchmark_items_count_where_they_are_most_of_a_document(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, "yes it rained all day"), (2, "Yes, yes!"), (3, "well yes"), (4, f"so {passage} and much more {'rain ' * 40}"), (5, "in the end they left")]
    items = [(1, "yes"), (2, passage), (3, "in the end")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 3}
