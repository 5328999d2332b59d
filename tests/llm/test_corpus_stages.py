"""Stages keep columns that have the names of their own working columns."""

from souk.llm import corpus_stages


def test_columns_of_any_name_stay(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(k, text("a" if k < 3 else f"w{k}-"), k * 10, f"key {k}", k) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score long, row_key string, own_score long")
    spark.createDataFrame([(k, 1) for k in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, text("w7-"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = dict(enumerate(rows))
    for stage, gone in (
        (corpus_stages.keep_good_documents, []),
        (corpus_stages.keep_one_of_similar, [1, 2]),
        (corpus_stages.drop_benchmark_leaks, [7]),
    ):
        docs = stage(spark, docs, str(tmp_path))
        for k in gone:
            del want[k]
        assert docs.columns == ["doc_id", "text", "Score", "row_key", "own_score"]
        assert sorted(map(tuple, docs.collect())) == sorted(want.values())
