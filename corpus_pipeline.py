"""From raw documents to a training mix: each stage reads what the one before it kept.

Stages are functions of (spark, docs, folder), where ``folder`` holds the tables
``labels`` and ``benchmark``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.llm.components import stored
from souk.llm.corpus_stages import drop_benchmark_leaks, keep_good_documents, keep_one_of_similar, mask_secrets, mix_by_source
from souk.session import new_job_dir

STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to shared storage and reread."""
    target = new_job_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), target, f"stage{number}")
    return docs
