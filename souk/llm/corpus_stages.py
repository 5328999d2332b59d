"""The stages that turn raw documents into a training mix.

Each is a function of (spark, docs, folder), where ``folder`` holds the tables ``labels``
and ``benchmark``.  Stages keep every column of the documents, whatever its name; columns
they need for themselves take names that are free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import stored
from souk.llm.decontaminate import WINDOW, find_benchmark_passages, item_words
from souk.llm.line_quality import fit_quality, score_quality
from souk.llm.mixing import mix_sources
from souk.llm.secret_scan import redact_secrets
from souk.llm.shingle_join import link_similar_documents
from souk.session import new_job_dir


def free_name(docs: DataFrame, name: str) -> str:
    """The name, made longer until no column has it in any letter case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that readers would hardly label good."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    own = next((c for c in docs.columns if c.lower() == "score"), None)
    aside = free_name(docs, "own_score")
    scored = score_quality(docs.withColumnRenamed(own, aside) if own else docs, model).where("score >= 0.3").drop("score")
    return scored.withColumnRenamed(aside, own) if own else scored


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that is unique for each row, and tell its name: the id, or a number in the order of ids if some are missing or repeated."""
    key = free_name(docs, "row_key")
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(key, F.col("doc_id")), key
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    # Written once, as the numbers could differ when they are worked out again.
    return stored(ordered.withColumn(key, F.monotonically_increasing_id()), new_job_dir(spark, "row_keys"), "rows"), key


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of rows that share most of their five-word runs, keep the one with the smallest id; missing ids come last.

    Rows that repeat an id are judged by their texts like all others: copies go, and
    different texts stay.  Of rows without text, one stays for each id.
    """
    rows, key = with_row_keys(spark, docs)
    similar = link_similar_documents(rows.select(F.col(key).alias("doc_id"), "text"), 5, 80).where("component_id < doc_id")
    empty = rows.where(F.coalesce(F.trim("text"), F.lit("")) == "").select("doc_id", F.col(key).alias("row_key"))
    first = empty.groupBy("doc_id").agg(F.min("row_key").alias("first"))
    repeated = empty.join(first, "doc_id").where("first < row_key").select("row_key")
    removed = similar.select(F.col("doc_id").alias("row_key")).unionByName(repeated).distinct()
    return rows.join(removed.withColumnRenamed("row_key", key), key, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item; each row is judged by its own text.

    An item of fewer than ten words may be a common phrase, so it only counts where
    it makes up more than half of the document's words.
    """
    rows, key = with_row_keys(spark, docs)
    texts = rows.select(F.col(key).alias("doc_id"), "text")
    places = find_benchmark_passages(texts, spark.read.parquet(f"{folder}/benchmark.parquet"))
    covered = F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("size") - 1))))
    found = places.groupBy("doc_id", "item_id").agg(F.max("size").alias("size"), F.size(covered).alias("covered"))
    lengths = texts.select("doc_id", F.size(item_words(F.col("text"))).alias("words"))
    leaks = found.join(lengths, "doc_id").where(f"size >= {WINDOW} or 2 * covered > words")
    return rows.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Interleave the sources to their target weights, in files that follow the mix's order."""
    mixed = mix_sources(docs).drop("block", "slot")
    return mixed.repartitionByRange("position").sortWithinPartitions("position")
