"""Exact Jaccard links between documents' word n-gram sets, by a grouped prefix join.

Two sets that overlap enough must share one of their rarest n-grams.  Every
document therefore gets a short prefix of its rarest n-grams; documents with
equal prefixes and sizes form one group, groups that share a prefix n-gram and
fit in size and position become candidates, and their members are verified on
their whole texts.

What keeps this linear when many documents are alike:

* Equal sets are merged first, so copies cost one row each.
* Rarity comes from a table of counters of fixed size, filled from all
  documents.  Its errors only change which n-grams are called rare, the same
  way for every document; no link depends on them.
* Groups are first compared with one pivot for each n-gram and size class.  Only
  groups that this leaves in different components are then paired, so a
  cluster of near copies is not expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.arrays import Spans, mix, text_slices, words
from souk.llm.components import connected_components, stored
from souk.session import new_job_dir

COUNTERS = 1 << 18


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted n-gram hashes of each text, words compared without regard to A-Z case."""
    for part in text_slices(column):
        found = words(part, lower=True)
        spans = Spans(found.hashes)
        grams = spans.windows(size)
        for begin, end in zip(found.offsets[:-1], found.offsets[1:]):
            if end - begin >= size:
                yield np.unique(grams[begin : end - size + 1])
            elif end > begin:
                yield spans.hashes(np.array([begin]), np.array([end]))
            else:
                yield np.zeros(0, np.uint64)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One task's counters: how many of its sets hold an n-gram of each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for grams in _sets(batch.column("text"), size):
            np.add.at(counts, _counter(grams), 1)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"counter": used, "n": counts[used]})


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, prefixes = [], [], [], []
        for grams in _sets(batch.column("text"), size):
            n = len(grams)
            length = n + percent * n // -100 + 1 if n else 0  # n - ceil(share * n) + 1
            sizes.append(n)
            first.append(int(grams.sum()))
            second.append(int(mix(grams ^ np.uint64(size)).sum()))
            prefixes.append(grams[np.lexsort((grams, counts[_counter(grams)]))[:length]].view(np.int64))
        ends = np.cumsum([0, *map(len, prefixes)])
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n": pa.array(sizes, pa.int64()),
                "set_a": np.array(first, np.uint64).view(np.int64),
                "set_b": np.array(second, np.uint64).view(np.int64),
                "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int64), *prefixes])),
            }
        )


def _linked(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole sets overlap enough."""
    for batch in batches:
        keep = [
            len(x) > 0 and 100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both)
            for x, y in zip(_sets(batch.column("text_a"), size), _sets(batch.column("text_b"), size))
        ]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(lambda x: _linked(x, size, percent), "a long, b long")
    )


def _fits(percent: int) -> str:
    """Can groups x and y still overlap enough, if this is their first common n-gram?"""
    return (
        f"100 * x.n >= {percent} * y.n and 100 * y.n >= {percent} * x.n and "
        f"{100 + percent} * (1 + least(x.n - x.place - 1, y.n - y.place - 1)) >= {percent} * (x.n + y.n)"
    )


def link_similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id (the smallest doc_id reachable by links).

    A document's set holds its distinct runs of ``size`` words, A-Z folded; with
    fewer words the whole sequence is the only member.  Documents link when their
    intersection is at least ``percent`` per cent of their union.  Null, empty
    and blank texts have empty sets and link with nothing.  Rows that repeat a
    ``doc_id`` count as one document that holds each of their sets; rows without
    a ``doc_id`` get no component.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "shingle_join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = np.zeros(COUNTERS, np.int64)
    table = texts.mapInArrow(lambda b: _counts(b, size), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[table.column("counter").to_numpy()] = table.column("n").to_numpy()
    shared = spark.sparkContext.broadcast(counts)
    sets = stored(
        texts.mapInArrow(
            lambda b: _prefixes(b, size, percent, shared.value), "doc_id long, n long, set_a long, set_b long, prefix array<long>"
        ),
        folder,
        "sets",
    )

    filled = sets.where("n > 0 and doc_id is not null")
    equal = filled.groupBy("n", "set_a", "set_b").agg(F.min("doc_id").alias("first"))
    copies = filled.join(equal, ["n", "set_a", "set_b"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    distinct = filled.join(equal.select("n", "set_a", "set_b", F.col("first").alias("doc_id")), ["n", "set_a", "set_b", "doc_id"], "left_semi")
    keyed = distinct.withColumns({"key_a": F.xxhash64("prefix"), "key_b": F.hash("prefix")})
    groups = keyed.groupBy("n", "key_a", "key_b").agg(F.min("doc_id").alias("grp"))
    members = stored(keyed.join(groups, ["n", "key_a", "key_b"]).select("doc_id", "grp", "n", "prefix"), folder, "members")

    tokens = members.where("doc_id = grp").select("grp", "n", F.posexplode("prefix").alias("place", "token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("times")).where("times > 1").select("token")
    band = F.floor(F.log("n") / -math.log(min(percent, 99) / 100))
    index = stored(tokens.join(common, "token").withColumn("band", band), folder, "index")

    pivots = index.groupBy("token", "band").agg(F.min(F.struct("grp", "n", "place")).alias("y")).select("token", "band", "y.*")
    near = (
        index.alias("x")
        .join(pivots.alias("y"), ["token", "band"])
        .where(f"x.grp <> y.grp and {_fits(percent)}")
        .select(F.col("x.grp").alias("a"), F.col("y.grp").alias("b"))
        .unionByName(members.where("doc_id <> grp").select(F.col("doc_id").alias("a"), F.col("grp").alias("b")))
        .distinct()
    )
    links = stored(_verified(near, texts, size, percent), folder, "near")

    parts = connected_components(spark, links).withColumnRenamed("id", "doc_id")
    placed = stored(
        members.select("doc_id", "grp")
        .distinct()
        .join(parts, "doc_id", "left")
        .select("doc_id", "grp", F.coalesce("component_id", "doc_id").alias("part")),
        folder,
        "placed",
    )
    spread = placed.groupBy("grp").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    left = index.join(spread, "grp")
    apart = (
        left.alias("x")
        .join(left.alias("y"), "token")
        .where(f"x.grp < y.grp and not (x.low = y.high and x.high = y.low) and {_fits(percent)}")
        .select(F.col("x.grp").alias("grp"), F.col("y.grp").alias("other"))
        .distinct()
        .unionByName(spread.where("low < high").select("grp", F.col("grp").alias("other")))
    )
    others = placed.select(F.col("doc_id").alias("b"), F.col("grp").alias("other"), F.col("part").alias("other_part"))
    far = (
        apart.join(placed, "grp")
        .join(others, "other")
        .where("part <> other_part and (grp <> other or doc_id < b)")
        .select(F.col("doc_id").alias("a"), "b")
    )
    rest = stored(_verified(far, texts, size, percent), folder, "far")

    whole = connected_components(spark, links.unionByName(rest).unionByName(copies)).withColumnRenamed("id", "doc_id")
    return sets.join(whole, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` whose 3-word shingle sets overlap by 90 % or more."""
    return link_similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), 3, 90)
