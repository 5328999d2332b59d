"""Removal of word passages that an earlier document already holds.

Every document is cut into reference blocks of seven words that do not overlap, which are
indexed with the first document that holds them, and every rolling window of seven words
of every document probes the index.  Thirteen words always hold a whole block, so no
repeated passage is missed.  A probe that hits is extended to the full run of repeated
windows: the windows around hits are compared as a whole.  Every shuffle on a block or
window is either an aggregation with a map-side part or a plain join, which adaptive
execution splits, so a passage that a third of all documents hold does not gather in one
task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.arrays import Spans, Words, covered, listed, text_slices, words
from souk.llm.components import stored
from souk.session import new_job_dir


def _whole(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and text row of every run of ``size`` words that lies in one text."""
    starts = np.arange(max(0, len(found.hashes) - size + 1))
    rows = np.searchsorted(found.offsets, starts, "right") - 1
    inside = starts + size <= found.offsets[rows + 1]
    return starts[inside], rows[inside]


def _runs(batches: Iterator[pa.RecordBatch], size: int, step: int) -> Iterator[pa.RecordBatch]:
    """The runs of ``size`` words at every ``step``-th word of each document; neighbours that are equal count once."""
    for batch in batches:
        ids = batch.column("doc_id")
        for part in text_slices(batch.column("text")):
            found = words(part)
            starts, rows = _whole(found, size)
            chosen = (starts - found.offsets[rows]) % step == 0
            hashes, rows = Spans(found.hashes).windows(size)[starts[chosen]], rows[chosen]
            new = np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])][: len(rows)]
            yield pa.record_batch({"block": hashes[new].view(np.int64), "doc_id": ids.take(pa.array(rows[new] + part.first))})


def _extended(batches: Iterator[pa.RecordBatch], window: int, block: int) -> Iterator[pa.RecordBatch]:
    """Every window around a block that other documents hold too."""
    for batch in batches:
        ids = batch.column("doc_id")
        for part in text_slices(batch.column("text")):
            found = words(part)
            spans = Spans(found.hashes)
            starts, rows = _whole(found, block)
            hits = starts[listed(rows, spans.windows(block)[starts], batch.column("blocks"), part.first, len(part.offsets) - 1)]
            near = covered(len(found.hashes) + 1, np.maximum(hits - (window - block), 0), hits + 1)
            starts, rows = _whole(found, window)
            starts, rows = starts[near[starts]], rows[near[starts]]
            hashes = spans.hashes(starts, starts + window)
            yield pa.record_batch({"window": hashes.view(np.int64), "doc_id": ids.take(pa.array(rows + part.first))})


def _removed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each document without the words that its repeated windows cover."""
    for batch in batches:
        for part in text_slices(batch.column("text")):
            count = len(part.offsets) - 1
            found = words(part)
            hashes = Spans(found.hashes).windows(window)
            starts, rows = _whole(found, window)
            starts = starts[listed(rows, hashes[starts], batch.column("windows"), part.first, count)]
            gone = covered(len(found.hashes), starts, starts + window)
            copies = np.asarray(batch.column("copy").slice(part.first, count).fill_null(False).to_numpy(zero_copy_only=False), bool)
            sizes = np.diff(found.offsets)
            gone |= np.repeat(copies & (sizes >= window), sizes)
            kept, removed = [], []
            for k in range(count):
                own = gone[found.offsets[k] : found.offsets[k + 1]]
                text = part.data[part.offsets[k] : part.offsets[k + 1]].tobytes().split()
                kept.append(b" ".join(compress(text, ~own) if own.any() else text))
                removed.append(int(own.sum()))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(part.first, count),
                    "n_words": np.diff(found.offsets).astype(np.int64),
                    "n_removed": pa.array(removed, pa.int64()),
                    "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )


def remove_repeated_passages(docs: DataFrame, window: int = 13, block: int = 7) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text (words joined by one space).

    A word goes when it lies in a window of ``window`` consecutive words that
    also starts in a document with a smaller ``doc_id``; windows are judged on
    the input.  Null and empty texts have no words and keep an empty text; texts
    shorter than a window lose nothing.  Rows that repeat a ``doc_id`` count as
    one document and do not remove each other's words; rows without a ``doc_id``
    are neither compared nor changed.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    if not 0 < 2 * block - 1 <= window:
        raise ValueError("every window must hold a whole block")
    texts = docs.select("doc_id", "text")
    known = texts.where(F.col("doc_id").isNotNull())
    # What each pass found is written down, so that its shuffles can go before the next one starts.
    folder = new_job_dir(docs.sparkSession, "passage_repeats")
    copies = stored(_copies(known), folder, "copies")
    blocks = known.mapInArrow(lambda b: _runs(b, block, block), "block long, doc_id long")
    index = blocks.groupBy("block").agg(F.min("doc_id").alias("smallest"))
    probes = known.mapInArrow(lambda b: _runs(b, block, 1), "block long, doc_id long")
    # The index has one row for each block, a seventh of the probes: hashing it spares sorting them.
    later = stored(probes.join(index.hint("shuffle_hash"), "block").where("doc_id > smallest").select("block", "doc_id"), folder, "later")
    earlier = blocks.join(later.select("block").distinct(), "block", "left_semi")
    hits = later.unionByName(earlier).groupBy("doc_id").agg(F.collect_set("block").alias("blocks"))
    hits = stored(hits.join(copies, "doc_id", "left_anti"), folder, "hits")
    probes = known.join(hits, "doc_id").mapInArrow(lambda b: _extended(b, window, block), "window long, doc_id long")
    repeats = (
        probes.join(_in_several(probes, "window"), "window")
        .where(F.col("doc_id") > F.col("smallest"))
        .groupBy("doc_id")
        .agg(F.collect_set("window").alias("windows"))
    )
    found = repeats.withColumn("copy", F.lit(False)).unionByName(copies.withColumns({"windows": F.array().cast("array<long>"), "copy": F.lit(True)}))
    found = stored(found, folder, "found")
    nameless = texts.where(F.col("doc_id").isNull()).withColumns({"windows": F.lit(None).cast("array<long>"), "copy": F.lit(False)})
    return (
        known.join(found, "doc_id", "left")
        .unionByName(nameless)
        .mapInArrow(lambda b: _removed(b, window), "doc_id long, n_words long, n_removed long, kept_text string")
    )


def _copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one holds: all their windows are repeated, so none needs a probe.

    An id that stands for several texts is left to the probes.
    """
    prints = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("print"))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = prints.groupBy("doc_id").agg(F.count("*").alias("n")).where("n = 1").select("doc_id")
    return prints.join(first, "print").where("doc_id > first").select("doc_id").join(single, "doc_id", "left_semi")


def _in_several(found: DataFrame, key: str) -> DataFrame:
    """Keys that at least two documents hold, with the smallest doc_id of each."""
    ends = found.groupBy(key).agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
    return ends.where("smallest < largest").select(key, "smallest")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 13-word passages of ``documents``: counts and the hash of what is kept, per document."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
