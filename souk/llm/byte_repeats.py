"""Removal of byte strings that occur more than once in a corpus, by a depth-limited radix sort of its suffixes.

Only whether two suffixes agree through their first ``length`` bytes matters,
so suffixes are never ordered beyond that depth and never moved as text.  They
are split in passes over ever finer digits, and a group of one drops out:

1. the anchor block that a window of ``length`` bytes contains (neighbouring
   windows share theirs and stay together as one run, so a pass over the corpus
   shuffles about one row for each eighty bytes);
2. for runs that share an anchor but are not equal throughout, the bytes common
   to each stretch of up to ``length // STRETCHES`` of their windows;
3. the single windows of the stretches that remain, at the edges of repeats.

Runs and stretches that are equal throughout are settled at once.  Groups that
are still together after the last digit are exactly the repeated windows.
Digits are 64-bit hashes.  Aggregations combine map-side and joins can be split
by adaptive execution, so a string that a third of all documents hold does not
gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.arrays import Anchors, Slice, Spans, anchors, covered, listed, mix, stretched, text_slices
from souk.llm.components import stored
from souk.session import new_job_dir


STRETCHES = 12


class Pieces(NamedTuple):
    """Neighbouring windows: hashes of what all of them share and of everything, first and last start, text row."""

    keys: np.ndarray
    whole: np.ndarray
    first: np.ndarray
    last: np.ndarray
    rows: np.ndarray


def _runs(spans: Spans, found: Anchors, length: int) -> Pieces:
    whole = mix(spans.hashes(found.first, found.last + length) ^ mix(found.hashes))
    return Pieces(found.hashes, whole, found.first, found.last, found.rows)


def _stretches(spans: Spans, found: Anchors, length: int) -> Pieces:
    """Runs cut by their windows' distance from the anchor, which is the same for equal windows."""
    step = max(1, length // STRETCHES)
    low, high = (found.places - found.last) // step, (found.places - found.first) // step
    cut = stretched(low, high)
    anchor, first, last, rows, places = (np.repeat(x, high - low + 1) for x in found)
    inner = places - cut * step  # the last start that a window of the stretch can have
    first, last = np.maximum(first, inner - step + 1), np.minimum(last, inner)
    keys = mix(spans.hashes(inner, inner - step + 1 + length) ^ mix(anchor + cut.astype(np.uint64)))
    whole = mix(spans.hashes(first, last + length) ^ mix(keys + (places - first).astype(np.uint64)))
    return Pieces(keys, whole, first, last, rows)


def _chosen(found: Anchors, places: np.ndarray) -> Anchors:
    return Anchors(*(x[places] for x in found))


def _open(pieces: Pieces, batch: pa.RecordBatch, part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Places of the listed pieces, and how often each is known to occur: once, or twice and more."""
    single, shared = (
        np.flatnonzero(listed(pieces.rows, pieces.whole, batch.column(c), part.first, len(part.offsets) - 1))
        for c in ("single", "shared")
    )
    shared = shared[np.unique(pieces.whole[shared], return_index=True)[1]]  # one place stands for all
    return np.r_[single, shared], np.repeat([1, 2], [len(single), len(shared)])


def _piece_rows(pieces: Pieces, times: np.ndarray, batch: pa.RecordBatch, part: Slice) -> pa.RecordBatch:
    ids = batch.column("doc_id").take(pa.array(pieces.rows + part.first))
    return pa.record_batch({"key": pieces.keys.view(np.int64), "piece": pieces.whole.view(np.int64), "doc_id": ids, "times": times})


def _first_digits(batches: Iterator[pa.RecordBatch], length: int, block: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            spans = Spans(part.data)
            runs = _runs(spans, anchors(spans, part.offsets, length, block), length)
            yield _piece_rows(runs, np.ones(len(runs.rows), np.int64), batch, part)


def _second_digits(batches: Iterator[pa.RecordBatch], length: int, block: int) -> Iterator[pa.RecordBatch]:
    """The stretches of the listed runs."""
    for batch in batches:
        for part in text_slices(batch.column("text")):
            spans = Spans(part.data)
            found = anchors(spans, part.offsets, length, block)
            places, times = _open(_runs(spans, found, length), batch, part)
            for n in (1, 2):
                stretches = _stretches(spans, _chosen(found, places[times == n]), length)
                yield _piece_rows(stretches, np.full(len(stretches.rows), n, np.int64), batch, part)


def _last_digits(batches: Iterator[pa.RecordBatch], length: int, block: int) -> Iterator[pa.RecordBatch]:
    """The windows of the listed stretches."""
    for batch in batches:
        for part in text_slices(batch.column("text")):
            spans = Spans(part.data)
            stretches = _stretches(spans, anchors(spans, part.offsets, length, block), length)
            places, times = _open(stretches, batch, part)
            first, last = stretches.first[places], stretches.last[places]
            starts, sizes = stretched(first, last), last - first + 1
            ids = batch.column("doc_id").take(pa.array(np.repeat(stretches.rows[places], sizes) + part.first))
            windows = spans.hashes(starts, starts + length).view(np.int64)
            yield pa.record_batch({"piece": windows, "doc_id": ids, "times": np.repeat(times, sizes)})


def _repeated(part: Slice, batch: pa.RecordBatch, length: int, block: int) -> np.ndarray:
    """Which bytes of the slice lie in a repeated run, stretch or window."""
    count = len(part.offsets) - 1
    spans = Spans(part.data)
    found = anchors(spans, part.offsets, length, block)
    runs = _runs(spans, found, length)
    hit = listed(runs.rows, runs.whole, batch.column("pieces"), part.first, count)
    edges = np.asarray(batch.column("windows").slice(part.first, count).value_lengths().fill_null(0)) > 0
    rest = _stretches(spans, _chosen(found, ~hit), length)
    equal = listed(rest.rows, rest.whole, batch.column("pieces"), part.first, count)
    left = ~equal & edges[rest.rows]
    starts = stretched(rest.first[left], rest.last[left])
    rows = np.repeat(rest.rows[left], rest.last[left] - rest.first[left] + 1)
    single = starts[listed(rows, spans.hashes(starts, starts + length), batch.column("windows"), part.first, count)]
    first = np.r_[runs.first[hit], rest.first[equal], single]
    return covered(len(part.data), first, np.r_[runs.last[hit], rest.last[equal], single] + length)


def _removed(batches: Iterator[pa.RecordBatch], length: int, block: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            count = len(part.offsets) - 1
            some = batch.column("pieces").slice(part.first, count).null_count < count
            gone = _repeated(part, batch, length, block) if some else np.zeros(len(part.data), bool)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = part.offsets[part.offsets < len(gone)]
            begins[inner] = gone[inner]
            per_text = [np.diff(np.r_[0, np.cumsum(x)][part.offsets]).astype(np.int64) for x in (gone, begins)]
            kept_bounds = np.r_[0, np.cumsum(~gone)][part.offsets].astype(np.int64)
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), count, [None, pa.py_buffer(kept_bounds.tobytes()), pa.py_buffer(part.data[~gone].tobytes())]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(part.first, count),
                    "n_bytes": np.diff(part.offsets).astype(np.int64),
                    "n_removed": per_text[0],
                    "n_spans": per_text[1],
                    "kept": kept.cast(pa.binary()),
                }
            )


def _split(pieces: DataFrame, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Group pieces by key, then as a whole.

    Returns the settled ones (piece, doc_id), which occur elsewhere throughout, and
    for each document those to split further: ``single`` ones and one place of each
    ``shared`` one.
    """
    groups = (
        pieces.groupBy("key")
        .agg(F.sum("times").alias("n"), F.min("times").alias("least"), F.min("piece").alias("low"), F.max("piece").alias("high"))
        .where("n > 1 and least = 1")
        .select("key", (F.col("low") < F.col("high")).alias("mixed"))
    )
    left = stored(pieces.join(groups, "key").select("piece", "doc_id", "times", "mixed"), folder, name)
    alike = left.groupBy("piece").agg(F.sum("times").alias("n"), F.min("doc_id").alias("doc_id"), F.bool_or("mixed").alias("mixed"))
    settled = left.where("times = 1").join(alike.where("n > 1").select("piece"), "piece").select("piece", "doc_id")
    unsettled = (
        alike.where("mixed")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("n") == 1, F.col("piece"))).alias("single"),
            F.collect_list(F.when(F.col("n") > 1, F.col("piece"))).alias("shared"),
        )
    )
    return settled, unsettled


def remove_repeated_bytes(docs: DataFrame, length: int = 200, block: int = 40) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and kept (binary).

    A byte of a text's UTF-8 form goes when it lies in a string of ``length``
    bytes that also starts anywhere else in the corpus, the same document
    included.  Matches never cross documents, overlapping occurrences count, and
    strings are judged on the input.  Every occurrence goes, the first too.
    Null texts are empty; texts shorter than ``length`` are kept whole.  Rows that
    repeat a ``doc_id`` are separate texts, so copies remove each other; rows
    without a ``doc_id`` are neither compared nor changed.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    if not 0 < block <= length:
        raise ValueError("a block must fit into the length")
    texts = docs.select("doc_id", "text")
    known = texts.where(F.col("doc_id").isNotNull())
    folder = new_job_dir(docs.sparkSession, "byte_repeats")
    piece = "key long, piece long, doc_id long, times long"
    runs = known.mapInArrow(lambda b: _first_digits(b, length, block), piece)
    equal_runs, open_runs = _split(runs, folder, "runs")
    stretches = known.join(open_runs, "doc_id").mapInArrow(lambda b: _second_digits(b, length, block), piece)
    equal_stretches, open_stretches = _split(stored(stretches, folder, "stretches"), folder, "open_stretches")
    windows = stored(
        known.join(open_stretches, "doc_id").mapInArrow(
            lambda b: _last_digits(b, length, block), "piece long, doc_id long, times long"
        ),
        folder,
        "windows",
    )
    repeated = windows.groupBy("piece").agg(F.sum("times").alias("n"), F.min("times").alias("least")).where("n > 1 and least = 1")
    equal_windows = windows.where("times = 1").join(repeated.select("piece"), "piece").select("piece", "doc_id")
    found = (
        equal_runs.unionByName(equal_stretches)
        .withColumn("edge", F.lit(False))
        .unionByName(equal_windows.withColumn("edge", F.lit(True)))
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~F.col("edge"), F.col("piece"))).alias("pieces"),
            F.collect_set(F.when(F.col("edge"), F.col("piece"))).alias("windows"),
        )
    )
    # Rows without an id are added here, so that all joins read the same shuffled texts.
    none = F.lit(None).cast("array<long>")
    nameless = texts.where(F.col("doc_id").isNull()).withColumns({"pieces": none, "windows": none})
    return (
        known.join(found, "doc_id", "left")
        .unionByName(nameless)
        .mapInArrow(
            lambda b: _removed(b, length, block), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
        )
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 200-byte strings of ``documents``: counts and the hash of what is kept, per document."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
