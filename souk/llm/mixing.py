"""Interleaving sources to target weights with proportionate-fair (Pfair) scheduling.

Documents of a source are dealt into blocks.  In an ideal mix all sources flow at
once, each at its share of the weights, and when one runs dry the others go on with
their shares scaled up.  A block may not start before the ideal mix reaches it and is
due when the ideal mix has passed it; taking the released block with the earliest
deadline keeps every source within less than one block of its share at every point.

Each slot depends on those before it, so one task deals them out.  It sees the sources'
sizes only, holds one entry for each source, and passes the slots on as a table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents that are numbered together in one sort.
BUCKET_ROWS = 4_096
#: Slots that are passed on together.
BATCH_SLOTS = 65_536


def take_turns(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """(source, block) of each slot in turn, for sources that all have blocks and a weight.

    Time is counted in blocks per weight: a source's block i flows from i / weight to
    (i + 1) / weight, whichever other sources are left.
    """
    ends = sorted((n / w, k) for k, (n, w) in enumerate(zip(blocks, weights)))
    flowing = list(accumulate(weights[k] for _, k in reversed(ends)))[::-1]  # weight left before each end
    ended = passed = 0
    done = [0] * len(blocks)
    waiting = [(0.0, k) for k in range(len(blocks))]
    ready: list[tuple[float, int]] = []
    for slot in range(sum(blocks)):
        while ended < len(ends) - 1 and slot + 1 - passed > ends[ended][0] * flowing[ended]:
            passed += blocks[ends[ended][1]]
            ended += 1
        now = (slot + 1 - passed) / flowing[ended] * (1 - 1e-12)  # a start on the slot's very end is too late
        while waiting and (waiting[0][0] < now or not ready):
            k = heapq.heappop(waiting)[1]
            heapq.heappush(ready, ((done[k] + 1) / weights[k], k))
        k = heapq.heappop(ready)[1]
        yield k, done[k]
        done[k] += 1
        if done[k] < blocks[k]:
            heapq.heappush(waiting, (done[k] / weights[k], k))


def schedule(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """(source, block) of each slot in turn; sources without weight follow the others, in proportion to their size."""
    for some in ([k for k, w in enumerate(weights) if w > 0], [k for k, w in enumerate(weights) if w <= 0]):
        some = [k for k in some if blocks[k]]
        for k, block in take_turns([blocks[k] for k in some], [weights[k] if weights[k] > 0 else blocks[k] for k in some]):
            yield some[k], block


def _slots(sizes: DataFrame, weights: dict[str | None, float] | None, block: int) -> DataFrame:
    """The slot of each block, from a table of each source's key, name and number of documents."""

    def dealt_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["mix_source"], r["name"], r["n"]) for batch in batches for r in batch.to_pylist())
        shares = [n**0.5 if weights is None else float(weights.get(name, 0)) for _, name, n in rows]
        turns, slot = schedule([-(-n // block) for *_, n in rows], shares), 0
        while some := list(islice(turns, BATCH_SLOTS)):
            yield pa.record_batch(
                {
                    "mix_source": pa.array([rows[k][0] for k, _ in some], pa.string()),
                    "mix_block": pa.array([b for _, b in some], pa.int64()),
                    "mix_slot": pa.array(range(slot, slot + len(some)), pa.int64()),
                }
            )
            slot += len(some)

    return sizes.repartition(1).mapInArrow(dealt_out, "mix_source string, mix_block long, mix_slot long")


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, block: int = 16) -> DataFrame:
    """The documents with ``block``, ``slot`` and ``position``: their place in the mix.

    Sorting by ``position`` gives the interleaved order.  Every row stays, once.
    Within a source, documents come in an order drawn from a hash of ``doc_id``.
    Without ``weights`` a source's share follows the square root of its size, which
    lifts small sources.  Sources missing from ``weights`` come last.  A null
    source is a source of its own; null and repeated ids get places of their own.
    Positions are unique and leave gaps after a source's last, partly filled block.
    Columns of the same names are replaced.  An empty table stays empty.
    """
    sizes = docs.groupBy(F.col("source").cast("string").alias("name")).agg(F.count("*").alias("n"))
    key = lambda name: F.coalesce(F.concat(F.lit("="), name), F.lit(""))  # never null, so that it joins
    plan = _slots(sizes.select(key(F.col("name")).alias("mix_source"), "name", "n"), weights, block)

    buckets = max(1, -(-(sizes.agg(F.max("n")).first()[0] or 0) // BUCKET_ROWS))
    order = F.xxhash64(F.col("doc_id"))
    dealt = docs.withColumns({"mix_source": key(F.col("source").cast("string")), "mix_bucket": F.pmod(order, F.lit(buckets))})
    before = Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        dealt.groupBy("mix_source", "mix_bucket")
        .agg(F.count("*").alias("n"))
        .withColumn("mix_offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("mix_block", F.explode(F.sequence(F.floor(F.col("mix_offset") / block), F.floor((F.col("mix_offset") + F.col("n") - 1) / block))))
        .join(plan, ["mix_source", "mix_block"])
        .groupBy("mix_source", "mix_bucket")
        .agg(F.first("mix_offset").alias("mix_offset"), F.sort_array(F.collect_list("mix_slot")).alias("mix_slots"))
    )
    within = Window.partitionBy("mix_source", "mix_bucket").orderBy(order, "doc_id")
    first = F.floor(F.col("mix_offset") / block)
    return (
        dealt.withColumn("mix_row", F.row_number().over(within))
        .join(turns, ["mix_source", "mix_bucket"])
        .withColumn("mix_place", F.col("mix_offset") + F.col("mix_row") - 1)
        .withColumn("block", F.floor(F.col("mix_place") / block))
        .withColumn("slot", F.get("mix_slots", (F.col("block") - first).cast("int")))
        .withColumn("position", F.col("slot") * block + F.col("mix_place") % block)
        .drop("mix_source", "mix_bucket", "mix_offset", "mix_slots", "mix_row", "mix_place")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each of ``documents`` in a mix whose shares follow the square root of source sizes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "block", "slot", "position")
