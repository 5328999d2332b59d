"""Finding benchmark passages in training documents by winnowing.

A document keeps the smallest hash of five words in each sliding stretch of six
such hashes.  Documents and benchmark items that share ten consecutive words
share such a fingerprint, so a join on fingerprints misses none of them.  The hits
are then extended: documents with a hit are compared with the items word for word.
Items of fewer than ten words match as a whole.  Everything is built-in column
functions; the benchmark's side is small, so that Spark usually broadcasts it
after looking at its size, and otherwise shuffles fingerprints, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.word_columns import LOWER, UPPER, paired, split_words

WINDOW = 10
#: Everything in ASCII but digits and letters separates words.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def item_words(text: Column) -> Column:
    """The words that documents and items are compared by: A-Z folded, other characters as they are."""
    return split_words(F.translate(text, UPPER, LOWER), SEPARATORS)


def _runs(frame: DataFrame, source: str, sizes: list[int], combine, prefix: str) -> DataFrame:
    """Add ``<prefix><size>``: all runs of that many elements of array ``source``, each combined into one value."""
    frame = frame.withColumn(f"{prefix}1", F.col(source))
    for half in (1, 2, 4):
        if any(2 * half <= size for size in sizes):
            frame = frame.withColumn(f"{prefix}{2 * half}", paired(f"{prefix}{half}", f"{prefix}{half}", half, combine))
    for size in sizes:
        done = 1 << (size.bit_length() - 1)
        part = f"{prefix}{done}"
        for more in [bit for bit in (4, 2, 1) if bit < done and size & bit]:
            name = f"{prefix}{size}" if done + more == size else f"{part}_{more}"
            frame = frame.withColumn(name, paired(part, f"{prefix}{more}", done, combine))
            part, done = name, done + more
    return frame


def _fingerprints(frame: DataFrame, short: list[int]) -> DataFrame:
    """Add ``prints``: the winnowed hashes, and every run of each of the ``short`` sizes."""
    frame = frame.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    frame = _runs(frame, "hashes", sorted({5, *short}), lambda x, y: F.xxhash64(x, y), "h")
    for old, new, shift in (("h5", "low2", 1), ("low2", "low4", 2)):
        frame = frame.withColumn(new, paired(old, old, shift, lambda x, y: F.least(x, y)))
    frame = frame.withColumn("prints", F.array_distinct(paired("low4", "low2", 4, lambda x, y: F.least(x, y))))
    for size in short:
        frame = frame.withColumn("prints", F.concat("prints", f"h{size}"))
    return frame


def _spaced(x: Column, y: Column) -> Column:
    return F.concat(x, F.lit(" "), y)


def _places(size: int) -> Column:
    """Every run of ``size`` words with its first word's number."""
    return F.transform(f"w{size}", lambda w, i: F.struct(w.alias("window"), i.alias("start"), F.lit(size).alias("size")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document holds ten consecutive words of an item: doc_id, item_id, start, size.

    ``start`` counts the document's words from 0.  An item of fewer than ten words
    is found as a whole.  Null and empty texts have no words on either side.  Rows
    that repeat a ``doc_id`` are judged together, repeated items change nothing,
    rows without a ``doc_id`` are left out, and empty tables give no places.
    """
    items = benchmark.select(F.col("item_id").alias("item_id"), item_words(F.col("text")).alias("words")).where("size(words) > 0")
    # explode_outer below: before an inner explode Spark would filter on the array's size, and repeat its whole expression there.
    short = sorted(r.n for r in items.select(F.size("words").alias("n")).where(f"n < {WINDOW}").distinct().collect())
    texts = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text")).where("doc_id is not null")

    whole = F.size("words") < WINDOW
    marked = _fingerprints(items, short)
    own = F.coalesce(*[F.when(F.size("words") == size, F.col(f"h{size}")) for size in short], F.col("prints"))
    known = marked.select(F.explode_outer(own).alias("print")).distinct()
    hits = (
        _fingerprints(texts.select("doc_id", item_words(F.col("text")).alias("words")), short)
        .select("doc_id", F.explode_outer("prints").alias("print"))
        .join(known, "print", "left_semi")
        .select("doc_id")
        .distinct()
    )

    sizes = [*short, WINDOW]
    places = F.explode_outer(F.concat(*map(_places, sizes)))
    windows = _runs(items, "words", sizes, _spaced, "w").select("item_id", whole.alias("whole"), F.size("words").alias("n"), places.alias("p"))
    windows = windows.where(f"p.size = if(whole, n, {WINDOW})").select("item_id", "p.window", "p.size").distinct()
    found = _runs(texts.join(hits, "doc_id").select("doc_id", item_words(F.col("text")).alias("words")), "words", sizes, _spaced, "w")
    return (
        found.select("doc_id", places.alias("p"))
        .select("doc_id", "p.*")
        .join(windows, ["window", "size"])
        .select("doc_id", "item_id", "start", "size")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each of ``documents`` inside passages of ``benchmark``, and the items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    places = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    words = (
        places.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("word"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_hit"))
    )
    items = places.groupBy("doc_id").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    hit, listed = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", F.size(item_words(F.col("text"))).cast("long").alias("n_words"))
        .join(words.join(items, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            hit.alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.array_sort(listed), ","), 256).alias("items_sha256"),
            (hit > 0).alias("contaminated"),
        )
    )
