"""Operational tables kept as plain Parquet with atomic multi-table commits.

Parquet folders cannot be updated in place, and overwriting a table that is
being read fails, so a store holds the source tables as a read-only base plus
a log of commits.  A commit is one folder holding one sub-folder per changed
table (rows to append, or a full replacement) and a small manifest written
last.  Readers only see commits whose manifest exists, so a commit that stops
midway is invisible and is simply written again under the same number.  A
table's current rows are its last replacement (or the base) plus every append
committed after it.  Each commit may carry a tag; a tag that is already
committed is never written twice, which makes replays harmless.

Many small commits are slow to read, so ``compact`` merges what was committed so far into
a snapshot of few large files.  A snapshot stands in the log where the last commit it
holds stood, so commits that arrive while it is written simply follow it.  The snapshot
comes with a digest of the log, which spares readers the manifests of older commits.
Nothing is deleted: readers that began earlier finish on the files they know.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.session import new_job_dir
from souk.sources.specs import SPECS, TableSpec
from souk.sources.tables import blank_to_null, read_rows

MANIFEST_SCHEMA = "seq bigint, tag string, table_name string, kind string, folder string"
#: A log digest names the last commit it covers, and its own number among the digests.
DIGEST_SCHEMA = MANIFEST_SCHEMA + ", upto bigint, number bigint"
ROWS_PER_FILE = 5_000_000


def conform(df: DataFrame, spec: TableSpec, *more: Column) -> DataFrame:
    """Rows with exactly the spec's columns and types, and ``more`` columns; omitted ones become null."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(n) if n in have else F.lit(None)).cast(t).alias(n)
            for n, t in spec.columns
        ],
        *more,
    )


def read_or_none(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet path (globs allowed), or None when nothing is there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        return df
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a job's table to a fresh working folder and return it as read back."""
    path = new_job_dir(frame.sparkSession, job)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class Change:
    """Rows appended to a table (``append``), or all its rows (``replace``, ``snapshot``).

    Once a snapshot holds them, appended rows are ``merged`` and others ``dropped``.
    """

    seq: int
    tag: str
    table_name: str
    kind: str
    folder: str


def later_commits(seq: int) -> str:
    """A glob for the folders of all commits after ``seq``: those with a larger digit behind an equal start."""
    digits = f"{seq:010d}"
    larger = [f"{digits[:i]}[{int(d) + 1}-9]{'?' * (9 - i)}" for i, d in enumerate(digits) if d != "9"]
    return "c{" + ",".join(larger) + "}"


class TableStore:
    """A base folder of source tables plus a log of committed changes under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None, specs: dict[str, TableSpec] = SPECS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self.specs = specs
        self._known: list[Change] | None = None

    def _digest(self) -> list:
        """The newest digest of the log; empty before the first compaction."""
        digests = read_or_none(self.spark, f"{self.root}/snapshots/*/digest", DIGEST_SCHEMA)
        newest = None if digests is None else digests.agg(F.max("number")).first()[0]
        return [] if newest is None else digests.where(F.col("number") == newest).collect()

    def changes(self) -> list[Change]:
        """Every committed change, in commit order (read from the log only).

        The list is read once and kept up to date by this object's own
        commits, assuming it is the store's only writer.
        """
        if self._known is None:
            digest = self._digest()
            upto = digest[0].upto if digest else 0
            manifests = read_or_none(self.spark, f"{self.root}/commits/{later_commits(upto)}/manifest", MANIFEST_SCHEMA)
            rows = digest + ([] if manifests is None else manifests.collect())
            known = [Change(r.seq, r.tag, r.table_name, r.kind, r.folder) for r in rows]
            self._known = sorted(known, key=lambda c: (c.seq, c.kind == "snapshot", c.table_name))
        return list(self._known)

    def committed_tags(self) -> set[str]:
        return {c.tag for c in self.changes()}

    def table(self, name: str) -> DataFrame:
        """Current rows of a table, empty strings as null."""
        return blank_to_null(self.rows(name))

    def rows(self, name: str) -> DataFrame:
        """Current rows of a table exactly as stored."""
        spec = self.specs[name]
        paths, whole = self.live_folders(name)
        stored = self.spark.read.schema(spec.schema).parquet(*paths) if paths else self.spark.createDataFrame([], spec.schema)
        if whole or not self.base_dir or name not in SPECS:
            return stored
        base = read_rows(self.spark, self.base_dir, spec)
        return base.unionByName(stored) if paths else base

    def live_folders(self, name: str) -> tuple[list[str], bool]:
        """The folders that hold a table's current rows, and whether those are all (else the base adds to them)."""
        changes = [c for c in self.changes() if c.table_name == name and c.kind in ("append", "replace", "snapshot")]
        resets = [i for i, c in enumerate(changes) if c.kind != "append"]
        live = changes[resets[-1] :] if resets else changes
        return [f"{self.root}/{c.folder}" for c in live], bool(resets)

    def last_replaced(self, name: str) -> int:
        """The newest commit that replaced all rows of a table; 0 when none did."""
        changes = [c for c in self.changes() if c.table_name == name and c.folder.startswith("commits/")]
        return max((c.seq for c in changes if c.kind in ("replace", "dropped")), default=0)

    def appended(self, name: str, tag: str | None = None, after: int = 0) -> DataFrame:
        """Rows that commits after ``after`` appended to a table (all, or the one with ``tag``), base rows excluded.

        Also reads commits that a snapshot has merged.
        """
        spec = self.specs[name]
        paths = [
            f"{self.root}/{c.folder}"
            for c in self.changes()
            if c.table_name == name and c.seq > after and c.kind in ("append", "merged") and (tag is None or c.tag == tag)
        ]
        if not paths:
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(*paths)

    def commit(self, changes: dict[str, tuple[str, DataFrame]], tag: str) -> int | None:
        """Write changes {table: (kind, rows)} as one commit; None when the tag is already committed.

        Kinds are ``append`` and ``replace``.  The manifest is written last.
        """
        if tag in self.committed_tags():
            return None
        seq = self._next_seq()
        for name, (kind, rows) in changes.items():
            if kind not in ("append", "replace"):
                raise ValueError(f"unknown change kind {kind!r}")
            conform(rows, self.specs[name]).write.mode("overwrite").parquet(f"{self.root}/commits/c{seq:010d}/{name}")
        self._log(seq, [Change(seq, tag, name, kind, f"commits/c{seq:010d}/{name}") for name, (kind, _) in changes.items()])
        return seq

    def append_in_steps(self, name: str, rows: DataFrame, step: str, tag: str) -> int:
        """Append rows as one commit for each value of the column ``step`` (such as a date), in rising order; returns their number.

        All are written in one pass and become visible together, as for loading a history.
        """
        first = self._next_seq()
        folder = f"commits/c{first:010d}/{name}"
        stepped = conform(rows, self.specs[name], F.col(step).cast("string").alias("__step")).repartition("__step")
        stepped.write.mode("overwrite").partitionBy("__step").parquet(f"{self.root}/{folder}")
        steps = rows.select(F.col(step).alias("step"), F.col(step).cast("string").alias("text")).distinct().orderBy("step").collect()
        label = lambda text: "__HIVE_DEFAULT_PARTITION__" if text is None else text
        changes = [Change(first + i, f"{tag}-{s.text}", name, "append", f"{folder}/__step={label(s.text)}") for i, s in enumerate(steps)]
        if changes:
            self._log(changes[-1].seq, changes)
        return len(changes)

    def _next_seq(self) -> int:
        return max((c.seq for c in self.changes()), default=0) + 1

    def _log(self, seq: int, changes: list[Change]) -> None:
        """Publish changes by the manifest of commit ``seq``."""
        manifest = self.spark.createDataFrame([astuple(c) for c in changes], MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/c{seq:010d}/manifest")
        self._known = None

    def compact(self, names: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Merge each table's commits into one snapshot; returns (table_name, commits, row_count, files).

        ``commits`` is the number of commits merged, ``files`` how many data files the whole
        table then has.  Readers switch to the snapshots when their digest is written, all at
        once; a run that stops before leaves files that nobody reads.  Tables of a base folder
        are copied into their snapshot.
        """
        self._known = None
        changes, digest = self.changes(), self._digest()
        upto = max((c.seq for c in changes), default=0)
        folder = f"snapshots/u{upto:010d}-{uuid.uuid4().hex}"
        merged, results = [c for c in changes if c.table_name not in names], []
        for name in names:
            rows = self.rows(name)
            files = -(-rows.count() // rows_per_file) or 1
            rows.repartition(files).write.parquet(f"{self.root}/{folder}/{name}")
            own = [c for c in changes if c.table_name == name]
            merged += [replace(c, kind="merged") if c.kind in ("append", "merged") else replace(c, kind="dropped") for c in own]
            merged.append(Change(upto, f"snapshot-{upto}", name, "snapshot", f"{folder}/{name}"))
            results.append((name, len([c for c in own if c.kind in ("append", "replace")])))
        number = digest[0].number + 1 if digest else 1
        log = self.spark.createDataFrame([(*astuple(c), upto, number) for c in merged], DIGEST_SCHEMA)
        log.coalesce(1).write.parquet(f"{self.root}/{folder}/digest")
        self._known = None
        sizes = [(name, commits, self.rows(name).count(), len(self.rows(name).inputFiles())) for name, commits in results]
        return self.spark.createDataFrame(sizes, "table_name string, commits bigint, row_count bigint, files bigint")


class RefusedDelete(Exception):
    """A delete that would leave child rows pointing at removed parent rows."""


def delete_rows(
    store: TableStore,
    name: str,
    tag: str,
    predicate=None,
    matching: tuple[str, DataFrame] | None = None,
) -> tuple[int, int]:
    """Delete the rows of ``name`` that match, as one replacement commit; returns (deleted, remaining).

    Rows match the ``predicate`` column (a null result does not match), or
    have their ``matching[0]`` column among the values of the one-column
    frame ``matching[1]``; with neither, every row matches.  The delete is
    refused, and nothing changes, while a row of a child table still points
    at a parent key that would disappear.
    """
    current = store.rows(name)
    if matching is not None:
        col, values = matching
        ids = values.select(F.col(values.columns[0]).alias("__v")).distinct()
        doomed = current.join(ids, F.col(col) == F.col("__v"), "left_semi")
        kept = current.join(ids, F.col(col) == F.col("__v"), "left_anti")
    elif predicate is not None:
        hit = F.coalesce(predicate, F.lit(False))
        doomed, kept = current.where(hit), current.where(~hit)
    else:
        doomed, kept = current, current.limit(0)
    for child, spec in store.specs.items():
        for col, parent, parent_col in spec.references:
            if parent != name:
                continue
            vanishing = (
                doomed.select(F.col(parent_col).alias("__p"))
                .distinct()
                .join(kept.select(F.col(parent_col).alias("__p")), "__p", "left_anti")
            )
            blocked = (
                store.table(child)
                .join(vanishing, F.col(col) == F.col("__p"), "left_semi")
                .limit(1)
                .count()
            )
            if blocked:
                raise RefusedDelete(f"{child}.{col} still points at rows of {name} being deleted")
    before = current.count()
    store.commit({name: ("replace", kept)}, tag)
    remaining = store.table(name).count()
    return before - remaining, remaining


def append_rows(store: TableStore, name: str, rows: DataFrame, as_of: str, tag: str) -> DataFrame:
    """Append rows that name only some columns; returns them as stored.

    Omitted audit times become ``as_of``; every other omitted column is null.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    filled = rows
    for c in ("created_at", "updated_at"):
        if c not in rows.columns:
            filled = filled.withColumn(c, t)
    store.commit({name: ("append", filled)}, tag)
    return store.appended(name, tag)
