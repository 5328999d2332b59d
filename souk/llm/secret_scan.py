"""Secrets in text: known forms, and strings that a battery of randomness tests singles out.

A long unbroken string is taken for a random secret when

* its encoding is inferred from its letters and digits, as the smallest alphabet that
  holds them, and none of three tests speaks against uniform draws from it:
  chi-squared on the characters, a runs test and a serial correlation test.  Padding,
  separators and the two signs of base64 are left out of these tests, since the
  letters and digits of a random string are uniform without them; and
* ordinary writing hardly ever yields it: its likelihood under the corpus's own
  letter pairs, over that of uniform draws, bounds the chance of so random a
  string in ordinary text (Markov's inequality), which makes it a valid p-value.

Those p-values pass Benjamini-Hochberg control of the false discovery rate for
each class of lengths, since short strings carry less evidence than long ones.
The letter pairs and the p-value counts are tables of fixed size, summed over all
documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.arrays import covered, text_slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
HINTS = (b"passw", b"secret", b"token", b"api")
SHORTEST = 20
#: Letters and digits of the encodings, smallest first.
ALPHABETS = [
    b"0123456789abcdef",
    b"0123456789ABCDEF",
    b"abcdefghijklmnopqrstuvwxyz234567",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    b"0123456789abcdefghijklmnopqrstuvwxyz",
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
]
SIGNS = b"+/-_="
TOKEN = np.zeros(256, bool)
TOKEN[list(ALPHABETS[-1] + SIGNS)] = True
#: Lengths from which a new class begins, and the finest step of a p-value's negative decimal logarithm.
LENGTHS = (SHORTEST, 32, 48, 96)
STEPS, PER_TEN = 200, 4


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other one within a text, over a task's texts."""
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for part in text_slices(batch.column("text")):
            inner = np.ones(len(part.data), bool)
            inner[part.offsets[part.offsets < len(part.data)]] = False  # the first byte of a text follows none
            after = np.flatnonzero(inner)
            counts += np.bincount(part.data[after - 1].astype(np.int64) * 256 + part.data[after], minlength=1 << 16)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"pair": used, "n": counts[used]})


def _long_strings(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start and end of each unbroken string of encoding characters of at least ``SHORTEST`` bytes.

    ``bounds`` are the places where one text ends and the next begins; no string crosses them.
    """
    inside = np.r_[False, TOKEN[data], False]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    cuts = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    strings = np.stack([np.sort(np.r_[starts, cuts]), np.sort(np.r_[ends, cuts])], axis=1)
    return strings[strings[:, 1] - strings[:, 0] >= SHORTEST]


def looks_uniform(string: bytes, alphabet: bytes, level: float = 0.001) -> bool:
    """Do none of the three tests reject uniform draws from the alphabet at ``level`` in all?"""
    n, size = len(string), len(alphabet)
    places = np.array([alphabet.index(c) for c in string])
    spread = float(((np.bincount(places, minlength=size) - n / size) ** 2).sum() * size / n)
    freedom = size - 1  # Wilson and Hilferty's normal approximation of chi-squared
    scores = [((spread / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom))]
    high = places >= size / 2
    above = int(high.sum())
    if not 0 < above < n:
        return False
    expected = 1 + 2 * above * (n - above) / n
    deviation = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    scores.append(abs(1 + int((high[1:] != high[:-1]).sum()) - expected) / deviation)
    centred = places - places.mean()
    scores.append(abs(float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) + 1 / n) * math.sqrt(n))
    chances = [math.erfc(z / math.sqrt(2)) / (2 if k == 0 else 1) for k, z in enumerate(scores)]
    return min(chances) * len(chances) >= level


def evidence(string: bytes, pairs: np.ndarray) -> int:
    """The p-value's negative decimal logarithm in steps of 1 / ``PER_TEN``; 0 for strings that are not random.

    ``pairs`` holds the decimal logarithm of each byte's chance to follow another.
    Strings of one kind of character, such as words or numbers, are no secrets.
    """
    string = string.rstrip(b"=")
    letters = string.translate(None, SIGNS)
    characters = set(letters)
    if not (characters & set(b"0123456789") and characters - set(b"0123456789")):
        return 0
    alphabet = next(a for a in ALPHABETS if characters <= set(a))
    size = len(alphabet) + len(set(string) - characters)
    codes = np.frombuffer(string, np.uint8).astype(np.int64)
    ratio = -len(string) * math.log10(size) - float(pairs[codes[:-1] * 256 + codes[1:]].sum())
    if ratio <= 0 or not looks_uniform(letters, alphabet):
        return 0
    return min(STEPS - 1, int(ratio * PER_TEN))


def _length_class(length: int) -> int:
    return sum(length >= x for x in LENGTHS) - 1


def _evidence_counts(batches: Iterator[pa.RecordBatch], pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(LENGTHS) * STEPS, np.int64)
    for batch in batches:
        for part in text_slices(batch.column("text")):
            text = part.data.tobytes()
            for start, end in _long_strings(part.data, part.offsets).tolist():
                counts[_length_class(end - start) * STEPS + evidence(text[start:end], pairs)] += 1
    used = np.flatnonzero(counts)
    yield pa.record_batch({"step": used, "n": counts[used]})


def discovery_limits(counts: np.ndarray, rate: float) -> list[int]:
    """For each class of lengths the weakest evidence that keeps the false discovery rate, Benjamini-Hochberg."""
    limits = []
    for own in counts.reshape(len(LENGTHS), STEPS):
        found = np.cumsum(own[::-1])[::-1]
        good = [s for s in range(1, STEPS) if found[s] and own.sum() * 10 ** (-s / PER_TEN) <= rate * found[s]]
        limits.append(min(good, default=STEPS))
    return limits


def secret_spans(text: bytes, random: Callable[[bytes], bool]) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every secret, in code points, ordered; ``random`` judges long strings."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in HINTS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    strings = _long_strings(np.frombuffer(text, np.uint8), np.zeros(0, np.int64))
    if len(strings):
        found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
        known = np.array([(a, b) for a, b, _ in found], np.int64).reshape(-1, 2)
        known_before = np.r_[0, np.cumsum(covered(len(text), known[:, 0], known[:, 1]))]
        free = known_before[strings[:, 1]] == known_before[strings[:, 0]]
        found += [(start, end, 3) for start, end in strings[free].tolist() if random(text[start:end])]
    if not found or text.isascii():
        return sorted(found, key=lambda s: (s[0], s[2]))
    points = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    return sorted(((int(points[a]), int(points[b]), k) for a, b, k in found), key=lambda s: (s[0], s[2]))


def _judge(docs: DataFrame, rate: float) -> Callable[[bytes], bool]:
    """Fit the letter pairs and the discovery limits on all documents."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    table = texts.mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(1 << 16)
    counts[table.column("pair").to_numpy()] += table.column("n").to_numpy()
    pairs = np.log10(counts / counts.reshape(256, 256).sum(1).repeat(256))
    steps = texts.mapInArrow(lambda b: _evidence_counts(b, pairs), "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(LENGTHS) * STEPS, np.int64)
    found[steps.column("step").to_numpy()] = steps.column("n").to_numpy()
    limits = discovery_limits(found, rate)
    return lambda string: evidence(string, pairs) >= limits[_length_class(len(string))]


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (kind, start, end) by start, then kind.

    Places are code points, ends exclusive.  ``assign``, ``access`` and ``hex`` are
    known forms; ``random`` adds strings found by the tests where no known form
    overlaps them, with ``rate`` as the expected share of false ones among them.  Null
    and empty texts have no spans, repeated rows are scanned one by one, other
    columns are ignored, and an empty table gives an empty result.
    """
    judge = _judge(docs, rate)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in secret_spans(t.encode() if t else b"", judge)]
                for t in batch.column("text").to_pylist()
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, rate: float = 0.01, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``mark``; every row and column stays."""
    judge = _judge(docs, rate)

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(lambda t: _without_secrets(t, judge, mark), na_action="ignore")

    return docs.withColumn("text", redacted(F.col("text").cast("string")))


def _without_secrets(text: str, judge: Callable[[bytes], bool], mark: str) -> str:
    pieces, done = [], 0
    for start, end, _ in secret_spans(text.encode(), judge):
        if end > done:
            pieces += [text[done:start], mark] if start >= done else []
            done = end
    return "".join(pieces) + text[done:]


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each of ``documents``: counts of the known forms, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
