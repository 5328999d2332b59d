"""Fingerprints of texts as hash trees: equal roots mean equal texts, differing branches show where an edit is.

A text is cut into sections (ending with blank lines), a section into paragraphs
(lines), and a paragraph into pieces of about eight words, whose ends depend only on
the words there, so an edit moves no later cut.  Every node's hash covers those below
it, down to the last character.  The fingerprint writes the tree out:

    <root>/<section>.<paragraph>:<piece><piece>....<paragraph>:<piece>.../<section>...

The root has 32 hex digits, all other nodes have 6, enough to tell apart the parts of two texts.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE = re.compile(rb"[^\n]*\n|[^\n]+")
#: A word with the white space behind it; unbroken strings are cut after 64 bytes.
WORD = re.compile(rb"\S{1,64}\s*|\s+")
WORDS_PER_PIECE = 8
DIGITS = 6


class Paragraph(NamedTuple):
    hash: str
    pieces: tuple[str, ...]


class Section(NamedTuple):
    hash: str
    paragraphs: tuple[Paragraph, ...]


class Edit(NamedTuple):
    """Pieces ``first`` to ``last`` of a paragraph that the other text does not have; all count from 0."""

    section: int
    paragraph: int
    first: int
    last: int


def _digest(parts: list[bytes]) -> bytes:
    return blake2b(b"".join(parts), digest_size=16).digest()


def _name(digest: bytes) -> str:
    return digest.hex()[:DIGITS]


def text_pieces(line: bytes) -> list[bytes]:
    """A line's pieces; joined they give the line."""
    pieces, start = [], 0
    for word in WORD.finditer(line):
        if crc32(word[0]) % WORDS_PER_PIECE == 0:
            pieces.append(line[start : word.end()])
            start = word.end()
    return pieces + [line[start:]] if start < len(line) else pieces


def text_sections(text: bytes) -> list[list[bytes]]:
    """The lines of each section; blank lines end the section before them."""
    sections, blank = [], True
    for line in LINE.findall(text):
        if not sections or (blank and line.strip()):
            sections.append([])
        sections[-1].append(line)
        blank = not line.strip()
    return sections


def fingerprint(text: str | None) -> str:
    """The text's tree, written out; a missing text counts as empty."""
    roots, written = [], []
    for lines in text_sections((text or "").encode()):
        paragraphs, parts = [], []
        for line in lines:
            pieces = [_digest([piece]) for piece in text_pieces(line)]
            paragraphs.append(_digest(pieces))
            parts.append(f".{_name(paragraphs[-1])}:{''.join(map(_name, pieces))}")
        roots.append(_digest(paragraphs))
        written.append(f"/{_name(roots[-1])}{''.join(parts)}")
    return _digest(roots).hex() + "".join(written)


def read_tree(written: str) -> tuple[str, tuple[Section, ...]]:
    """The root and the sections of a fingerprint."""
    root, *sections = written.split("/")

    def paragraph(part: str) -> Paragraph:
        name, pieces = part.split(":")
        return Paragraph(name, tuple(pieces[i : i + DIGITS] for i in range(0, len(pieces), DIGITS)))

    return root, tuple(Section(s.split(".")[0], tuple(map(paragraph, s.split(".")[1:]))) for s in sections)


def likeness(one: str, other: str) -> float:
    """The share of pieces that two fingerprints have in common, 0 to 1; 1 exactly if the roots are equal.

    Texts that hold the same pieces in another order stay just below 1.
    """
    if one[:32] == other[:32]:
        return 1.0
    counts = [Counter(p for s in read_tree(w)[1] for g in s.paragraphs for p in g.pieces) for w in (one, other)]
    total = sum(map(Counter.total, counts))
    return min(2 * (counts[0] & counts[1]).total() / total, 1 - 1 / (total + 1)) if total else 0.0


def edited_places(old: str, new: str) -> list[Edit]:
    """Where the new text holds pieces that the old one lacks; equal branches are not looked into."""
    if old[:32] == new[:32]:
        return []
    before = read_tree(old)[1]
    sections = {s.hash for s in before}
    paragraphs = {p.hash for s in before for p in s.paragraphs}
    pieces = {x for s in before for p in s.paragraphs for x in p.pieces}
    edits = []
    for i, section in enumerate(read_tree(new)[1]):
        for j, paragraph in enumerate(section.paragraphs if section.hash not in sections else ()):
            if paragraph.hash in paragraphs:
                continue
            fresh = [piece not in pieces for piece in paragraph.pieces]
            for is_new, run in groupby(range(len(fresh)), fresh.__getitem__):
                if is_new:
                    places = list(run)
                    edits.append(Edit(i, j, places[0], places[-1]))
    return edits


def compare_texts(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Add the text's ``fingerprint``, and for each other column c ``c_fingerprint`` and ``c_likeness``.

    Missing texts count as empty, and two empty texts are equal.  Every row is judged by
    itself, so repeated rows and ids stay.  Added columns replace those of the same name.
    """
    kind = "fingerprint string, " + ", ".join(f"f{i} string, l{i} double" for i in range(len(others)))

    @F.pandas_udf(kind)
    def compared(texts: pd.DataFrame) -> pd.DataFrame:
        result = pd.DataFrame({"fingerprint": texts["text"].map(fingerprint).astype(object)})
        for i in range(len(others)):
            result[f"f{i}"] = texts[f"t{i}"].map(fingerprint).astype(object)
            result[f"l{i}"] = [likeness(a, b) for a, b in zip(result["fingerprint"], result[f"f{i}"])]
        return result

    names = {"text": text, **{f"t{i}": other for i, other in enumerate(others)}}
    texts = F.struct(*[F.col(column).cast("string").alias(name) for name, column in names.items()])
    added = {"fingerprint": F.col("__compared.fingerprint")}
    for i, other in enumerate(others):
        added |= {f"{other}_fingerprint": F.col(f"__compared.f{i}"), f"{other}_likeness": F.col(f"__compared.l{i}")}
    return rows.withColumn("__compared", compared(texts)).withColumns(added).drop("__compared")


def find_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Edits between two versions of a corpus, from their stored fingerprints (doc_id, fingerprint).

    One row for each stretch of new pieces: doc_id, section, paragraph, first, last.  Only
    documents of both versions whose roots differ are compared; a text that only lost
    pieces has no row.  Rows without an id are ignored.
    """

    @F.pandas_udf("array<struct<section: int, paragraph: int, first: int, last: int>>")
    def places(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([[edit._asdict() for edit in edited_places(a, b)] for a, b in zip(one, other)], dtype=object)

    both = old.select("doc_id", F.col("fingerprint").alias("old")).join(new.select("doc_id", F.col("fingerprint").alias("new")), "doc_id")
    changed = both.where(F.substring("old", 1, 32) != F.substring("new", 1, 32))
    return changed.select("doc_id", F.explode(places("old", "new")).alias("edit")).select("doc_id", "edit.*")
