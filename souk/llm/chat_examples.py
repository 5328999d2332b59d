"""Chat training examples: one for each assistant reply, with all earlier turns as its context.

A turn is written as ``### role: text </turn>`` and a line break.  A backslash goes
before every backslash and control string inside a text, so no text can open or
close a turn, and taking the backslashes out gives back exactly what went in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", " </turn>\n"
CONTROL = re.compile(r"\\|###|</turn>")
HEAD = re.compile(r"### ((?:\\.|[^\\:])*): ", re.DOTALL)
#: Characters of examples that are handed on together.
BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for piece in text.split(CLOSE)[:-1]:
        head = HEAD.match(piece)
        turns.append((unescape(head[1]), unescape(piece[head.end() :])))
    return turns


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "example", "text", "loss_start", "loss_end", "last"]
    kinds = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]))
    rows, size = [], 0
    for batch in batches:
        for conv_id, turns in zip(batch.column(0), batch.column(1)):
            context, turns, example = "", turns.as_py(), 0
            for place, turn in enumerate(turns):
                role, final = turn["role"] or "", place == len(turns) - 1
                context += f"{OPEN}{escape(role).replace(':', chr(92) + ':')}: "
                start = len(context)
                context += escape(turn["text"] or "")
                end = len(context)
                context += CLOSE
                if role == "assistant" or final:
                    rows.append((conv_id.as_py(), example, context, start if role == "assistant" else end, end, final))
                    example, size = example + 1, size + len(context)
                if size >= BATCH_CHARS:
                    yield pa.record_batch([*map(list, zip(*rows))], schema=kinds)
                    rows, size = [], 0
    if rows:
        yield pa.record_batch([*map(list, zip(*rows))], schema=kinds)


def expand_replies(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, example, text, loss_start, loss_end and last.

    ``text`` runs from the conversation's first turn to the reply, and only the
    characters from ``loss_start`` to ``loss_end`` (code points) are to be learned.
    A conversation that ends in another role gets a last example with nothing to
    learn, so that no turn is lost.  Turns come by ``turn``; ties by role and text,
    repeated rows are repeated turns, and a null turn comes first.  Null texts and
    roles are empty.  Rows without a ``conv_id`` form one conversation.  Other
    columns are ignored, and an empty table gives no examples.  Since every reply
    repeats its context, output grows with the square of a conversation's turns;
    memory only holds one conversation and a batch of examples.
    """
    turn = F.struct("turn", "role", "text")
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(
        _examples, "conv_id long, example long, text string, loss_start long, loss_end long, last boolean"
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        whole = [parse(t) if last else [] for t, last in zip(texts, batch.column("last").to_pylist())]
        bounds = zip(texts, batch.column("loss_start").to_pylist(), batch.column("loss_end").to_pylist())
        yield pa.record_batch(
            {
                "conv_id": batch.column("conv_id"),
                "example": batch.column("example"),
                "n_turns": pa.array(map(len, whole), pa.int64()),
                "turns": pa.array(("".join(f"{role}\n{text}\n" for role, text in t) for t in whole), pa.string()),
                "learned": pa.array((unescape(t[a:b]) for t, a, b in bounds), pa.string()),
                "chars": pa.array(map(len, texts), pa.int64()),
            }
        )


def examples_report(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their text: turns and what is learned."""
    read = expand_replies(turns).mapInArrow(
        _read, "conv_id long, example long, n_turns long, turns string, learned string, chars long"
    )
    learned = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "learned"))), lambda x: x["learned"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.array_join(F.collect_list("turns"), "").alias("turns"),
            learned.alias("learned"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2("turns", 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
