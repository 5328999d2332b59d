"""Spelling variants: words that differ from a commoner word by one letter, and the word they stand for.

Every word is marked with an end sign and rotated, so that each of its places comes
last once.  Two words that differ in one letter then have rotations that agree up to
the last character, and a word that lacks a letter is itself the part they share.
Sorting the rotations by that shared part brings all such words together, in groups
that hold at most one word for each letter of the alphabet and the shorter word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.components import stored
from souk.llm.word_columns import LOWER, UPPER
from souk.session import new_job_dir

#: Letters of western European languages.
LETTERS = "A-Za-zÀ-ÿ"
END = "$"


def text_words(docs: DataFrame) -> DataFrame:
    """Every run of letters in every text, A-Z in lower case: (doc_id, word), one row for each place."""
    word = F.explode(F.split(F.col("text").cast("string"), f"[^{LETTERS}]+")).alias("word")
    return docs.select("doc_id", word).where("word <> ''").withColumn("word", F.translate("word", UPPER, LOWER))


def rotations(counted: DataFrame) -> DataFrame:
    """(word, n, shared, kind): each rotation of a marked word, whole and without its last letter.

    ``kind`` is ``whole`` for a whole rotation, else ``cut``, or ``again`` where the
    letter that was cut off repeats the one before it: cutting either gives the same word.
    """
    length = F.length("word")
    place = F.col("place")

    def part(start: Column | int, size: Column | int) -> Column:
        return F.substring("word", F.lit(start), F.lit(size))

    whole = F.struct(F.concat(part(place + 1, length), F.lit(END), part(1, place)).alias("shared"), F.lit("whole").alias("kind"))
    again = (place > 0) & (part(place, 1) == part(place + 1, 1))
    cut = F.struct(
        F.concat(part(place + 2, length), F.lit(END), part(1, place)).alias("shared"),
        F.when(again, "again").otherwise("cut").alias("kind"),
    )
    placed = counted.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("place"))
    both = placed.select("word", "n", F.explode(F.when(place < length, F.array(whole, cut)).otherwise(F.array(whole))).alias("r"))
    return both.select("word", "n", "r.*")


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words are one letter away, and the commonest of them.

    Only words with a near word appear.  Of equally common ones the first in
    code-point order counts.
    """
    group = Window.partitionBy("shared")
    ranked = group.orderBy(F.desc("n"), "word")
    everyone = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("rank"), F.col("word").alias("near"))
    first, second = F.first(entry).over(everyone), F.lead(entry).over(ranked)
    others = (
        F.when(F.col("kind") == "whole", F.count_if(F.col("kind") == "cut").over(group))
        .when(F.col("kind") == "cut", F.count("*").over(group) - 1)
        .otherwise(F.count_if(F.col("kind") != "whole").over(group) - 1)
    )
    met = rotations(counted).select("word", others.alias("others"), F.when(first["near"] == F.col("word"), second).otherwise(first).alias("best"))
    found = met.where("best IS NOT NULL").groupBy("word").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms; ``forms`` has columns word and form, without circles.

    Every round doubles the stretch of the chain that is behind each word.
    """
    folder = new_job_dir(forms.sparkSession, "spelling_roots")
    roots = stored(forms.select("word", F.col("form").alias("root")), folder, "round0")
    turn = 0
    while True:
        turn += 1
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(onward, "root", "left")
        step = joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        step = stored(step, folder, f"round{turn}")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, margin: int = 2) -> DataFrame:
    """Each word's likely proper form, from a table with one row for each place of a word (column ``word``).

    Words of at least ``least_letters`` letters that occur ``least_count`` times or more take
    part.  Two are near if one inserted, deleted or replaced letter turns one into the
    other.  A word's form is its commonest near word, if that is at least ``margin`` times
    as common.  Returns word, form (or null), root (the end of the chain of forms, or the
    word itself), n, n_near and form_n (or null).  Null words are ignored, and an empty
    table gives an empty result.  ``margin`` must be above 1, so that no chain runs in circles.
    """
    if margin <= 1:
        raise ValueError("margin must be above 1")
    often = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    folder = new_job_dir(words.sparkSession, "spelling_variants")
    counted = stored(often, folder, "words")
    near = near_words(counted)
    proper = F.col("near_n") >= margin * F.col("n")
    judged = counted.join(near, "word", "left").select(
        "word",
        F.when(proper, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(proper, F.col("near_n")).alias("form_n"),
    )
    judged = stored(judged, folder, "forms")
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
