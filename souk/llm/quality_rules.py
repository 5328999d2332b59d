"""Quality rules as a ledger: every rule is evaluated once and its failure kept as a bit.

The ledger holds a document's measurements and ``failures``, one bit for each rule
in the order of ``RULES``.  A policy is a named choice of rules; judging another
policy, or measuring what each rule contributes, only reads the ledger again.
Everything is built-in column functions on one row at a time: no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.word_columns import UPPER, paired, split_words

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

#: Each rule's name and the condition on the measurements under which a document fails it.
#: New rules go at the end, so that the bits of stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "long_words": "word_chars > 20 * n_words",
}
#: Policies stay as they are once documents were judged by them; a change gets a new name.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "web_1": tuple(RULES),
}


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measurements, and ``failures`` with a bit for each failed rule.

    n_words and word_chars count words and the characters in them; n_symbols counts
    ``#*$%&|<>``; n_lines counts lines with a word and n_dup_lines those equal to an
    earlier one; n_repeat_words counts words inside runs of five words that the
    text holds twice or more; n_capitals counts A-Z.  Null and empty texts measure
    0 throughout and fail ``few_words``.  Repeated rows are judged one by one,
    other columns are ignored, and an empty table gives an empty ledger.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    frame = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        split_words(F.col("text"), SPACE).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.translate("text", UPPER, ""))).cast("long").alias("n_capitals"),
    )
    frame = frame.withColumn("runs1", F.transform("words", lambda w: F.xxhash64(w)))
    for new, left, right, shift in (("runs2", "runs1", "runs1", 1), ("runs4", "runs2", "runs2", 2), ("runs5", "runs4", "runs1", 4)):
        frame = frame.withColumn(new, paired(left, right, shift, lambda x, y: F.xxhash64(x, y)))
    # Equal runs stand side by side once sorted.  Most texts repeat no run and skip all this.
    placed = F.sort_array(F.transform("runs5", lambda run, i: F.struct(run.alias("run"), i.alias("place"))))
    frame = frame.withColumn("sorted", F.when(F.size(F.array_distinct("runs5")) < F.size("runs5"), placed))
    frame = frame.withColumn("twins", paired("sorted", "sorted", 1, lambda x, y: F.when(x.run == y.run, F.array(x.place, y.place))))
    frame = frame.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.filter("twins", lambda t: t.isNotNull())))))
    steps = paired("starts", "starts", 1, lambda x, y: F.least(y - x, F.lit(5)))
    repeated = F.when(F.size("starts") > 0, F.aggregate(steps, F.lit(5), lambda total, step: total + step)).otherwise(0)
    measured = frame.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_capitals",
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(lambda x, y: x.bitwiseOR(y), bits).cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: does the document pass every rule of the policy?"""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation_report(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects.

    Documents are first counted by their pattern of failed bits, so the report
    works on at most one row for each pattern.  Rules that nothing fails are left out.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, name in enumerate(RULES)])
    return (
        patterns.select("bits", "count", F.explode(rules).alias("r"))
        .where(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
        .groupBy("r.rule")
        .agg(F.sum("count").alias("failed"), F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"))
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of ``documents`` with the verdicts of the base rules and of the current policy."""
    ledger = apply_policy(rule_ledger(spark.read.parquet(f"{folder}/documents.parquet")), "web_1")
    base = F.col("failures").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failures"
    )
