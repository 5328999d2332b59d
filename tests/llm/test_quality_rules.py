"""Measurements, policies and ablations against plain Python over made-up texts."""

import random
import re
from collections import Counter

from souk.llm.quality_rules import RULES, ablation_report, apply_policy, rule_ledger


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if times[r] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def made_up_texts(seed):
    draw = random.Random(seed)
    texts = [None, "", " \n\t", "one", "a\x0bb\x0cc\r\nd\n\nd\n", "z " * 5000, "a b c d e a b c d e", "a b c d e " * 3, "É😀 #*$%&|<> x"]
    for _ in range(60):
        words = [draw.choice(["é", "AB", "c*", "dd", "|"]) + str(draw.randrange(draw.choice([2, 60]))) for _ in range(draw.randrange(60))]
        texts.append("".join(w + draw.choice([" ", "  ", "\n", " \n"]) for w in words))
    return texts


def test_measurements(spark):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    rows = rule_ledger(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id]), texts[r.doc_id]


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 4), (5, 1)], "doc_id long, failures long")
    assert {r.doc_id for r in apply_policy(ledger, "base").where("kept").collect()} == {1, 4}
    assert {r.doc_id for r in apply_policy(ledger, "web_1").where("kept").collect()} == {1}
    report = {r.rule: (r.failed, r.failed_alone) for r in ablation_report(ledger, "base").collect()}
    few, repeated = list(RULES)[:2]
    assert report == {few: (3, 2), repeated: (1, 0)}
    assert rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
