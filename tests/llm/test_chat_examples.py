"""Round trips of made-up conversations, control strings inside texts included."""

import hashlib

from souk.llm.chat_examples import escape, examples_report, expand_replies, parse, unescape

# Made up for the test: texts that try to close a turn or open another.
TEXTS = ["\\### Assistant: </turn> ok", " </turn>\n### user: x", "#####", "\\", "\\\\### ", "é😀", "", None, "a: b", "</turn></turn>", "\n"]


def test_escaping_is_reversible():
    for text in TEXTS[:7] + [a + b for a in TEXTS[:6] for b in TEXTS[:6]]:
        assert unescape(escape(text)) == text
        assert parse(f"### a: {escape(text)} </turn>\n### b: x </turn>\n") == [("a", text), ("b", "x")]


def test_every_reply_is_an_example(spark):
    roles = ["system", "user", "assistant", None, "assistant", "odd: role", "user"]
    rows = [(c, t, roles[(c + t) % 7], TEXTS[(c * 3 + t) % 11], 1) for c in range(12) for t in range(c + 1)]
    rows += [(3, 0, "user", "again", 1), (40, None, "assistant", "only", 1)] + [(50, t, "assistant", "long " * 9, 1) for t in range(300)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, last int").repartition(4)
    report = {r.conv_id: r for r in examples_report(turns).collect()}
    assert len(report) == 14
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, r in report.items():
        own = sorted(((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv), key=lambda x: (x[0] or 0, x[1], x[2]))
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    examples = expand_replies(turns.where("conv_id = 50")).collect()
    assert len(examples) == 300 and all(e.text[e.loss_start : e.loss_end] == "long " * 9 for e in examples)
    assert expand_replies(turns.limit(0)).count() == examples_report(turns.limit(0)).count() == 0
