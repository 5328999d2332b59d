"""Trees of made-up texts: equal texts, edits of all kinds, and odd rows."""

import random

from souk.llm.text_tree import Edit, compare_texts, edited_places, find_edits, fingerprint, likeness, read_tree, text_pieces, text_sections


def some_text(draw, lines=12, words=60):
    word = lambda: "".join(draw.choices("abcdefghijklmnopé", k=draw.randrange(1, 9)))
    return "\n".join(" ".join(word() for _ in range(words)) if k % 4 else "" for k in range(lines))


def test_pieces_and_sections_give_the_text_back():
    draw = random.Random(2)
    texts = ["", "\n", " \n\n x", "a", "x" * 1000, "a b\r\n\r\nc", *(some_text(draw) for _ in range(20))]
    for text in texts:
        lines = [line for section in text_sections(text.encode()) for line in section]
        assert b"".join(piece for line in lines for piece in text_pieces(line)).decode() == text
    assert len({fingerprint(t)[:32] for t in texts}) == len(texts)
    assert fingerprint(None) == fingerprint("")
    assert len(text_sections(b"\n\na\nb\n\n\nc\n")) == 3


def test_one_changed_word_touches_one_branch():
    draw = random.Random(3)
    text = some_text(draw)
    for _ in range(50):
        k = draw.choice([i for i, c in enumerate(text) if c == " "])
        edited = text[:k] + draw.choice([" new ", "", "\t"]) + text[k + 1 :]
        old, new = fingerprint(text), fingerprint(edited)
        places = edited_places(old, new)
        line = edited[: k + 1].count("\n")
        sections = text_sections(edited.encode())
        assert [(e.section, e.paragraph) for e in places] == [next((s, p) for s, p, n in [
            (s, p, sum(map(len, sections[:s])) + p) for s in range(len(sections)) for p in range(len(sections[s]))] if n == line)]
        assert places[0].last - places[0].first <= 2
        assert 0.9 < likeness(old, new) < 1 and likeness(old, new) == likeness(new, old)
    _, tree = read_tree(fingerprint(text))
    assert sum(len(s.paragraphs) for s in tree) == 12


def test_likeness_limits():
    draw = random.Random(4)
    one, other = some_text(draw), some_text(draw)
    assert likeness(fingerprint(one), fingerprint(other)) < 0.1
    half = one[: len(one) // 2] + other[: len(one) // 2]
    assert 0.35 < likeness(fingerprint(one), fingerprint(half)) < 0.65
    assert likeness(fingerprint(""), fingerprint(one)) == 0 and likeness(fingerprint(""), fingerprint("")) == 1
    swapped = "\n".join([*one.split("\n")[::-1]])
    assert likeness(fingerprint(one), fingerprint(swapped)) < 1


def test_tables(spark):
    rows = [(1, "one\ntwo", "one\ntwo", 7), (1, "one\ntwo", None, 8), (None, None, "", 9), (4, "a b", "a c", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint int")
    got = {(r.doc_id, r.other): r for r in compare_texts(table, "text", ["other"]).collect()}
    assert got[1, "one\ntwo"].other_likeness == 1 and got[1, None].other_likeness == 0 and got[None, ""].other_likeness == 1
    assert got[4, "a c"].fingerprint == fingerprint("a b") and got[4, "a c"].other_fingerprint == fingerprint("a c")
    assert compare_texts(table.limit(0), "text", ["other"]).count() == 0
    version = lambda rows: spark.createDataFrame([(i, fingerprint(t)) for i, t in rows], "doc_id long, fingerprint string")
    edits = find_edits(version([(1, "x\ny"), (2, "same"), (None, "x")]), version([(1, "x\nz"), (2, "same"), (3, "new"), (None, "y")]))
    assert [tuple(r) for r in edits.collect()] == [(1, *Edit(0, 1, 0, 0))]
