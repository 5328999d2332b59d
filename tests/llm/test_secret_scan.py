"""Known secret forms against plain patterns, and random strings among ordinary words.  All credentials are made up."""

import base64
import random
import re
import time

import numpy as np

from souk.llm.secret_scan import evidence, find_secrets, redact_secrets, secret_spans

SPECS = (
    ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
)


def known_forms(text):
    found = [(m.start(), k, m.end()) for k, (_, p, least) in enumerate(SPECS) for m in re.finditer(p, text or "") if len(m[1]) >= least]
    return [(SPECS[k][0], a, b) for a, k, b in sorted(found)]


def made_up_texts():
    draw = random.Random(8)
    some = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    alnum = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = ["thation", "éèê", "the", "ou", "nationhood-of-the-people-and-state", "und", "2026-01-02", "ſecret=aaaaaaaa"]
    texts = [None, "", "token=abc", "AKIA" + "A" * 15, "AKIA" + "B" * 16, "a" * 24, "toKen : 'x.y=z-1+/_' api_key=\"123456", "password=token=secretly"]
    for k in range(200):
        text = [draw.choice(words) for _ in range(40)]
        if k % 2:
            text.insert(draw.randrange(40), draw.choice([some("0123456789abcdef", 40), "Api_Key: " + some(alnum, 20), "AKIA" + some(alnum[:26] + "0123", 16)]))
        texts.append(" ".join(text))
    return texts, ["é the " + some(alnum, 44) + " and" for _ in range(12)]


def test_known_forms_and_random_strings(spark):
    known, hidden = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(known + hidden)], "doc_id long, text string, spans int").repartition(3)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    for i, text in enumerate(known):
        assert [s for s in found[i] if s[0] != "random"] == known_forms(text), text
        assert not [s for s in found[i] if s[0] == "random"], text
    assert sum(found[len(known) + i] == [("random", 6, 50)] for i in range(len(hidden))) >= 11
    assert find_secrets(docs.limit(0)).count() == 0


def test_results_do_not_depend_on_how_rows_are_dealt(spark):
    draw = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(draw.choices(letters, k=40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(tokens)), "doc_id long, text string")
    results = []
    for tasks in (1, 7, 200):
        results.append(sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(docs.repartition(tasks)).collect()))
    assert results[0] == results[1] == results[2]
    assert sum(spans == [("random", 0, 40)] for _, spans in results[0]) >= 198  # the tests reject one in a thousand


def test_time_grows_with_the_number_of_strings_only():
    draw = random.Random(10)
    text = " ".join(draw.randbytes(20).hex() for _ in range(100_000)).encode()
    start = time.perf_counter()
    assert len(secret_spans(text, lambda string: True)) == 100_000
    assert time.perf_counter() - start < 10


def test_redaction_keeps_everything_else(spark):
    secret = "0123456789abcdef0123456789abcdef"
    rows = [(1, f"é token = {secret} end"), (2, None), (3, "clean text"), (3, "clean text")]
    got = sorted(((r.doc_id, r.text) for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == [(1, "é [secret] end"), (2, None), (3, "clean text"), (3, "clean text")]


def test_random_strings_of_every_encoding_and_length():
    draw = random.Random(5)
    encodings = {
        "hex": lambda b: b.hex().encode(),
        "HEX": lambda b: b.hex().upper().encode(),
        "groups": lambda b: b.hex("-", 4).encode(),
        "BASE32": base64.b32encode,
        "base32": lambda b: base64.b32encode(b).lower(),
        "base64": base64.b64encode,
        "base64url": base64.urlsafe_b64encode,
        "a-z0-9": lambda b: bytes(draw.choices(b"abcdefghijklmnopqrstuvwxyz0123456789", k=len(b))),
        "A-Z0-9": lambda b: bytes(draw.choices(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=len(b))),
    }
    pairs = np.full(1 << 16, -3.0)  # writing in which every pair of bytes is rare
    for name, encoded in encodings.items():
        for length in (32, 64, 100, 400, 1000, 3000):
            missed = sum(evidence(encoded(draw.randbytes(length)), pairs) == 0 for _ in range(100))
            assert missed <= 3, (name, length, missed)
