"""Near words and their forms against a comparison of every pair of words.  All words are made up."""

import random
from collections import Counter

from souk.llm.spelling_variants import spelling_variants, text_words


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words, letters=5, times=3):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= letters and k >= times}
    near = {w: sorted((-n[v], v) for v in n if one_apart(w, v)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n[w] else None for w in n}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def test_matches_every_pair(spark):
    draw = random.Random(4)
    words = [None, "", "abc", "aaaaa", "aaaaaa"]
    for _ in range(60):
        word = "".join(draw.choice("abé") for _ in range(draw.randrange(4, 8)))
        for _ in range(6):
            k, letter = draw.randrange(len(word)), draw.choice(["", "a", "bé", "ÿ"])
            word = draw.choice([word, word[:k] + letter + word[k + 1 :], word[:k] + letter + word[k:]])
            words += [word] * draw.choice([1, 2, 3, 4, 7, 20, 90])
    words += ["aaaaa"] * 5 + ["aaaaaa"] * 50 + ["aaaaaaa"] * 200
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(table).collect())
    want = brute_force(words)
    assert got == want
    assert max(r[4] for r in want) > 5 and any(r[2] != (r[1] or r[0]) for r in want)
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Élan, ÉLAN x2 thé The"), (2, None), (3, ""), (3, "!a!")], "doc_id long, text string")
    assert sorted((r.doc_id, r.word) for r in text_words(docs).collect()) == [
        (1, "the"), (1, "the"), (1, "x"), (1, "Élan"), (1, "Élan"), (3, "a")
    ] 
