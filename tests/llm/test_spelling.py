from collections import Counter

import pytest

from vaultweave.llm import spelling

TEXTS = [
    "Colour colour COLOUR colour colour colour color color color coloor coloor coloor",
    "garden garden garden gardens gardens gardens gardens gardens gardens gardns gardns gardns xgarden xgarden",
    "über übers übers übers übern übern übern ÜBERS Übers Übers",
    "stone stone stone stone tones tones tones stont stont stont notes notes notes",
    "don't 123 a_b abc×def abc×def abc×def abc÷def abc÷def abc÷def abcdef abcdef abcdef abcdef abcdef abcdef",
    None, "", " \n", "garden " * 3,
]


def within_one(a, b):
    """Whether b is among all words one edit of a gives."""
    letters = set(b)
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    made = {l + r[1:] for l, r in cuts if r} | {l + c + r[1:] for l, r in cuts if r for c in letters} | {l + c + r for l, r in cuts for c in letters}
    return a != b and b in made


def brute(texts, least=3):
    low = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    n = Counter(w for t in texts for w in spelling.WORD.findall(low(t or "")))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= least}
    near = {w: sorted((-n[v], v) for v in n if within_one(w, v)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n[w] else None for w in n}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, n[w], len(near[w]), form[w] or "", n.get(form[w], 0), root(w)) for w in n)


def forms(spark, texts, **kw):
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    found = spelling.spelling_forms(spelling.word_counts(docs, **kw)).collect()
    return sorted((r.word, r.n, r.n_near, r.form or "", r.form_n or 0, r.root) for r in found)


def test_forms_equal_all_pairs(spark):
    got = forms(spark, TEXTS)
    assert got == brute(TEXTS) and len(got) > 10


def test_forms_of_generated_words(spark):
    """Made-up words of few letters, so that many are one edit apart and forms chain."""
    words = [f"{i * 7919 % 3125:05d}".translate(str.maketrans("0123456789", "abcdeabcde"))[:5 + i % 2] + "x" * (i % 3) for i in range(700)]
    texts = [" ".join(w for i, w in enumerate(words) for _ in range(1 + i % 40))]
    assert forms(spark, texts, min_count=1) == brute(texts, 1)


def test_no_words_no_forms(spark):
    assert forms(spark, []) == forms(spark, [None, "abc"]) == []


@pytest.mark.parametrize("size", [1, 5, 64])
def test_pieces_of_long_texts_keep_words_whole(monkeypatch, size):
    monkeypatch.setattr(spelling, "PIECE_CHARS", size)
    text = "Many words, übers\n" * 20
    parts = list(spelling.pieces(text))
    assert "".join(parts) == text
    assert [w for p in parts for w in spelling.WORD.findall(p)] == spelling.WORD.findall(text)


def test_one_edit():
    assert spelling.one_edit_apart("stone", "stones") and spelling.one_edit_apart("stone", "store") and spelling.one_edit_apart("tone", "stone")
    assert not any(spelling.one_edit_apart(a, b) for a, b in [("stone", "stone"), ("stone", "tones"), ("stone", "sotne"), ("stone", "on")])
