"""Spelling forms against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from urbangrid.llm.spelling import spelling_forms, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[same + 1:] == b[same + 1:]
    return len(b) == len(a) + 1 and a[same:] == b[same + 1:]


def forms(words, ratio=10):
    count = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    best = {w: min(near[w], key=lambda x: (-count[x], x)) for w in near if near[w]}
    form = {w: x for w, x in best.items() if count[x] >= ratio * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), count.get(form.get(w)), root(w))
            for w, n in count.items()}


def made_up_words():
    """Made-up words over few letters, so that many lie one edit apart."""
    draw = random.Random(3)
    stems = ["".join(draw.choice("abcé") for _ in range(draw.randint(6, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * draw.choice((1, 3, 40, 900))
        for _ in range(8):
            at, new = draw.randrange(len(stem)), draw.choice("abcéÿ")
            words += [draw.choice((stem[:at] + stem[at + 1:], stem[:at] + new + stem[at:],
                                   stem[:at] + new + stem[at + 1:]))] * draw.choice((1, 2, 5, 60))
    long_word = "".join(draw.choice("abcdefgh") for _ in range(30_000))
    words += ["lanterns"] * 400 + ["lanternz"] * 30 + ["lantrnz"] * 2
    return words + [long_word] * 20 + [long_word[:9000] + long_word[9001:]] * 2 + ["aaaaaaa"] * 3


@pytest.mark.parametrize("symbols", [2, 8])
def test_equals_comparison_of_all_pairs(spark, symbols):
    words = made_up_words()
    table = spark.createDataFrame([(w, 1) for w in words + [None]], "word string, n int")
    got = {tuple(row) for row in spelling_forms(table, symbols=symbols).select(
        "word", "n", "n_near", "form", "form_n", "root").collect()}
    want = forms(words)
    assert got == want
    assert any(form and root != form for _, _, _, form, _, root in want)


def test_words_of_texts(spark):
    rows = [(1, "Überall ABCDEFG-hijklmn short Straßen1Straßen É×éabcde"), (2, None), (3, ""),
            (4, "x" * 200_000)]
    got = sorted(tuple(r) for r in words_of(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted([(1, "Überall"), (1, "abcdefg"), (1, "hijklmn"), (1, "Straßen".lower()),
                          (1, "straßen"), (1, "É×éabcde"), (4, "x" * 200_000)])


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
