"""Spelling variants against comparing every word with every other. All words are made up."""

import random

import pytest

from pomona.llm.spelling_variants import count_words, group_variants, spelling_variants


def is_near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced, tried out letter by letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict) -> dict:
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if is_near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if near and counts[best] >= 2 * n else None
        rows[word] = (forms[word], n, len(near), counts[best] if forms[word] else None)
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (row[0], root, *row[1:])
    return rows


def groups(frame) -> dict:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


def test_groups_match_comparing_all_pairs(spark):
    draw = random.Random(5)
    syllables = ["an", "ti", "é", "on", "th", "a", "ion", "ß"]
    words = {"".join(draw.choices(syllables, k=draw.randint(3, 7))) for _ in range(900)}
    counts = {w: draw.choice([3, 3, 4, 7, 20, 90, 400]) for w in words if len(w) >= 5}
    counts |= {"a" * n: 3 ** (n - 4) for n in range(5, 12)}  # a chain of forms
    found = groups(group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert found == expected(counts)
    assert found["aaaaa"][1] == "a" * 11


def test_frequent_grams_are_cut_on_without_losing_pairs(spark):
    """One stem with all pairs of letters behind it: every half of these words is frequent."""
    letters = "abcdefghijklmnopqrst"
    counts = {f"stemstem{x}{y}": 3 + i for i, (x, y) in enumerate((x, y) for x in letters for y in letters)}
    found = groups(group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert found == expected(counts)


def test_words_of_odd_texts(spark):
    texts = ["Straße STRASSE straße Straße", None, "", "über-übern übern ÜBERN", "x1abcde2abcde_abcde", "tiny tiny tiny",
             "q" * 3000 + " " + "q" * 3000, "q" * 3000 + " 漢字漢字漢字"]
    rows = spark.createDataFrame([(t, "en") for t in texts], "text string, word string")
    assert {r.word: r.n for r in count_words(rows).collect()} == {"straße": 3, "abcde": 3, "q" * 3000: 3}
    assert {r.word: r.n for r in count_words(rows, min_count=1).collect()} == {
        "straße": 3, "strasse": 1, "übern": 2, "Übern": 1, "abcde": 3, "q" * 3000: 3}


@pytest.mark.parametrize("texts", [[], [None], ["one two"]])
def test_no_words_at_all(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert spelling_variants(rows).collect() == []
