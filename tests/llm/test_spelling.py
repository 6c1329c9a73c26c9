"""Spelling variants against plain Python over all pairs of small made-up words."""

import random
from collections import Counter

import pytest

from tunelake.llm.spelling import LETTERS, variant_groups, word_counts


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1 :] == b[start + 1 :] if len(a) == len(b) else len(b) - len(a) == 1 and a[start:] == b[start + 1 :])


def _expected(counts, ratio=10):
    found = {}
    for word, n in counts.items():
        near = [other for other in counts if _one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        found[word] = [best if best and counts[best] >= ratio * n else None, None, n, len(near), None]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row[1], row[4] = root, counts[row[0]] if row[0] else None
    return {word: tuple(row) for word, row in found.items()}


def _counts():
    rng = random.Random(6)
    words = {"a", "b", "aa", "ab", "abé", "éé", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randrange(3, 11)))
        words |= {word, word[:-1], word[1:], word + "a", word[:2] + "d" + word[3:]}
    return {word: 10 ** rng.randrange(5) for word in words if word}


def test_neighbours_forms_and_roots_match_all_pairs(spark):
    counts = _counts()
    got = variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in got.collect()} == _expected(counts)


def test_no_words_and_words_without_neighbours(spark):
    assert variant_groups(spark.createDataFrame([], "word string, n long")).count() == 0
    assert [tuple(r) for r in variant_groups(spark.createDataFrame([("alone", 3)], "word string, n long")).collect()] == [
        ("alone", None, "alone", 3, 0, None)
    ]
    with pytest.raises(ValueError):
        variant_groups(spark.createDataFrame([("alone", 3)], "word string, n long"), min_ratio=1)


def test_words_of_whole_texts_are_counted(odd_rows, odd_docs):
    expected = Counter()
    for row in odd_rows:
        for run in LETTERS.findall(row[1] or ""):
            expected[run.translate({c: c + 32 for c in range(65, 91)})] += 1
    got = {r.word: r.n for r in word_counts(odd_docs, min_length=3).collect()}
    assert got == {word: n for word, n in expected.items() if len(word) >= 3 and n >= 2}
