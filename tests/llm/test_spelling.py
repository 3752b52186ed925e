"""Spelling variants against a comparison of all words, on made-up words."""

import random

import pytest

from shoplens.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter leads from ``a`` to ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words: dict[str, int]) -> set:
    close = {w: [x for x in words if near(w, x)] for w in words}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    want = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, words[w], len(close[w]), words.get(form[w])))
    return want


@pytest.mark.parametrize("part_words", [spelling.PART_WORDS, 40])
def test_forms_match_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    pick = random.Random(5)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(1, 9))): pick.choice([5, 6, 30, 31, 160, 900, 5000]) for _ in range(700)}
    words |= {"a" * k: 10 * 6 ** (k % 5) for k in (20, 21, 22, 300)}
    got = spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    want = expected(words)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.root != r.form for r in got if r.form)  # a chain of forms


def test_words_are_counted_over_whole_texts(spark):
    rows = [("Straße STRASSE strasse", 1), (None, 2), ("", 3), ("strasse, Strasse\nÄpfelmus÷äpfelmus " + "x" * 9000, 4), ("strassE short x" + "x" * 8999, 4)]
    got = spelling.count_words(spark.createDataFrame(rows, "text string, word int"), least=2)
    assert {tuple(r) for r in got.collect()} == {("strasse", 5), ("x" * 9000, 2)}


def test_no_words(spark):
    assert spelling.document_forms(spark.createDataFrame([(None, 1)], "text string, n int")).count() == 0
