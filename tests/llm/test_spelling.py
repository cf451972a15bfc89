"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marthouse.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(counts: dict[str, int], ratio: int = 2) -> dict[str, tuple]:
    forms, out = {}, {}
    for w, n in counts.items():
        found = sorted((-m, v) for v, m in counts.items() if near(w, v))
        form = found[0] if found and -found[0][0] >= ratio * n else None
        forms[w] = form and form[1]
        out[w] = [form and form[1], None, n, len(found), form and -form[0]]
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def vocabulary(rng: random.Random) -> list[str | None]:
    words = list({"".join(rng.choices("abéÿ", k=rng.randint(1, 7))) for _ in range(600)}) + ["a" * k for k in range(60, 70)]
    return [w for w in words for _ in range(int(rng.paretovariate(0.7)) % 500)] + [None, None, None, "", "", ""]


@pytest.mark.parametrize("slice_letters, step", [(1 << 19, 1 << 17), (250, 5)])
def test_variants_match_all_pairs(spark, monkeypatch, slice_letters, step):
    monkeypatch.setattr(spelling, "SLICE_LETTERS", slice_letters)
    monkeypatch.setattr(spelling, "STEP_WORDS", step)
    used = vocabulary(random.Random(3))
    df = spark.createDataFrame([(w,) for w in used], "word string")
    for least in (1, 5):
        want = plain({w: n for w, n in Counter(used).items() if w and len(w) >= least and n >= 3})
        found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(df, least_letters=least).collect()}
        assert found == want
    assert spelling.variants(df.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    df = spark.createDataFrame([(1, "Ab'cÀ é—x9 ÿ×Ω"), (2, None), (3, "12 34"), (4, "")], "doc_id long, text string")
    assert sorted(spelling.words_of(df, df.doc_id).collect()) == [(1, "ab"), (1, "cÀ"), (1, "x"), (1, "é"), (1, "ÿ×")]
