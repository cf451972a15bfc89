"""The secret scan against a plain search of every text with every rule.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from marthouse.llm import secrets

RULES = secrets.BASE_RULES + secrets.SERVICE_RULES
PIECES = ["password", "PassWd", "secret", "api_key", "APIKEY", "token", " ", ":", "=", '"', "'", "é", "\n", "0123456789abcdef", "abcdef", "a",
          "AKIA", "ABCDEFGH12345678", "akia", "ghp_", "x" * 40, "glpat-", "AIza", "eyJ", "eyJhbGciOiJub25l.eyJhbGciOiJub25l.", ".", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "xoxb-",
          "sk_live_", "https://", "user", "@", "12345678", "ſecret", "toKen", "longer.value+here="]


def texts() -> list[str | None]:
    rng = random.Random(5)
    return [None, "", "ab", *("".join(rng.choices(PIECES, k=rng.randint(1, 25))) for _ in range(1500))]


def plain(text: str | None) -> list[tuple[str, int, int]]:
    found = [(m.start(), k, m.end()) for k, r in enumerate(RULES) for m in re.finditer(r.pattern, text or "", r.flags)
             if len(m.group(r.group)) >= r.least]
    return [(RULES[k].kind, a, b) for a, k, b in sorted(found)]


def test_secrets_match_a_plain_search(spark):
    rows = [(k, t, "x", "y") for k, t in enumerate(texts())] + [(1, "secret=abcdefghijkl", None, None)] * 2 + [(None, "AKIA" + "A" * 20, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string, extra string")
    found = secrets.find_secrets(docs, docs.doc_id, docs.text, docs.secrets.alias("spans")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [tuple(s) for s in r.secrets] == plain(r.text)
    assert {s.kind for r in found for s in r.secrets} == {r.kind for r in RULES}
    assert secrets.find_secrets(docs.limit(0), docs.doc_id).count() == 0


def test_base_rules_find_what_longer_expressions_find():
    for text in filter(None, texts()):
        for rule, pattern, least in zip(secrets.BASE_RULES[1:], (r"AKIA[A-Z0-9]+", r"[0-9a-f]+"), (18, 16)):
            want = [m.span() for m in re.finditer(pattern, text) if len(m.group()) >= least]
            assert [m.span() for m in re.finditer(rule.pattern, text)] == want


@pytest.mark.parametrize("pattern, query", [
    ("a(bc|de)*fgh", [{"fgh"}]), ("abc|d", [set()]), ("(abc|xyz)+q", [{"abc"}, {"xyz"}]), ("ab{3}c", [{"abb", "bbb", "bbc"}]), ("x*", [set()]),
    ("[ab]cde?", [{"acd"}, {"bcd"}]), ("(foo.*bar|baz)qu", [{"foo", "bar"}, {"baz"}]), ("abc(?=def)", [{"abc"}]), ("(ab)\\1c", [set()]), ("ABCD", [{"abc", "bcd"}])])
def test_queries_ask_only_for_certain_trigrams(pattern, query):
    assert secrets.trigram_query(secrets.Rule("x", pattern)) == {frozenset(t.encode() for t in s) for s in query}


def test_long_texts_are_searched_to_their_end(spark):
    text = "é word " * 700_000 + "token: 'abcdefghijklmnop'"
    df = spark.createDataFrame([(1, text), (2, "pass"), (3, "word=abcdefghijklmnop")], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(df, df.doc_id).collect()}
    assert found == {1: [("assign", 4_900_000, len(text) - 1)], 2: [], 3: []}
