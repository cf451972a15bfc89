"""Finds credentials in texts by regular expressions behind an inverted index of trigrams.

From each rule's expression follows a Boolean query: sets of trigrams of which one must occur whole in
every text with a match.  Each block of texts gets postings (trigram to texts) for the trigrams that
some rule asks for; intersecting them leaves the texts in which the rule can match, and only those are
searched.  A rule without any certain trigram searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op, _parser  # the standard library's own reader of expressions

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.storage import table
from marthouse.llm.texts import text_blocks


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if their ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.any_case else 0)


#: Passwords and tokens that are assigned, AWS access keys, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Credentials that well-known services mark by a prefix, private keys, and passwords in addresses.
SERVICE_RULES = (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private", r"-----BEGIN (?:[A-Z]+ ){0,2}PRIVATE KEY-----"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("url", r"[a-z][a-z0-9+.-]{1,15}://[^\s:/@]{1,64}:[^\s:/@]{8,64}@"),
)
#: Strings and trigram sets that are kept apart for one expression; beyond it the query asks for less.
CHOICES = 64
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32

Query = frozenset[frozenset[bytes]]
ANY: Query = frozenset([frozenset()])


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > CHOICES:
        return min(a, b, key=len)
    return _least(frozenset(x | y for x in a for y in b))


def _least(query: Query) -> Query:
    """Without the sets that hold another one, as the smaller set decides."""
    return frozenset(x for x in query if not any(y < x for y in query))


def _spelled(strings: frozenset[str]) -> Query:
    """The trigrams of each string, one of which occurs."""
    folded = [s.encode().lower() for s in strings]
    return _least(frozenset(frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in folded))


def _characters(items: list) -> frozenset[str] | None:
    """The few characters of a class, or None for a large one."""
    found: set[str] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(chr(value))
        elif kind is op.RANGE and value[1] - value[0] < 8:
            found.update(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return frozenset(found) if len(found) <= 8 else None


def _read(items) -> tuple[frozenset[str] | None, Query]:
    """All strings that a sequence can match, if they are few, and its query apart from them."""
    strings, query, whole = frozenset([""]), ANY, True
    for kind, value in items:
        own: frozenset[str] | None = None
        more = ANY
        if kind is op.LITERAL:
            own = frozenset([chr(value)])
        elif kind is op.IN:
            own = _characters(value)
        elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            own = frozenset([""])
        elif kind is op.SUBPATTERN:
            own, more = _read(value[-1])
        elif kind is op.BRANCH:
            parts = [_read(p) for p in value[1]]
            if all(p[0] is not None for p in parts):
                own = frozenset().union(*(p[0] for p in parts))
            else:
                more = _least(frozenset().union(*(q if s is None else _both(q, _spelled(s)) for s, q in parts)))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            low, high, inner = value
            once, needed = _read(inner)
            if once is not None and high == 1:
                own = once | (frozenset() if low else {""})
            elif once is not None and low == high and len(once) == 1:
                own = frozenset([next(iter(once)) * low])
            elif low:
                more = needed if once is None else _both(needed, _spelled(once))
        query = _both(query, more)
        if own is not None and len(strings) * len(own) <= CHOICES:
            strings = frozenset(a + b for a in strings for b in own)
        else:
            # what follows is no longer joined to the strings so far
            query = _both(query, _spelled(strings))
            strings, whole = (own if own is not None else frozenset([""])), False
    return (strings, query) if whole else (None, _both(query, _spelled(strings)))


def trigram_query(rule: Rule) -> Query:
    """Sets of lower-case trigrams, one of which every text with a match holds whole; ``ANY`` if there is none."""
    strings, query = _read(_parser.parse(rule.pattern, rule.flags))
    query = query if strings is None else _both(query, _spelled(strings))
    return frozenset(query)


class TrigramIndex:
    """Postings of the trigrams that some query asks for, for one block of texts at a time."""

    def __init__(self, queries: Sequence[Query]):
        self.wanted = sorted({t for q in queries for s in q for t in s})
        self.codes = np.array([int.from_bytes(t) for t in self.wanted], np.uint32)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.codes & 0xFFFF] = True

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[bytes, np.ndarray]:
        """For every trigram the texts that hold it, in order."""
        none = np.empty(0, np.int64)
        if len(data) < 3 or not self.wanted:
            return dict.fromkeys(self.wanted, none)
        folded = _FOLD[data]
        pairs = folded[1:-1].astype(np.uint16) << 8 | folded[2:]
        at = np.flatnonzero(self.maybe[pairs])
        codes = folded[at].astype(np.uint32) << 16 | pairs[at]
        which = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        row = np.searchsorted(offsets, at, "right") - 1
        good = (self.codes[which] == codes) & (at + 3 <= offsets[row + 1])
        found = np.unique(which[good] * len(offsets) + row[good])
        bounds = np.searchsorted(found, np.arange(len(self.wanted) + 1) * len(offsets))
        return {t: found[a:b] % len(offsets) for t, a, b in zip(self.wanted, bounds, bounds[1:])}


def candidates(query: Query, postings: dict[bytes, np.ndarray], texts: int) -> np.ndarray:
    """The texts of a block that meet the query."""
    found = np.zeros(texts, bool)
    for needed in query:
        rows = np.arange(texts)
        for trigram in sorted(needed, key=lambda t: len(postings[t])):
            rows = np.intersect1d(rows, postings[trigram], assume_unique=True)
        found[rows] = True
    return np.flatnonzero(found)


FOUND = "array<struct<kind string, start long, end long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _search(rules: Sequence[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(r) for r in rules]
        index = TrigramIndex(queries)
        patterns = [re.compile(r.pattern, r.flags) for r in rules]
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
            for first, data, offsets in text_blocks(column):
                postings, size = index.postings(data, offsets), len(offsets) - 1
                hits = [candidates(q, postings, size) for q in queries]
                for row in np.unique(np.concatenate(hits)).tolist():
                    text = column[first + row].as_py() or ""
                    for k, rule in enumerate(rules):
                        if hits[k].searchsorted(row, "right") > hits[k].searchsorted(row):
                            found[first + row] += [(m.start(), k, m.end()) for m in patterns[k].finditer(text)
                                                   if m.end(rule.group) - m.start(rule.group) >= rule.least]
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(f)] for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, _SPANS)], names=[*batch.schema.names[:-1], "__secrets"])
    return run


def find_secrets(docs: DataFrame, *keep: Column, rules: Sequence[Rule] = BASE_RULES + SERVICE_RULES, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``secrets`` for every row: an array of (kind, start, end) in characters, end exclusive.

    Matches of one rule don't overlap and are taken from the left; those of different rules may.  They
    are ordered by their start, then as the rules are.  Null and empty texts have none.
    """
    rows = docs.select(*keep, docs[text_col].alias("__text"))
    fields = rows.select(*rows.columns[:-1], F.lit(None).cast(FOUND).alias("__secrets")).schema
    return rows.mapInArrow(_search(rules), fields).toDF(*rows.columns[:-1], "secrets")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: their number by base kind, a digest of the base ones and a list of all."""
    docs = table(spark, folder, "documents")
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    base = [r.kind for r in BASE_RULES]
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in base]
    kinds = ", ".join(f"'{k}'" for k in base)
    digest = F.sha2(F.expr(listed.format(f"filter(secrets, s -> s.kind in ({kinds}))")), 256)
    return find_secrets(docs, docs.doc_id).select("doc_id", *counts, digest.alias("base_sha256"), F.expr(listed.format("secrets")).alias("spans"))
