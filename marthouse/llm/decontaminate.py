"""Finds benchmark items in documents within an edit distance, by the pigeonhole principle.

An item for which ``e`` errors are allowed is split into ``e + 1`` pieces.  Wherever the item occurs
with at most ``e`` errors, one piece occurs unchanged, so an exact search for all pieces misses
nothing.  Each hit is verified by Myers' bit-parallel edit distance around the place it points to.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.storage import table

#: Errors allowed, as a share of the item's characters.
ERRORS = 0.06
#: Items sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_ITEMS = 20_000


def normal(text: str) -> str:
    """Without case, with single spaces."""
    return " ".join(text.casefold().split())


def edit_distance(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any part of ``text`` (Myers, one bit per character)."""
    masks: dict[str, int] = {}
    for k, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for char in text:
        match = masks.get(char, 0)
        diagonal = ((match & up) + up ^ up | match | down) & full
        more, less = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(more & top) - bool(less & top)
        best = min(best, distance)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(diagonal | more) & full, more & diagonal
    return best


def _pieces(items: list[tuple[int, str]], errors: float) -> ahocorasick.Automaton:
    found: dict[str, list[tuple[int, str, int, int]]] = {}
    for item_id, text in items:
        allowed = int(len(text) * errors)
        cuts = [len(text) * k // (allowed + 1) for k in range(allowed + 2)]
        for a, b in zip(cuts, cuts[1:]):
            found.setdefault(text[a:b], []).append((item_id, text, b, allowed))
    automaton = ahocorasick.Automaton()
    for piece, uses in found.items():
        automaton.add_word(piece, uses)
    automaton.make_automaton()
    return automaton


def _inside_word(text: str, begin: int, end: int) -> bool:
    return text[begin - 1:begin].isalnum() and text[begin].isalnum() or text[end - 1].isalnum() and text[end:end + 1].isalnum()


def _found(text: str, automaton: ahocorasick.Automaton) -> set[int]:
    seen: set[int] = set()
    tried: set[tuple[int, int]] = set()
    for end, uses in automaton.iter(text):
        for item_id, item, piece_end, allowed in uses:
            begin = end + 1 - piece_end
            if item_id in seen or (item_id, begin) in tried:
                continue
            tried.add((item_id, begin))
            if not allowed:
                if not _inside_word(text, begin, end + 1):
                    seen.add(item_id)
                continue
            around = text[max(0, begin - allowed):begin + len(item) + allowed]
            if edit_distance(item, around) <= allowed:
                seen.add(item_id)
    return seen


def _search(items: list[tuple[int, str]], errors: float, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _pieces(items, errors)
        for batch in batches:
            before = batch.column(batch.num_columns - 1).to_pylist()
            hits = [sorted({*known, *_found(normal(value.as_py() or ""), automaton)}) if items else known
                    for value, known in zip(batch.column(text_at), before)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(hits, pa.list_(pa.int64()))], names=batch.schema.names)
    return run


def with_hits(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS) -> DataFrame:
    """The rows of ``docs`` with a last column ``__hits``: the benchmark items found in the text.

    Case and the kind of white space don't count.  Null and empty items match nothing, null
    texts hold nothing.  Items that are too short for errors match whole words only.  The benchmark is a stated set:
    it reaches the tasks in blocks of about ``BLOCK_ITEMS`` items, and each block passes over the rows once.
    """
    items = benchmark.select(benchmark["item_id"].cast("long").alias("item_id"), benchmark["text"].alias("text")).where("item_id is not null")
    blocks = 1 + items.count() // BLOCK_ITEMS
    out, text_at = docs.withColumn("__hits", F.array().cast("array<long>")), docs.columns.index("text")
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toLocalIterator()
        known = [(r.item_id, item) for r in rows if (item := normal(r.text or ""))]
        out = out.mapInArrow(_search(known, errors, text_at), out.schema)
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS) -> DataFrame:
    """``doc_id`` and ``item_ids``, the benchmark items found in it, for every row of ``docs`` (as ``with_hits``)."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return with_hits(texts, benchmark, errors).select("doc_id", F.col("__hits").alias("item_ids"))


def clean(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, those without an id included; columns as they are."""
    return with_hits(docs, benchmark, errors).where("size(__hits) = 0").select(*docs.columns)


def contaminated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.withColumn("contaminated", F.size("item_ids") > 0)
