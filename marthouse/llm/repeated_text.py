"""Exact substring deduplication: every stretch of bytes that also starts earlier in the corpus is removed.

1. Each text is cut into neighbourhoods: runs of 100-byte windows that share their smallest hash of
   32 consecutive bytes.  Equal windows always carry equal smallest hashes, so only neighbourhoods
   under one hash have to be compared, and a hash that occurs once ends there.
2. A neighbourhood whose bytes are the same as an earlier one's is repeated as a whole; one of each
   such class goes on.
3. The neighbourhoods that differ but share a hash (where a repeated passage begins, ends or was
   edited) are brought together and their suffixes are sorted blockwise (``suffixes``).  Where very
   many texts share a passage, these are dealt to the tasks window by window.
4. Repeated windows are merged into maximal ranges for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.llm.copies import copies_in_batch, own_number
from marthouse.llm.shingles import mix, powers
from marthouse.llm.storage import table, written
from marthouse.llm.suffixes import repeated
from marthouse.llm.texts import text_blocks

LENGTH, GRAM = 100, 32
#: Bytes of neighbourhoods whose suffixes are sorted together; a task's Python process takes up to 60 times as much.
SORT_BYTES = 1 << 20
#: Bytes of differing neighbourhoods under one hash from which they are dealt to many tasks window by window.
CROWDED_BYTES = 4 << 20
#: Crowded neighbourhoods that are cut into windows together.
SPREAD_ROWS = 1024
_byte = np.random.default_rng(11).integers(1, 2**64, 256, np.uint64)


def _neighbourhoods(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(hash, digest, text number, first window, last window, whether it may repeat itself) of each run."""
    n, reach = len(data), length - GRAM + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte[data] * up[:n], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    low, span = grams, 1
    while span < reach:
        step = min(span, reach - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    valid = np.zeros(len(low) + 1, np.int8)
    sizes = np.diff(offsets)
    fits = sizes >= length
    np.add.at(valid, offsets[:-1][fits], 1)
    np.add.at(valid, offsets[1:][fits] - length + 1, -1)
    valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    change = np.ones(len(low) + 1, bool)
    change[1:-1] = (low[1:] != low[:-1]) | (valid[1:] != valid[:-1])
    cuts = np.flatnonzero(change)
    live = valid[cuts[:-1]]
    first, last = cuts[:-1][live], cuts[1:][live] - 1
    text = np.searchsorted(offsets, first, "right") - 1
    split = np.flatnonzero(text != np.searchsorted(offsets, last, "right") - 1)
    assert not len(split)
    key = low[first]
    digest = mix((sums[last + length] - sums[first]) * down[first] + (last - first).astype(np.uint64))
    periodic = last - first >= reach
    for at in range(0, len(first), 16384):
        part = slice(at, at + 16384)
        near = np.arange(reach)
        begins = (grams[first[part, None] + near] == key[part, None]).argmax(axis=1) + first[part]
        ends = reach - 1 - (grams[last[part, None] + near] == key[part, None])[:, ::-1].argmax(axis=1) + last[part]
        periodic[part] |= begins != ends
    return key, digest, text, first - offsets[text], last - offsets[text], periodic


def _cut(length: int):
    """Neighbourhoods of each text; the digest is null where an earlier one of the same batch is equal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
            for row, data, offsets in text_blocks(batch.column(1), 1 << 18):
                if len(data) >= length:
                    key, digest, text, first, last, periodic = _neighbourhoods(data, offsets, length)
                    found.append((key.view(np.int64), digest.view(np.int64), ids[row + text], first << 32 | (last - first) << 1 | periodic))
            if found:
                key, digest, doc, span = (np.concatenate(x) for x in zip(*found))
                found.clear()
                copy = copies_in_batch((key, digest), doc, span)
                key = np.where(copy, own_number(doc, span), key)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(digest, mask=copy), pa.array(doc), pa.array(span)],
                                                 names=["h", "digest", "doc_id", "span"])
    return run


def _spread(length: int):
    """Cuts crowded neighbourhoods into their windows and deals these by content, one row for each.

    A window that equals an earlier one of the same batch is settled: it goes on without its bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crowded = batch.column("crowded")
            yield batch.filter(pc.invert(crowded)).select(["h", "doc_id", "first", "part"])
            many = batch.filter(crowded).sort_by([("doc_id", "ascending"), ("first", "ascending")])
            for at in range(0, len(many), SPREAD_ROWS):
                some = many.slice(at, SPREAD_ROWS)
                views = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(x, np.uint8), length) for x in some.column("part").to_pylist()]
                sizes = np.array([len(v) for v in views])
                ids = np.repeat(some.column("doc_id").to_numpy(), sizes)
                first = np.repeat(some.column("first").to_numpy() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                windows = np.concatenate(views).view(f"V{length}").ravel()
                _, head, same = np.unique(windows, return_index=True, return_inverse=True)
                copy = head[same] != np.arange(len(windows))
                parts = pa.array([None if c else w.tobytes() for c, w in zip(copy.tolist(), windows)], pa.binary())
                by_content = (np.frombuffer(windows.tobytes(), np.uint8).reshape(-1, length) * powers(length)[0][:length]).sum(axis=1, dtype=np.uint64)
                key = np.where(copy, own_number(ids, first), mix(by_content).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids), pa.array(first), parts], names=["h", "doc_id", "first", "part"])
    return run


def _sort_blocks(length: int):
    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids, first = rows.column("doc_id").to_numpy(), rows.column("first").to_numpy()
        parts = [np.frombuffer(x, np.uint8) for x in rows.column("part").to_pylist()]
        order = np.lexsort((first, ids))
        ids, first, parts = ids[order], first[order], [parts[k] for k in order]
        windows = np.array([len(p) - length + 1 for p in parts])
        begins = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
        before = np.repeat(np.cumsum(windows) - windows, windows)
        within = np.arange(len(before)) - before
        data = np.concatenate([*parts, np.zeros(length + 48, np.uint8)])
        hit = np.flatnonzero(repeated(data, np.repeat(begins, windows) + within, length))
        doc, place = np.repeat(ids, windows)[hit], (np.repeat(first, windows) + within)[hit]
        new = np.ones(len(hit), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)
        end = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(hit) - 1]]) if len(hit) else np.empty(0, int)
        return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(place[new]), pa.array(place[end] + length)],
                                          names=["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            settled = pc.is_null(batch.column("part"))
            if pc.any(settled).as_py():
                ids, first = (batch.filter(settled).column(c) for c in ("doc_id", "first"))
                yield pa.RecordBatch.from_arrays([ids, first, pc.add(first, length)], names=["doc_id", "start", "end"])
                batch = batch.filter(pc.invert(settled))
            keys = batch.column("h").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)] if len(keys) else []
            if held and len(keys) and size >= SORT_BYTES and held[-1].column("h")[-1].as_py() != keys[0]:
                yield block(pa.Table.from_batches(held))
                held, size = [], 0
            sizes = np.concatenate([[0], np.cumsum([len(x) for x in batch.column("part").to_pylist()])]) if len(keys) else []
            at = 0
            for cut in cuts[1:-1]:
                if size + sizes[cut] - sizes[at] >= SORT_BYTES:
                    yield block(pa.Table.from_batches([*held, batch.slice(at, cut - at)]))
                    held, size, at = [], 0, cut
            if len(keys) > at:
                held.append(batch.slice(at))
                size += sizes[-1] - sizes[at]
        if held:
            yield block(pa.Table.from_batches(held))
    return run


def repeated_ranges(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The maximal ranges of UTF-8 bytes that are covered by repeated strings of ``length`` bytes.

    A string is repeated if it also starts in a document with a smaller id or earlier in its own
    document; strings never cross documents.  Returns ``doc_id`` and ``spans``, an ascending array of
    (start, end) with the end left out, for documents that have any.  Null and short texts have none,
    nor have rows without an id and ids under which different texts are stored.  Rows that repeat an
    id with its text count once.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).where("doc_id is not null")
    unclear = (texts.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
               .where("a <> b").select("doc_id"))
    texts = texts.join(written(unclear, "unclear"), "doc_id", "left_anti")
    runs = texts.mapInArrow(_cut(length), "h long, digest long, doc_id long, span long")
    group = Window.partitionBy("h")
    same = Window.partitionBy("h", "digest").orderBy("doc_id", "span")
    judged = written(
        runs.withColumn("head", F.first(F.struct("doc_id", "span")).over(same))
        .withColumn("mixed", F.min("digest").over(group) != F.max("digest").over(group))
        .withColumn("copy", F.col("digest").isNull() | (F.col("head") != F.struct("doc_id", "span")))
        .where("copy or mixed or span % 2 = 1")
        .select("h", "doc_id", "copy", F.shiftright("span", 32).alias("first"),
                F.expr("shiftright(span & 4294967295, 1)").alias("more")), "neighbourhoods")
    unsettled = judged.where("not copy").select("h", "doc_id", "first", "more").distinct()
    crowded = written(unsettled.groupBy("h").agg(F.sum(F.col("more") + length).alias("bytes"))
                      .where(F.col("bytes") >= CROWDED_BYTES).select("h", F.lit(True).alias("crowded")), "crowded")
    parts = (unsettled.join(crowded, "h", "left").join(texts, "doc_id")
             .select("h", "doc_id", "first", F.coalesce("crowded", F.lit(False)).alias("crowded"),
                     F.expr(f"substring(cast(text as binary), cast(first + 1 as int), cast(more + {length} as int))").alias("part")))
    sorted_ = (parts.mapInArrow(_spread(length), "h long, doc_id long, first long, part binary")
               .repartition("h").sortWithinPartitions("h")
               .mapInArrow(_sort_blocks(length), "doc_id long, start long, end long"))
    ranges = judged.where("copy").select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("more") + length).alias("end"))
    return merged_ranges(ranges.union(sorted_))


def merged_ranges(ranges: DataFrame, least: int = 1) -> DataFrame:
    """``doc_id`` and its (start, end) ranges joined where they touch, without those shorter than ``least``."""
    by_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("new").over(by_doc.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .where(F.col("end") - F.col("start") >= least)
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


#: The bytes of ``data`` outside ``spans``; hexadecimal digits carry the pieces, as they join like text.
KEPT_BYTES = """if(spans is null, data, unhex(concat_ws('', transform(
    sequence(0, size(spans)), k -> hex(substring(data,
        cast(if(k = 0, 0, spans[k - 1].end) + 1 as int),
        cast(if(k = size(spans), octet_length(data), spans[k].start) - if(k = 0, 0, spans[k - 1].end) as int)))))))"""


def cut_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``docs`` with the columns ``__spans`` and ``__kept``: its ranges, and the bytes of ``text`` outside them."""
    found = ranges.select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    kept = KEPT_BYTES.replace("data", "cast(coalesce(text, '') as binary)").replace("spans", "__spans")
    return docs.join(found, docs.doc_id == F.col("__id"), "left").withColumn("__kept", F.expr(kept)).drop("__id")


#: Ranges narrowed to whole characters: a begin inside a character moves on, an end inside one moves back.
WHOLE_CHARACTERS = """filter(transform(__spans, s -> struct(
    s.start + length(regexp_extract(hex(substring(cast(text as binary), cast(s.start + 1 as int), 3)), '^(?:[89AB].)*', 0)) div 2 as start,
    s.end - if(hex(substring(cast(text as binary), cast(s.end + 1 as int), 1)) rlike '^[89AB]',
               length(regexp_extract(hex(substring(cast(text as binary), cast(s.end - 2 as int), 3)), '([C-F].(?:[89AB].)*)$', 1)) div 2,
               0) as end)), s -> s.start < s.end)"""


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated stretches cut from ``text``, whole characters at a time; other columns stay.

    A document of which nothing is left is dropped; texts that were empty or null before stay.
    """
    found = repeated_ranges(docs, length).select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    cut = docs.join(found, docs.doc_id == F.col("__id"), "left").withColumn("__spans", F.expr(WHOLE_CHARACTERS))
    left = F.expr(f"cast({KEPT_BYTES.replace('data', 'cast(text as binary)').replace('spans', '__spans')} as string)")
    return (cut.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(left))
            .where("__spans is null or text <> ''").select(*docs.columns))


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cut = cut_ranges(docs, repeated_ranges(docs))
    return cut.select(
        "doc_id", F.expr("cast(octet_length(coalesce(text, '')) as bigint)").alias("n_bytes"),
        F.expr("aggregate(coalesce(__spans, array()), 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.expr("cast(coalesce(size(__spans), 0) as bigint)").alias("n_spans"), F.sha2("__kept", 256).alias("kept_sha256"))
