"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends where the hash is the smallest for
``RADIUS`` bytes on both sides.  Cuts depend on nearby bytes only, so a passage is cut alike wherever
it stands, and inserted text shifts no later chunk.  Chunks are compared by digest over the whole
corpus; all but the first occurrence are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.llm.copies import copies_in_batch, own_number
from marthouse.llm.repeated_text import cut_ranges, merged_ranges
from marthouse.llm.shingles import mix, powers
from marthouse.llm.storage import table
from marthouse.llm.texts import text_blocks

RADIUS = 20
#: Bytes before a cut that decide on it: hashes of ``RADIUS`` places, each over 16 bytes.
REACH = RADIUS + 15
#: Repeated chunks in a row are removed from this many bytes on; shorter ones may be common phrases.
LEAST = 64
_gear = np.random.default_rng(5).integers(1, 2**16, 256, np.uint16)
_byte = np.random.default_rng(6).integers(1, 2**64, (2, 256), np.uint64)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the hash of the last 16 bytes: every step shifts by one bit and adds the byte's number."""
    out = _gear[data]
    for k in (1, 2, 4, 8):
        out[k:] = out[k:] + (out[:-k] << np.uint16(k))
    return out


def _rolling_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        x = np.minimum(x[:-step], x[step:])
        span += step
    return x


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks of a block of texts; the end of a text always ends a chunk.

    Other cuts need all bytes that decide on them in one text, so equal texts are cut alike
    whatever texts are beside them.
    """
    n = len(data)
    ends = offsets[1:]
    if n > 2 * RADIUS:
        low = _rolling_min(gear := gear_hashes(data), RADIUS)
        middle = gear[RADIUS:n - RADIUS]
        cut = (middle < low[:len(middle)]) & (middle <= low[RADIUS + 1:RADIUS + 1 + len(middle)])
        at = np.flatnonzero(cut) + RADIUS
        text = np.searchsorted(offsets, at, "right") - 1
        inside = (at - REACH >= offsets[text]) & (at + RADIUS < offsets[text + 1])
        ends = np.concatenate([ends, at[inside] + 1])
    return np.unique(ends[ends > 0])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
        for row, data, offsets in text_blocks(batch.column(1), 1 << 20):
            ends = chunk_ends(data, offsets)
            if not len(ends):
                continue
            starts = np.concatenate([[0], ends[:-1]])
            up, down = powers(len(data))
            digests = []
            for numbers in _byte:
                sums = np.zeros(len(data) + 1, np.uint64)
                np.cumsum(numbers[data] * up[:len(data)], out=sums[1:])
                digests.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)).view(np.int64))
            text = np.searchsorted(offsets, starts, "right") - 1
            found.append((*digests, ids[row + text], starts - offsets[text], ends - offsets[text]))
        if found:
            d1, d2, doc, start, end = (np.concatenate(x) for x in zip(*found))
            copy = copies_in_batch((d1, d2), doc, start)
            d1 = np.where(copy, own_number(doc, start), d1)
            yield pa.RecordBatch.from_arrays([pa.array(d1), pa.array(d2, mask=copy), pa.array(doc), pa.array(start), pa.array(end)],
                                             names=["d1", "d2", "doc_id", "start", "end"])


def repeated_chunks(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id`` and ``spans``: ranges of at least ``least`` bytes made of chunks that also occur earlier.

    Earlier means in a document with a smaller id or before in the same one.  Documents without such
    ranges have no row; neither have null and empty texts and rows without an id.  Rows that repeat
    an id with its text count once.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).where("doc_id is not null")
    found = texts.mapInArrow(_chunks, "d1 long, d2 long, doc_id long, start long, end long")
    same = Window.partitionBy("d1", "d2").orderBy("doc_id", "start")
    again = (found.withColumn("head", F.first(F.struct("doc_id", "start")).over(same))
             .where(F.col("d2").isNull() | (F.col("head") != F.struct("doc_id", "start"))).select("doc_id", "start", "end"))
    return merged_ranges(again, least)


def repeated_chunks_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in repeated chunks, where, and a digest of what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cut = cut_ranges(docs, repeated_chunks(docs))
    return cut.select(
        "doc_id", F.expr("cast(octet_length(coalesce(text, '')) as bigint)").alias("n_bytes"),
        F.expr("aggregate(coalesce(__spans, array()), 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.coalesce("__spans", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")).alias("spans"),
        F.sha2("__kept", 256).alias("kept_sha256"))
