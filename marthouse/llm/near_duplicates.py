"""Near-duplicate documents by word shingles: SetSketch registers, banding, likelihood, exact check.

1. Each document's shingle set becomes a SetSketch: per register, the smallest of the set's
   exponentially distributed hash values, truncated to a whole power of a base near 1.  Documents
   with equal sets fall into one class that is represented by its smallest id.
2. Registers are banded.  Documents that agree on all registers of one band are tied together, and
   the tied groups become the candidate groups.
3. Large candidate groups are cut into blocks, and each pair of blocks is one task.  A task
   estimates all its pairs jointly by likelihood from the registers and confirms the likely ones on
   the full shingle sets, skipping pairs that are connected already.
4. The confirmed links give connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.components import components
from marthouse.llm.shingles import mix, shingle_sets
from marthouse.llm.storage import table, written

REGISTERS = 120
#: Chance with which a pair at the threshold may agree on no band and be missed.
MISSED = 1e-4
BASE, RATE = 1.001, 20.0
#: Standard errors by which an estimate may fall below the threshold and still be checked exactly.
SLACK = 4.0
#: Documents and shingles that one side of a task holds, on average.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 20
_rng = np.random.default_rng(7)
_SEEDS = _rng.integers(1, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEEDS = _rng.integers(1, 2**64, REGISTERS, np.uint64)


def band_rows(percent: int) -> int:
    """The most registers in a band for which a pair at the threshold is missed no more often than ``MISSED``."""
    fits = [r for r in range(1, 13) if REGISTERS % r == 0 and (1 - (percent / 100)**r)**(REGISTERS // r) <= MISSED]
    return max(fits, default=1)


def smallest_hashes(found: np.ndarray) -> np.ndarray:
    """For each register the smallest hash over a set; minima of parts merge by taking the smaller."""
    low = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for k in range(0, len(found), 1024):
        part = found[k:k + 1024]
        np.minimum(low, (part[None, :] * _SEEDS[:, None]).min(axis=1), out=low)
    return low


def registers(low: np.ndarray) -> np.ndarray:
    """SetSketch register values of the smallest hashes: exponential values on a logarithmic scale."""
    value = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype(np.uint16)


def likely(sizes_a: np.ndarray, sizes_b: np.ndarray, more: np.ndarray, less: np.ndarray, at: float) -> np.ndarray:
    """Whether the likelihood of the registers of two sets is highest at a Jaccard similarity above ``at``.

    ``more`` and ``less`` count registers in which the first sketch is larger or smaller.  The log
    likelihood is concave, so its slope at ``at`` decides.
    """
    u = sizes_a / (sizes_a + sizes_b)
    v = 1 - u
    scale, step = np.log(BASE), (BASE - 1) / BASE
    with np.errstate(divide="ignore", invalid="ignore"):
        x, y = u - v * at, v - u * at
        px, py = -np.log1p(-x * step) / scale, -np.log1p(-y * step) / scale
        dx, dy = step / (1 - x * step) / scale, step / (1 - y * step) / scale
        slope = -more * v * dx / px - less * u * dy / py + (REGISTERS - more - less) * (v * dx + u * dy) / (1 - px - py)
    return (x > 0) & (y > 0) & (slope >= 0)


SKETCH = "doc_id long, n_shingles long, d1 long, d2 long, registers binary, bands array<long>"


def _sketch(rows: int):
    bands = REGISTERS // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, lows = [], [], []
            for found in shingle_sets(batch.column(1)):
                sizes.append(len(found))
                digests.append((found.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(found + np.uint64(len(found))))))
                lows.append(smallest_hashes(found))
            if not sizes:
                continue
            regs = registers(np.stack(lows))
            keys = mix((regs.astype(np.uint64) * _BAND_SEEDS).reshape(-1, bands, rows).sum(axis=2, dtype=np.uint64)
                       + np.arange(bands, dtype=np.uint64))
            digest = np.array(digests, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                 pa.array([r.tobytes() for r in regs], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel())],
                names=["doc_id", "n_shingles", "d1", "d2", "registers", "bands"])
    return run


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _links(ids: np.ndarray, regs: np.ndarray, sets: list[np.ndarray], side: np.ndarray,
           percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links within one block, or between two (``side``)."""
    n, sizes = len(ids), np.array([len(s) for s in sets], float)
    share = percent / 100
    at = max(0.01, share - SLACK * np.sqrt(share * (1 - share) / REGISTERS))
    parent = list(range(n))
    rows, cols, same = [], [], []
    split = len(np.unique(side)) > 1
    for i in range(n - 1):
        other = np.arange(i + 1, n)
        if split:
            other = other[side[i + 1:] != side[i]]
        fits = np.minimum(sizes[other], sizes[i]) * 100 >= percent * np.maximum(sizes[other], sizes[i])
        other = other[fits]
        if len(other):
            more, less = (regs[i] > regs[other]).sum(axis=1), (regs[i] < regs[other]).sum(axis=1)
            good = likely(np.full(len(other), sizes[i]), sizes[other], more, less, at)
            rows.append(np.full(good.sum(), i))
            cols.append(other[good])
            same.append(REGISTERS - (more + less)[good])
    if not rows:
        return
    order = np.argsort(-np.concatenate(same), kind="stable")
    for i, j in zip(np.concatenate(rows)[order].tolist(), np.concatenate(cols)[order].tolist()):
        a, b = _root(parent, i), _root(parent, j)
        if a == b:
            continue
        both = np.sort(np.concatenate([sets[i], sets[j]]))
        common = int((both[1:] == both[:-1]).sum())
        if 100 * common >= percent * (len(both) - common):
            parent[a] = b
            yield int(ids[i]), int(ids[j])


def _confirm(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        cluster = group.column("cluster").to_numpy()
        ids, side = group.column("doc_id").to_numpy(), group.column("block").to_numpy()
        regs = np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        texts = group.column("text")
        sets = [s for chunk in texts.chunks for s in shingle_sets(chunk)]
        order = np.argsort(cluster, kind="stable")
        cuts = np.flatnonzero(np.diff(cluster[order])) + 1
        found = [pair for part in np.split(order, cuts)
                 for pair in _links(ids[part], regs[part], [sets[k] for k in part], side[part], percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (whether that is its own id).  Null and
    wordless texts link with nothing.  Rows under one id count as one document.  A row without an
    id links with nothing, has no component and is kept.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    sketches = written(texts.mapInArrow(_sketch(band_rows(percent)), SKETCH), "sketches")
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = written(full.groupBy("d1", "d2").agg(F.min("doc_id").alias("rep")), "classes")
    reps = full.join(classes, (full.doc_id == classes.rep) & (full.d1 == classes.d1) & (full.d2 == classes.d2), "left_semi")

    keys = reps.select("doc_id", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    tied = components(keys.join(buckets, "band").where("doc_id > low").select("doc_id", "low"))
    tied = tied.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
    members = written(reps.select("doc_id", "n_shingles", "registers").join(tied, "doc_id"), "members")
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    total = members.agg(F.count("*"), F.sum("n_shingles")).first()
    bins = 1 + max(total[0] // BLOCK_DOCS, (total[1] or 0) // BLOCK_SHINGLES)
    placed = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    tasks = (placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins)))
                         .otherwise(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))))
             .select("task", "cluster", "block", "doc_id", "registers"))
    # Members follow the number of documents, so they are never broadcast to the texts.
    links = (tasks.join(texts.hint("merge"), "doc_id").groupBy("task")
             .applyInArrow(_confirm(percent), "a long, b long"))
    found = components(links)

    of_class = classes.join(found, classes.rep == found.id, "left").select("d1", "d2", F.coalesce("component", "rep").alias("c"))
    out = sketches.select("doc_id", "n_shingles", "d1", "d2").join(of_class, ["d1", "d2"], "left")
    own_id = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("c")).otherwise(F.col("doc_id"))
    return (out.select("doc_id", "n_shingles", own_id.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, its columns as they are.

    The document with the smallest id stays.  Rows that repeat an id and text are reduced to one.
    """
    kept = near_duplicates(docs, percent).where("kept").select(F.col("doc_id").alias("__id"))
    return (docs.join(kept, docs.doc_id.eqNullSafe(F.col("__id")), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(table(spark, folder, "documents"), percent=85)
