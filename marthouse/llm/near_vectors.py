"""Near-duplicate embeddings: exact threshold pairs by cover trees, over blocks of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.components import components
from marthouse.llm.cover_tree import CoverTree, near_pairs
from marthouse.llm.storage import table, written

#: Distinct vectors in a block, on average; one task takes two blocks of a label.
BLOCK = 2048


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _join(least: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, copies, block = (group.column(c).to_numpy() for c in ("rep", "copies", "block"))
        vectors = np.stack(group.column("embedding").to_pylist()).astype(float)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        sides = [np.flatnonzero(block == k) for k in np.unique(block)]
        own = group.column("own")[0].as_py()
        trees = [CoverTree(vectors[s]) for s in sides] if own or len(sides) == 2 else []
        counts, parent, links = np.zeros(len(ids), np.int64), list(range(len(ids))), []
        if trees:
            for i, j in near_pairs(trees[0], trees[-1], least):
                i, j = sides[0][i], sides[-1][j]
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
                for p, q in zip(i.tolist(), j.tolist()):
                    a, b = _root(parent, p), _root(parent, q)
                    if a != b:
                        parent[a] = b
                        links.append((ids[p], ids[q], 0))
        hit = np.flatnonzero(counts)
        a, b = [x[0] for x in links], [x[1] for x in links]
        return pa.table({"a": pa.array([*a, *ids[hit]], pa.int64()), "b": pa.array([*b, *ids[hit]], pa.int64()),
                         "n": pa.array([*[0] * len(a), *counts[hit]], pa.int64())})
    return run


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links vectors of one label whose cosine similarity is ``least`` or more, in double precision.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns for each row ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id reachable, itself
    included) and ``kept``.  Null or zero vectors, vectors with null or non-finite components and
    rows without a label or id link with nothing; vectors of different lengths don't link.  Rows that
    repeat an id, label and vector count once.  Equal vectors are compared with others only once.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = rows.where("""vec_id is not null and label is not null and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    members = usable.distinct()
    classes = written(members.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
                      .withColumn("length", F.size("embedding")), "vectors")
    sizes = classes.groupBy("label", "length").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (classes.join(sizes, ["label", "length"]).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    found = written(placed.withColumn("own", low == high)
                    .groupBy("label", "length", low.alias("low"), high.alias("high"))
                    .applyInArrow(_join(least), "a long, b long, n long"), "near")
    tied = components(found.where("a <> b").select("a", "b"))
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("n"))
    known = (classes.join(counts, classes.rep == counts.a, "left").join(tied, classes.rep == tied.id, "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "rep").alias("c")))
    by_id = (members.join(known, ["label", "embedding"]).groupBy(F.col("vec_id").alias("__id"))
             .agg(F.max("n").alias("n"), F.min("c").alias("c")))
    out = rows.select("vec_id").join(by_id, F.col("vec_id") == F.col("__id"), "left")
    return (out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("c", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(table(spark, folder, "embeddings"))
