"""Connected components of a link table, without collecting nodes or groups anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marthouse.llm.storage import written


def _attach(edges: DataFrame) -> DataFrame:
    """For each node ``u`` of (u, v) rows, its smallest neighbour or itself as ``low``."""
    lows = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return edges.join(lows, "u")


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links`` (two id columns), component being the smallest id reached.

    Alternates two steps until nothing changes: every larger neighbour of a node is tied to the
    node's smallest neighbour, then every smaller one is.  The number of links never grows and a
    node with very many links is only ever grouped by a minimum or joined, which Spark splits.
    Null ids are left out; an empty table gives an empty result.
    """
    a, b = links.columns[:2]
    edges = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("v", "u")).where("u != v")
        large = _attach(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _attach(large)
        edges = written(small.select("u", F.col("low").alias("v"))
                        .union(small.select(F.col("v").alias("u"), F.col("low").alias("v"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
        seen = state
