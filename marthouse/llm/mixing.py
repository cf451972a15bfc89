"""Interleaves sources at target weights by Pfair scheduling.

Time is divided into slots of one block of documents each.  A source of weight w has the window from
floor((j - 1) / w) to ceil(j / w) for its j-th block, and of the blocks whose window has begun the
one with the earliest deadline takes the slot.  At every slot each source then lies less than one
block from its share.  With weights rounded to whole slots of a period the schedule repeats, so one
period is worked out and every document finds its place by a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.llm.storage import table

#: Documents in a block and slots in a period (more if there are very many sources).
BLOCK, PERIOD = 8, 1000
#: Without given weights a source weighs its size to this power, which favours small sources.
TEMPER = 0.7
#: Documents that are ranked together.
RANKED_ROWS = 20_000


def whole_slots(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """Slots of each source in a period: shares rounded by largest remainder, at least one each."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    slots = {s: max(1, int(x)) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
    while (left := period - sum(slots.values())) > 0:
        for s in by_rest[:left]:
            slots[s] += 1
    while (over := sum(slots.values()) - period) > 0:
        for s in sorted(slots, key=lambda s: (-slots[s], s))[:over]:
            slots[s] -= slots[s] > 1
    return slots


def schedule(slots: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """(source, block number, slot) over one period, by earliest deadline among released blocks."""
    period = sum(slots.values())
    waiting = [[] for _ in range(period + 1)]
    for s, n in slots.items():
        for j in range(n):
            waiting[j * period // n].append((-(-(j + 1) * period // n), s, j))
    ready, out = [], []
    for slot in range(period):
        for job in waiting[slot]:
            heapq.heappush(ready, job)
        _, s, j = heapq.heappop(ready)
        out.append((s, j, slot))
    return out


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, source_col: str = "source", seed: int = 0) -> DataFrame:
    """The rows of ``docs`` in their mixed order: all columns, with ``mix_epoch`` and ``mix_position``.

    Every row occurs at least once.  The mixture ends when the last source has been read through; a
    source that ends sooner starts again with the next ``mix_epoch``.  Positions run from 0 without
    gaps.  ``weights`` gives a weight above zero for every source; rows without a source form one
    named ''.  Within a source the order is random by ``seed``.  An empty table gives an empty
    result.  Columns that have the names of the two new ones are replaced.
    """
    docs = docs.drop("mix_epoch", "mix_position")
    columns = docs.columns
    rows = docs.withColumn("__source", F.coalesce(docs[source_col].cast("string"), F.lit("")))
    rows = rows.withColumn("__order", F.xxhash64(F.lit(seed), *[rows[c] for c in columns if c in ("doc_id", "n_chars", source_col)]))
    sizes = {r["__source"]: r["count"] for r in rows.groupBy("__source").count().collect()}
    if not sizes:
        return docs.withColumn("mix_epoch", F.lit(0).cast("long")).withColumn("mix_position", F.lit(0).cast("long"))
    if weights is not None and (missing := [s for s in sizes if weights.get(s, 0) <= 0]):
        raise ValueError(f"no weight above zero for {missing[:5]}")
    shares = {s: weights[s] if weights else n**TEMPER for s, n in sizes.items()}
    period = max(PERIOD, 8 * len(sizes))
    slots = whole_slots(shares, period)
    plan = schedule(slots)
    at = {(s, j): slot for s, j, slot in plan}
    last = {s: (n - 1) // BLOCK for s, n in sizes.items()}
    length = 1 + max(last[s] // slots[s] * period + at[s, last[s] % slots[s]] for s in sizes)

    spark = docs.sparkSession
    buckets = 1 + sum(sizes.values()) // RANKED_ROWS
    rows = rows.withColumn("__bucket", F.pmod(F.col("__order"), F.lit(buckets)))
    before = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("__source", "__bucket").count()
               .select("__source", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset")))
    by_order = Window.partitionBy("__source", "__bucket").orderBy("__order")
    facts = spark.createDataFrame([(s, n, slots[s], length * BLOCK // n + 1) for s, n in sizes.items()],
                                  "__source string, __size long, __slots long, __epochs long")
    places = spark.createDataFrame(plan, "__source string, __turn long, __slot long")
    ranked = (rows.withColumn("__rank", F.row_number().over(by_order)).join(offsets, ["__source", "__bucket"]).join(facts, "__source")
              .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__epochs"))))
              .withColumn("__index", F.expr("mix_epoch * __size + __offset + __rank - 1"))
              .withColumn("__turn", F.expr(f"__index div {BLOCK} % __slots")))
    return (ranked.join(places, ["__source", "__turn"])
            .withColumn("__slot", F.expr(f"__index div {BLOCK} div __slots * {period} + __slot"))
            .where(F.col("__slot") < length)
            .withColumn("mix_position", F.expr(f"__slot * {BLOCK} + __index % {BLOCK}"))
            .select(*columns, "mix_epoch", "mix_position"))


def mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed order of all documents, sources weighed by their tempered size."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "n_chars")
    return mixed(docs).select("doc_id", "source", "mix_epoch", "mix_position")
