"""Global ranks and equal-count buckets that do not funnel through one task.

A window ``ORDER BY`` without ``PARTITION BY`` (``ntile``, ``row_number``)
moves every row into a single partition.  Here the frame is range
partitioned on the order columns, sorted within each partition and
materialised; each row's position inside its partition plus the sizes of
the partitions before it gives the global position.  Only one row per
partition ever reaches a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marthouse.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id = partition id << 33 | position in partition


def global_row_number(df: DataFrame, order_cols: list, name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Attach the 1-based position of each row in the total order ``order_cols``.

    ``order_cols`` must order rows totally (end with a unique key).  The
    ranked frame is checkpointed to the shared folder, which both fixes the
    positions and cuts lineage before the offset join.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    placed = (df.repartitionByRange(n_parts, *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    placed = placed.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)) \
                   .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the partition count, so safe to sort
    # in one task and to broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1))
            .drop("_mid", "_part", "_local", "_offset"))


def bucket_of(position: Column, total: Column, buckets: int) -> Column:
    """``ntile`` bucket (1-based) of a 1-based position among ``total`` rows.

    With N rows and n buckets the first ``N mod n`` buckets hold one extra row.
    """
    r = position - F.lit(1)
    q = F.floor(total / F.lit(buckets))
    rem = total - q * F.lit(buckets)
    big = rem * (q + F.lit(1))
    return F.when(r < big, F.floor(r / (q + F.lit(1))) + F.lit(1)) \
            .otherwise(rem + F.floor((r - big) / q) + F.lit(1)).cast("int")


def quantile_score(df: DataFrame, value_col: str, key_col: str, buckets: int = 5,
                   out_col: str = "score") -> DataFrame:
    """Exact equal-count buckets by ascending ``(value, key)``; bucket ``buckets`` is the largest."""
    ranked = global_row_number(df, [F.col(value_col), F.col(key_col)], "_pos")
    total = ranked.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return ranked.withColumn(out_col, bucket_of(F.col("_pos"), F.lit(total), buckets)).drop("_pos")


def approx_quantile_score(df: DataFrame, value_col: str, key_col: str, buckets: int = 5,
                          out_col: str = "score", accuracy: int = 10_000) -> DataFrame:
    """Equal-count buckets from approximate boundaries: no sort and no shuffle of the rows.

    A boundary is a value and, among the rows tied at it, a key, both from
    ``percentile_approx``; each is off by at most ``1/accuracy`` of the rows.
    Ties are split by key as in the exact score, and the score never falls
    as the value grows.  Values and keys are numbers, dates or times; a NULL
    value gets bucket 1.
    """
    total = df.count()
    q, rem = divmod(total, buckets)
    cuts = [c for c in (b * q + min(b, rem) for b in range(1, buckets)) if 0 < c < total]
    if not cuts:
        return df.withColumn(out_col, F.lit(1))
    value, key = F.col(value_col), F.col(key_col)
    bounds = df.agg(F.percentile_approx(value, [(c - 0.5) / total for c in cuts], accuracy).alias("v")).first()["v"]
    if bounds is None:
        return df.withColumn(out_col, F.lit(1))
    bounds = [F.lit(v).cast(df.schema[value_col].dataType) for v in bounds]
    sizes = df.agg(*[F.count_if(value < v) for v in bounds], *[F.count_if(value == v) for v in bounds]).first()
    # The share of the tied rows that still belongs below the boundary.
    shares = [(c - below - 0.5) / tied if tied else 0.0 for c, below, tied in zip(cuts, sizes, sizes[len(cuts):])]
    keys = df.agg(*[F.percentile_approx(F.when(value == v, key), min(max(share, 0.0), 1.0), accuracy)
                    for v, share in zip(bounds, shares)]).first()
    score = F.lit(1)
    for v, k, share in zip(bounds, keys, shares):
        tie_above = F.lit(True) if share < 0 or k is None else key > F.lit(k).cast(df.schema[key_col].dataType)
        score = score + F.when((value > v) | ((value == v) & tie_above), 1).otherwise(0)
    return df.withColumn(out_col, score)
