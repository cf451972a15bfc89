"""Per-key selections: latest rows with ties, first row per key, changes, streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """Every row whose timestamp equals its key's maximum (ties all kept).

    The maximum comes from a partially aggregated group-by and is joined back
    on ``(keys, ts)``; a hot key's rows spread over many join partitions
    because their timestamps differ, unlike a window over the key.
    """
    maxima = df.groupBy(*keys).agg(F.max(ts_col).alias(ts_col))
    return df.join(maxima, keys + [ts_col], "inner")


def first_per(df: DataFrame, keys: list[str], order_cols: list[str], latest: bool = False,
              keep: list[str] | None = None) -> DataFrame:
    """One row per key: the smallest (or, with ``latest``, greatest) by ``order_cols``.

    Remaining columns break ties, so the choice is deterministic.  A min or
    max over a struct aggregates partially on the map side.
    """
    keep = keep or [c for c in df.columns if c not in keys]
    order = list(order_cols) + [c for c in keep if c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order])
    pick = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(
        *keys, *[F.col(f"_pick.{c}").alias(c) for c in keep])


def streaks(days: DataFrame, keys: list[str], day_col: str = "day") -> DataFrame:
    """Runs of consecutive days per key (gaps and islands).

    Input holds distinct ``(keys, day)``; output one row per run with
    ``run_start``, ``run_end`` and ``run_days``.
    """
    w = Window.partitionBy(*keys).orderBy(day_col)
    labelled = days.withColumn("_island", F.date_sub(F.col(day_col), F.row_number().over(w).cast("int")))
    return (labelled.groupBy(*keys, "_island")
            .agg(F.min(day_col).alias("run_start"), F.max(day_col).alias("run_end"),
                 F.count(F.lit(1)).alias("run_days"))
            .drop("_island"))


def symmetric_pairs(df: DataFrame, a: str, b: str, left: str = "user_left", right: str = "user_right") -> DataFrame:
    """Unordered distinct pairs as ``(least, greatest)``; self-pairs dropped."""
    return (df.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
            .select(F.least(a, b).alias(left), F.greatest(a, b).alias(right))
            .distinct())
