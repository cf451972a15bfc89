"""Data-quality jobs: constraints a database would enforce, reported as offending rows.

Parquet enforces no keys or checks, so each constraint becomes a query
that returns the rows breaking it; loads fail on them unless told to
quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_values(df: DataFrame, required: list[str]) -> Column:
    """True where any required column is NULL."""
    out = None
    for c in required:
        cond = F.col(c).isNull()
        out = cond if out is None else (out | cond)
    return out if out is not None else F.lit(False)


def check_schema(df: DataFrame, spec: dict[str, tuple], keep: list[str]) -> DataFrame:
    """One row per (row, failed column check): NOT NULL, type and maximum length, all in one pass.

    ``spec`` maps a column to ``(type, nullable, max_length)``; a text value
    that does not convert to ``type`` fails the type check, a missing
    column fails every row.  Returns ``keep`` columns plus ``column`` and
    ``check``.
    """
    failures = []
    for name, (dtype, nullable, max_len) in spec.items():
        if name not in df.columns:
            failures.append(F.struct(F.lit(name).alias("column"), F.lit("missing").alias("check")))
            continue
        c = F.col(name)
        if not nullable:
            failures.append(F.when(c.isNull(), F.struct(F.lit(name).alias("column"), F.lit("not_null").alias("check"))))
        if dtype:
            bad_type = c.isNotNull() & c.cast("string").try_cast(dtype).isNull()
            failures.append(F.when(bad_type, F.struct(F.lit(name).alias("column"), F.lit("type").alias("check"))))
        if max_len:
            too_long = F.length(c.cast("string")) > F.lit(max_len)
            failures.append(F.when(too_long, F.struct(F.lit(name).alias("column"), F.lit("length").alias("check"))))
    if not failures:
        return df.select(*keep, F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("check")) \
            .limit(0)
    found = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(found).alias("f")).select(*keep, "f.column", "f.check")


def check_unique(df: DataFrame, keys: list[str], count_col: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with their row count (NULL parts compare equal)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_references(child: DataFrame, parent: DataFrame, child_keys: list[str],
                     parent_keys: list[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (a NULL key passes)."""
    parent_keys = parent_keys or child_keys
    has_null = missing_values(child, child_keys)
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_keys, child_keys)]) \
        .where(~missing_values(parent, child_keys)).distinct()
    return child.where(~has_null).join(parents, child_keys, "left_anti").select(*child.columns)


class DataQualityError(RuntimeError):
    """Raised when a load meets rows that break a constraint."""


def fail_on_rows(df: DataFrame, what: str, sample: int = 5) -> None:
    """Raise if ``df`` has rows, quoting a few of them."""
    rows = df.limit(sample).collect()
    if rows:
        raise DataQualityError(f"{what}: e.g. {[r.asDict() for r in rows]}")
