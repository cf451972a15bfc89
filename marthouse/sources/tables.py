"""Table readers and incremental extracts.

Every reader returns a lazy DataFrame, so filters written here reach the
Parquet scan as pushed filters or partition pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored below ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_days(events: DataFrame, end_date, depth: int, date_col: str = "date") -> DataFrame:
    """Rows filed in the ``depth`` days ending at ``end_date`` inclusive.

    Selection follows the filing (partition) column, so on a day-partitioned
    lake it prunes whole directories; missing days simply yield no rows.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    end = end_date if isinstance(end_date, dt.date) else dt.date.fromisoformat(str(end_date))
    start = end - dt.timedelta(days=depth - 1)
    return events.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def read_locale_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";",
                    decimal_comma_cols: tuple[str, ...] = ()) -> DataFrame:
    """CSV with a header whose numbers use a decimal comma; those columns become doubles."""
    df = spark.read.schema(schema).option("header", True).option("sep", sep).csv(path)
    for c in decimal_comma_cols:
        df = df.withColumn(c, F.regexp_replace(F.col(c).cast("string"), ",", ".").try_cast("double"))
    return df


def since_id(df: DataFrame, id_col: str = "id", last_id: int = -1, limit: int | None = None) -> DataFrame:
    """Keyset extract: rows with ``id > last_id``; with ``limit``, the smallest ``limit`` ids.

    The next cursor is the largest id returned, so repeated calls never skip
    or repeat a row (ids are unique).
    """
    out = df.where(F.col(id_col) > F.lit(last_id))
    if limit is not None:
        out = out.orderBy(F.col(id_col)).limit(limit)
    return out


def since_ts(df: DataFrame, ts_col: str, last_ts=None, lookback: str | None = None) -> DataFrame:
    """Rows strictly after a timestamp cursor, optionally moved back by an interval.

    ``last_ts`` of None reads everything.  ``lookback`` is an interval text
    such as ``'2 days'``; re-read rows are absorbed by downstream upserts.
    """
    if last_ts is None:
        return df
    bound: Column = F.lit(last_ts).cast("timestamp_ntz")
    if lookback:
        bound = bound - F.expr(f"INTERVAL {lookback}")
    return df.where(F.col(ts_col) > bound)


def docs_since(source_docs: DataFrame, collection: str, last_ts=None, lookback: str | None = None) -> DataFrame:
    """Documents of one collection changed after a cursor (all columns, repeats kept)."""
    return since_ts(source_docs.where(F.col("collection") == F.lit(collection)), "update_ts", last_ts, lookback)


def latest_versions(docs: DataFrame, key_cols=("object_id",), ts_col: str = "update_ts") -> DataFrame:
    """The row with the greatest timestamp per key (type 1 current version).

    Rows equal in key and timestamp are copies, so any of them serves; the
    value text is used as a final deterministic tiebreak.  One hash
    aggregate with map-side partial aggregation: a hot key never gathers its
    rows in one task.
    """
    keys = list(key_cols)
    others = [c for c in docs.columns if c not in keys]
    order = [ts_col] + [c for c in others if c != ts_col]
    packed = F.struct(*[F.col(c) for c in order])
    return (docs.groupBy(*keys)
            .agg(F.max(packed).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]))
