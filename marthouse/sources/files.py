"""File-landed sources: CSV increments whose columns vary, paged JSON feeds, document windows.

All of them are plain ``spark.read`` scans followed by column expressions,
so they split across tasks like any other scan.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from marthouse.sinks.tables import first_line, is_folder


def _struct(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def with_defaults(df: DataFrame, defaults: dict[str, Column | object]) -> DataFrame:
    """Add each absent column with its default, and fill the default into NULLs of present ones."""
    for name, value in defaults.items():
        default = value if isinstance(value, Column) else F.lit(value)
        if name not in df.columns:
            df = df.withColumn(name, default)
        else:
            df = df.withColumn(name, F.coalesce(F.col(name), default))
    return df


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files below ``path`` by their first line.  One line of each file is read; empty files are left out."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    groups = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, header in zip(files, pool.map(lambda f: first_line(spark, f), files)):
            if header:
                groups[header].append(file)
    return dict(groups)


def read_increment(spark: SparkSession, path: str, schema: StructType | str,
                   defaults: dict[str, object] | None = None, sep: str = ",") -> DataFrame:
    """CSV increments read by header whose columns vary between files, typed to ``schema``.

    Files with the same header line are read together, and every column is
    read as text by its header name.  Columns of ``schema`` missing from a
    file become NULL (or their default) in its rows, extra columns are
    dropped, then each is cast with ``try_cast`` so a bad value is NULL
    rather than a failed job.  A folder without rows gives an empty table.
    """
    target = _struct(schema)
    reader = spark.read.option("header", True).option("sep", sep)
    if is_folder(spark, path):
        reader = reader.option("basePath", path)
    parts = [spark.createDataFrame([], target)]
    for _, files in sorted(files_by_header(spark, path).items()):
        raw = reader.csv(files)
        present = {c.lower() for c in raw.columns}
        parts.append(raw.select(*[(F.col(f"`{f.name}`") if f.name.lower() in present else F.lit(None).cast("string"))
                                  .try_cast(f.dataType).alias(f.name) for f in target.fields]))
    return with_defaults(reduce(DataFrame.union, parts), defaults or {})


def load_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False,
             sep: str = ",") -> DataFrame:
    """A positional CSV load into ``schema``, keeping unparsable lines in ``_corrupt_record``."""
    target = _struct(schema)
    with_corrupt = StructType(list(target.fields) + [_parse_datatype_string("_corrupt_record string").fields[0]])
    return (spark.read.schema(with_corrupt).option("header", header).option("sep", sep)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").csv(path))


def ingest_pages(spark: SparkSession, path: str, record_schema: StructType | str, last_offset: int = -1,
                 page_size: int = 50) -> DataFrame:
    """Records of landed API pages after a saved offset.

    Pages are files under ``offset=<n>/`` (``n`` = the first record's offset),
    each a JSON array of at most ``page_size`` records.  Every record gets its
    absolute offset (page offset + position), and only those beyond
    ``last_offset`` are returned, so the next cursor is the largest offset
    read.  Pages that end at or before the cursor are pruned by folder.
    """
    element = _struct(record_schema)
    pages = (spark.read.option("wholetext", True).text(path)
             .where(F.col("offset") > F.lit(last_offset + 1 - page_size)))
    records = pages.select(F.col("offset").cast("bigint").alias("page_offset"),
                           F.posexplode(F.from_json("value", f"array<{element.simpleString()}>")).alias("pos", "r"))
    return (records.select((F.col("page_offset") + F.col("pos")).alias("offset"), "r.*")
            .where(F.col("offset") > F.lit(last_offset)))


def ingest_window(spark: SparkSession, path: str, schema: StructType | str, ts_col: str, date_from=None,
                  date_to=None) -> DataFrame:
    """Records of a landed JSON feed with ``date_from <= ts_col < date_to`` (midnights; either bound open).

    Windows of consecutive runs overlap on purpose; the upsert that follows
    absorbs the repeats.
    """
    df = spark.read.schema(_struct(schema)).option("multiLine", True).json(path)
    if date_from is not None:
        df = df.where(F.col(ts_col) >= F.lit(date_from).cast("date").cast("timestamp_ntz"))
    if date_to is not None:
        df = df.where(F.col(ts_col) < F.lit(date_to).cast("date").cast("timestamp_ntz"))
    return df


def register_views(spark: SparkSession, tables: dict[str, DataFrame], prefix: str = "") -> None:
    """Expose frames as temporary views under ``prefix + name`` (replacing views of that name)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
