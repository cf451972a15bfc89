"""Table writes with database-like semantics on plain Parquet folders.

Parquet has no transactions, so every load here is idempotent: a merge is
computed from the previous table version and written as a *new* version
folder, then a small pointer file names the current version.  A job that
stops after the data write but before the pointer (or the cursor) is
updated simply repeats the increment on restart and reaches the same table.
Nothing is overwritten while a plan still reads it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_POINTER = "_CURRENT"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """First line of a text file, compressed or not; empty for an empty file."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _hadoop_fs(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(hpath)
    stream = fs.open(hpath)
    try:
        plain = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, and not a file or a pattern."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file as a whole: readers see the old text or the new one, never a part."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, hpath = _hadoop_fs(spark, path)
    fresh = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(fresh, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    overwrite = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    overwrite[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(fresh), fs.makeQualified(hpath), overwrite)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder.  Callers pass only folders that they wrote themselves in the same run."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def read_appended(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The columns of ``schema`` of an append-only table, or an empty frame before its first load."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an append-only table (one job commit: all files or none)."""
    df.write.mode("append").parquet(path)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the table's current version, or None if the table is new."""
    text = _read_text(spark, f"{table_dir}/{_POINTER}")
    if text is None:
        return None
    if not text:
        raise ValueError(f"the pointer file of {table_dir} is empty")
    return f"{table_dir}/{json.loads(text)['version']}"


def read_or_empty(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """Current version of a versioned table, or an empty frame of ``schema``."""
    version = current_version(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version)


def replace_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table's next version and make it current; return the new version.

    The previous version stays readable until the pointer moves, so ``df``
    may be computed from it.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex[:16]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/{version}")
    _write_text(spark, f"{table_dir}/{_POINTER}", json.dumps({"version": version}))
    return spark.read.parquet(f"{table_dir}/{version}")


def cluster_by_partition(df: DataFrame, partition_by: list[str], tasks: int | None = None,
                         spread: Column | None = None) -> DataFrame:
    """Arrange rows so that few write tasks share a partition value, and each gets about the same amount.

    By default the rows are shuffled once by the partition columns; adaptive
    execution then joins small partitions and splits one hot day over several
    tasks.  With ``spread``, an order such as a hash of a key, each task covers
    a contiguous range of partition values and of that order; its bounds come
    from a sample, for which the rows are computed once more.
    """
    if spread is None:
        rows = df.hint("rebalance", *([tasks] if tasks else []), *partition_by)
    else:
        n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = df.repartitionByRange(n, *[F.col(c) for c in partition_by], spread)
    return rows.sortWithinPartitions(*partition_by)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], tasks: int | None = None,
                     cluster: bool = True) -> None:
    """Overwrite exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    rows = cluster_by_partition(df, partition_by, tasks) if cluster else df
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def land_raw(df: DataFrame, key_cols: list[str], ts_col: str | None = None,
             key_name: str = "object_id", value_name: str = "object_value", ts_name: str = "update_ts") -> DataFrame:
    """Records as raw documents: key text, the whole record as JSON text, and an optional timestamp.

    Upserting the result by key (``upsert`` or ``merge_latest``) gives the
    raw-document staging layout.
    """
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]) if len(key_cols) > 1 \
        else F.col(key_cols[0]).cast("string")
    out = [key.alias(key_name), F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias(value_name)]
    if ts_col:
        out.append(F.col(ts_col).alias(ts_name))
    return df.select(*out)


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """``INSERT … ON CONFLICT DO UPDATE``: the last update per key wins (SCD type 1).

    Updates are reduced to one row per key (greatest ``order_by``), then
    replace matching target rows.  Columns absent from ``updates`` keep the
    target's value, so a surrogate id survives the update.
    """
    latest = _one_per_key(updates, keys, order_by, latest=True)
    kept_cols = [c for c in target.columns if c not in latest.columns]
    if kept_cols:
        carry = target.select(*keys, *kept_cols)
        latest = latest.join(carry, keys, "left")
    untouched = target.join(latest.select(*keys), keys, "left_anti").select(*target.columns)
    return untouched.unionByName(latest.select(*target.columns))


def merge_latest(target: DataFrame, updates: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``ts_col`` across table and updates.

    A later version replaces the stored row; an equal or earlier one does not
    (rows equal in key and time are copies).
    """
    return _one_per_key(target.unionByName(updates.select(*target.columns)), keys, [ts_col], latest=True) \
        .select(*target.columns)


def insert_missing(target: DataFrame, rows: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """``INSERT … ON CONFLICT DO NOTHING``: the first row per key wins; existing keys stay."""
    first = _one_per_key(rows, keys, order_by, latest=False)
    fresh = first.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def _one_per_key(df: DataFrame, keys: list[str], order_by: list[str] | None, latest: bool) -> DataFrame:
    """One row per key: the greatest (or smallest) by ``order_by``, ties by the whole row.

    A max/min over a struct is a hash aggregate with partial aggregation, so
    a hot key does not pile up in one task the way a window would.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    order = list(order_by or []) + [c for c in others if c not in (order_by or [])]
    packed = F.struct(*[F.col(c) for c in order])
    agg = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_pick")).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in others])


def assign_keys(existing: DataFrame, natural_keys: DataFrame, key_col: str = "natural_key",
                id_col: str = "id") -> DataFrame:
    """Give unseen natural keys new integer ids; ids already issued never change.

    New id = (largest existing id, or 0) + 1-based rank of the key among the
    new keys in ascending order.  The rank is computed with a range
    partitioning and per-partition offsets (see ``global_row_number``), so
    no single task sorts all new keys.
    """
    from marthouse.operators.ranking import global_row_number

    fresh = (natural_keys.select(F.col(key_col)).where(F.col(key_col).isNotNull()).distinct()
             .join(existing.select(key_col), key_col, "left_anti"))
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))
    base_value = base.first()["_base"]
    ranked = global_row_number(fresh, [F.col(key_col).cast("binary")], "_rn")
    new_rows = ranked.select(F.col(key_col), (F.lit(base_value) + F.col("_rn")).cast("bigint").alias(id_col))
    return existing.select(key_col, F.col(id_col).cast("bigint")).unionByName(new_rows)


def advance_cursor(previous: DataFrame, batch: DataFrame, workflow_col: str, value_col: str,
                   key_prefix: str = "") -> DataFrame:
    """Save the batch maximum per workflow; a workflow with an empty batch keeps its row.

    ``previous`` has ``workflow_key, last_loaded`` rows; ``batch`` the rows a
    load read.  The new value never goes below the previous one.  Callers
    write the result only after the data write, so a crash in between just
    repeats the increment.
    """
    maxima = (batch.groupBy(F.concat(F.lit(key_prefix), F.col(workflow_col)).alias("workflow_key"))
              .agg(F.max(value_col).alias("_new")))
    prev_value = [c for c in previous.columns if c != "workflow_key"][0]
    merged = previous.join(maxima, "workflow_key", "full_outer")
    return merged.select(
        "workflow_key",
        F.when(F.col("_new").isNull(), F.col(prev_value))
         .when(F.col(prev_value).isNull(), F.col("_new"))
         .otherwise(F.greatest(F.col(prev_value), F.col("_new"))).alias(prev_value))


def write_clustered(df: DataFrame, path: str, table_name: str, day_col: str, bucket_col: str,
                    sort_col: str, buckets: int = 16) -> str:
    """Lay a table out by day partition, key-hash buckets and sort order within files.

    Day filters prune directories; bucket joins and point lookups on the
    bucket column read one bucket file per day; sorted files give tight
    Parquet min/max statistics on ``sort_col``.  Each rewrite goes to a new
    version folder below ``path`` (returned), registered as ``table_name``;
    earlier layouts stay readable until dropped.  Rows are first gathered by
    day and bucket, so that each pair gets one file, or a few if it is large.
    """
    version = f"{path.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
    gathered = (df.withColumn("_bucket", F.pmod(F.hash(bucket_col), F.lit(buckets)))
                .hint("rebalance", day_col, "_bucket").drop("_bucket"))
    (gathered.write.mode("overwrite").format("parquet").option("path", version)
     .partitionBy(day_col).bucketBy(buckets, bucket_col).sortBy(sort_col)
     .saveAsTable(table_name))
    return version
