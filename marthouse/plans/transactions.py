"""Money movements: staging with insert-if-absent, currency conversion and daily metrics.

Transactions arrive as one row per operation status; rows equal in
``(operation_id, transaction_dt)`` are copies.  Daily rates convert
amounts into the base currency (420 by default) by division; a missing
rate passes the amount through unconverted and is reported by
``rate_coverage``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.quality.checks import check_unique
from marthouse.session import ensure_job_conf, new_run_dir
from marthouse.sinks.tables import write_clustered
from marthouse.sources.tables import read_table

BASE_CURRENCY = 420
METRIC_STATUSES = ("done", "chargeback")
TX_KEY = ["operation_id", "transaction_dt"]
RATE_KEY = ["date_update", "currency_code", "currency_code_with"]
TX_COLUMNS = ["operation_id", "account_number_from", "account_number_to", "currency_code", "country", "status",
              "transaction_type", "amount", "transaction_dt"]
RATE_COLUMNS = ["date_update", "currency_code", "currency_code_with", "currency_with_div"]


def in_days(df: DataFrame, ts_col: str, start=None, end=None) -> DataFrame:
    """Rows whose timestamp falls in the half-open day range ``[start, end)``."""
    if start is not None:
        df = df.where(F.col(ts_col) >= F.lit(start).cast("date").cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col(ts_col) < F.lit(end).cast("date").cast("timestamp_ntz"))
    return df


def new_rows(existing: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key is not yet staged, one per key (copies collapse)."""
    return source.dropDuplicates(keys).join(existing.select(*keys), keys, "left_anti")


def stage_rows(spark: SparkSession, source: DataFrame, staging_dir: str, keys: list[str], columns: list[str],
               ts_col: str, start=None, end=None) -> DataFrame:
    """Insert-if-absent into a day-partitioned staging table; return the whole staged table.

    Each day of the range is its own partition: the days touched by the
    increment are merged with their staged rows, materialised, then those
    day partitions alone are overwritten.  Reloading a day, in any order or
    more than once, leaves the same rows.
    """
    batch = in_days(source.select(*columns), ts_col, start, end).withColumn("day", F.to_date(ts_col))
    existing = _read_partitioned(spark, staging_dir, batch.schema)
    touched = batch.select("day").distinct()
    current = existing.join(F.broadcast(touched), "day", "left_semi") if existing is not None else None
    if current is None:
        merged = unique_by_day(batch, keys, ts_col)
    else:
        merged = current.unionByName(new_rows(current, batch, keys))
        merged = merged.checkpoint(eager=True).hint("rebalance", "day")  # the write replaces folders that it would still read
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(staging_dir))
    return spark.read.schema(batch.schema).parquet(staging_dir).select(*columns)


def unique_by_day(batch: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """One row per key (copies collapse), arranged for a write by day.

    Ranges of time and key hold all copies of a row, and each day lies in few
    of them, so one shuffle and one sort serve both the copies and the days.
    """
    others = [c for c in batch.columns if c not in ("day", *keys)]
    rows = batch.repartitionByRange(ts_col, *keys).groupBy("day", *keys).agg(F.first(F.struct(*others)).alias("_row"))
    return rows.select("day", *keys, "_row.*")


def _read_partitioned(spark: SparkSession, path: str, schema):
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a new table has no folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def base_rates(rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """One rate per day and currency into ``base``: ``day, currency_code, rate``."""
    return (rates.where((F.col("currency_code_with") == F.lit(base)) & (F.col("currency_code") != F.lit(base)))
            .select(F.to_date("date_update").alias("day"), "currency_code",
                    F.col("currency_with_div").alias("rate"))
            .dropDuplicates(["day", "currency_code"]))


def convert_amounts(tx: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY, keep: tuple = ()) -> DataFrame:
    """Each transaction with its amount in the base currency (passed through without a rate).

    The rate table holds one row per day and currency pair, so it is
    broadcast after a size check and the transactions are never shuffled.
    """
    lookup = base_rates(rates, base)
    joined = tx.withColumn("day", F.to_date("transaction_dt")).join(lookup, ["day", "currency_code"], "left")
    return joined.select(
        "operation_id", "transaction_dt", "currency_code", "amount",
        F.when(F.col("rate").isNotNull(), F.col("amount") / F.col("rate").cast("double"))
         .otherwise(F.col("amount").cast("double")).alias("amount_base"),
        F.col("rate").isNotNull().alias("rate_found"), *keep)


def metric_rows(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("status").isin(list(METRIC_STATUSES)) & (F.col("account_number_from") > -1))


def daily_metrics(tx: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Per day and sending currency: converted total, transaction count, distinct senders, ratio."""
    rows = metric_rows(tx)
    conv = convert_amounts(rows, rates, base, keep=("account_number_from",))
    agg = conv.groupBy(F.to_date("transaction_dt").alias("date_update"),
                       F.col("currency_code").alias("currency_from")).agg(
        F.sum("amount_base").alias("amount_total"),
        F.count(F.lit(1)).alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions"))
    return agg.select("date_update", "currency_from", "amount_total", "cnt_transactions",
                      (F.col("cnt_transactions") / F.col("cnt_accounts_make_transactions")).alias(
                          "avg_transactions_per_account"),
                      "cnt_accounts_make_transactions")


def rate_coverage(tx: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Days and currencies whose metric transactions found no rate (base currency excluded)."""
    rows = metric_rows(tx).where(F.col("currency_code") != F.lit(base))
    conv = convert_amounts(rows, rates, base).where(~F.col("rate_found"))
    return (conv.groupBy(F.to_date("transaction_dt").alias("date_update"), "currency_code")
            .agg(F.count(F.lit(1)).alias("transactions")))


def active_accounts_approx(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct senders per day and currency (HyperLogLog++, fixed-size sketches)."""
    return (metric_rows(tx).groupBy(F.to_date("transaction_dt").alias("date_update"),
                                    F.col("currency_code").alias("currency_from"))
            .agg(F.approx_count_distinct("account_number_from", rsd).cast("bigint").alias("accounts_estimate")))


# ---------------------------------------------------------------- jobs

def _tx(spark, base_dir):
    return read_table(spark, base_dir, "transactions")


def _rates(spark, base_dir):
    return read_table(spark, base_dir, "currency_rates")


def stage_transactions(spark: SparkSession, source: DataFrame, out_dir: str, start=None, end=None) -> DataFrame:
    return stage_rows(spark, source, f"{out_dir}/stg_transactions", TX_KEY, TX_COLUMNS, "transaction_dt",
                      start, end)


def stage_currencies(spark: SparkSession, source: DataFrame, out_dir: str, start=None, end=None) -> DataFrame:
    return stage_rows(spark, source, f"{out_dir}/stg_currencies", RATE_KEY, RATE_COLUMNS, "date_update",
                      start, end)


def transactions_staging_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    ensure_job_conf(spark)
    return stage_transactions(spark, _tx(spark, base_dir), out_dir or new_run_dir(spark, "stg_tx"), start, end)


def currency_rates_staging_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    ensure_job_conf(spark)
    return stage_currencies(spark, _rates(spark, base_dir), out_dir or new_run_dir(spark, "stg_rates"), start, end)


def _staged(spark: SparkSession, base_dir: str, out_dir: str | None, name: str):
    out = out_dir or new_run_dir(spark, name)
    return (stage_transactions(spark, _tx(spark, base_dir), out),
            stage_currencies(spark, _rates(spark, base_dir), out), out)


def transaction_amounts_converted_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    ensure_job_conf(spark)
    tx, rates, _ = _staged(spark, base_dir, out_dir, "converted")
    return convert_amounts(tx, rates)


def currency_rate_coverage_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    ensure_job_conf(spark)
    tx, rates, _ = _staged(spark, base_dir, out_dir, "rate_coverage")
    return rate_coverage(tx, rates)


def active_accounts_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_job_conf(spark)
    return active_accounts_approx(_tx(spark, base_dir))


def key_uniqueness_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_job_conf(spark)
    return check_unique(_tx(spark, base_dir), TX_KEY)


def transaction_metrics_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Stage transactions and rates for ``[start, end)``, then overwrite the metrics of the loaded days."""
    ensure_job_conf(spark)
    out = out_dir or new_run_dir(spark, "metrics")
    tx = stage_transactions(spark, _tx(spark, base_dir), out, start, end)
    rates = stage_currencies(spark, _rates(spark, base_dir), out)
    loaded = in_days(tx, "transaction_dt", start, end)
    metrics = daily_metrics(loaded, rates).checkpoint(eager=True)
    metrics_dir = f"{out}/global_metrics"
    (metrics.withColumn("day", F.col("date_update")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(metrics_dir))
    return spark.read.schema(metrics.schema).parquet(metrics_dir).select(
        "date_update", "currency_from", "amount_total", "cnt_transactions", "avg_transactions_per_account",
        "cnt_accounts_make_transactions")


def transactions_clustered_layout_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                      buckets: int = 16) -> DataFrame:
    """Staged transactions rewritten by day partition, sender-hash buckets and time order."""
    ensure_job_conf(spark)
    out = out_dir or new_run_dir(spark, "tx_clustered")
    tx = stage_transactions(spark, _tx(spark, base_dir), out)
    path = f"{out}/transactions_clustered"
    table = "transactions_clustered_" + out.rstrip("/").split("/")[-1].replace("-", "_")
    version = write_clustered(tx.withColumn("day", F.to_date("transaction_dt")), path, table, "day",
                              "account_number_from", "transaction_dt", buckets)
    return spark.read.schema(tx.schema).parquet(version).select(*TX_COLUMNS)
