"""Daily sales star with refunds, and weekly customer retention per item.

Input: an order-log increment ``date_time, customer_id, first_name,
last_name, city_id, city_name, item_id, item_name, quantity,
payment_amount[, status]``.  A missing ``status`` column defaults to
``shipped``.  Loading adds the increment to the accumulated log (its days
replace earlier loads of the same days), appends unseen item, city and
customer ids to their dimensions, overwrites the sales fact for
the loaded days and recomputes retention for the weeks those days touch.
Loading day by day, in any order and with repeats, equals one full load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.operators.windows import first_per
from marthouse.session import ensure_job_conf
from marthouse.sinks.tables import append_rows, read_appended, write_partitions

SHIPPED, REFUNDED = "shipped", "refunded"
LOG_COLUMNS = ["date_time", "customer_id", "first_name", "last_name", "city_id", "city_name", "item_id",
               "item_name", "quantity", "payment_amount", "status"]
FACT_SCHEMA = "date_id int, item_id int, customer_id bigint, city_id int, quantity bigint, payment_amount decimal(10,2)"
RETENTION_SCHEMA = ("period_name string, period_year int, period_id int, item_id int, new_customers_count bigint, "
                    "returning_customers_count bigint, refunded_customer_count bigint, new_customers_revenue decimal(20,2), "
                    "returning_customers_revenue decimal(20,2), customers_refunded decimal(20,2)")


def with_default_status(increment: DataFrame, default: str = SHIPPED) -> DataFrame:
    """Add ``status`` when the increment lacks it, and fill its NULLs with the default."""
    if "status" not in increment.columns:
        increment = increment.withColumn("status", F.lit(None).cast("string"))
    return increment.withColumn("status", F.coalesce(F.col("status"), F.lit(default)))


def prepare_increment(increment: DataFrame) -> DataFrame:
    """Keep the first row (smallest ``id``) per ``uniq_id`` when the file has one, and default ``status``."""
    if "uniq_id" in increment.columns:
        increment = first_per(increment, ["uniq_id"], ["id"] if "id" in increment.columns else [])
    return with_default_status(increment)


def sales_fact(log: DataFrame) -> DataFrame:
    """One fact row per log row; the amount is negated for any status but ``shipped``."""
    amount = F.col("payment_amount")
    return log.select(
        F.date_format("date_time", "yyyyMMdd").cast("int").alias("date_id"),
        F.col("item_id").cast("int").alias("item_id"), F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("city_id").cast("int").alias("city_id"), F.col("quantity").cast("bigint").alias("quantity"),
        F.when(F.col("status") == SHIPPED, amount).otherwise(-amount).cast("decimal(10,2)").alias("payment_amount"))


def customer_retention(log: DataFrame) -> DataFrame:
    """Weekly new, returning and refunding customers and their revenue per item.

    Per customer, item and ISO week: *new* with exactly one shipped row
    carrying an amount, *returning* with more.  Refunding customers have a
    refunded row; their refunded amounts are summed as stored.  An empty
    class gives NULL counts and sums.  Two aggregation levels, both with
    map-side partial aggregation; the first is per status too, so that one
    count and one sum serve shipped and refunded rows alike.
    """
    per_customer = log.groupBy(
        F.extract(F.lit("YEAROFWEEK"), F.col("date_time")).cast("int").alias("period_year"),
        F.weekofyear("date_time").cast("int").alias("period_id"),
        F.col("item_id").cast("int").alias("item_id"), "customer_id", "status",
    ).agg(F.count("payment_amount").alias("_n"), F.sum("payment_amount").alias("_amount"))
    shipped, refunded = F.col("status") == SHIPPED, F.col("status") == REFUNDED
    is_new, is_ret = shipped & (F.col("_n") == 1), shipped & (F.col("_n") > 1)
    money = "decimal(20,2)"
    return per_customer.groupBy("period_year", "period_id", "item_id").agg(
        F.sum(F.when(is_new, F.lit(1))).cast("bigint").alias("new_customers_count"),
        F.sum(F.when(is_ret, F.lit(1))).cast("bigint").alias("returning_customers_count"),
        F.sum(F.when(refunded, F.lit(1))).cast("bigint").alias("refunded_customer_count"),
        F.sum(F.when(is_new, F.col("_amount"))).cast(money).alias("new_customers_revenue"),
        F.sum(F.when(is_ret, F.col("_amount"))).cast(money).alias("returning_customers_revenue"),
        F.sum(F.when(refunded, F.col("_amount"))).cast(money).alias("customers_refunded"),
    ).select(F.lit("weekly").alias("period_name"), "*")


def _dimension_rows(log: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per id: of the attribute values that occur together, the largest (an id with two names gives one row)."""
    rows = log.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*attrs)).alias("_row"))
    return rows.select(key, *[F.col(f"_row.{a}").alias(a) for a in attrs])


def _append_unseen(spark: SparkSession, path: str, rows: DataFrame, key: str) -> None:
    existing = _read_or_none(spark, path)
    fresh = rows if existing is None else rows.join(existing.select(key), key, "left_anti")
    fresh.write.mode("append").parquet(path)


def _read_or_none(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the first load finds no table yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return None
        raise


LOADS_SCHEMA = "day date, load string, number long"
STAR_PARTS = ("dimensions", "fact", "retention")


def _week_of(day):
    """The Monday of a day's ISO week."""
    return None if day is None else day - dt.timedelta(days=day.isoweekday() - 1)


def stage_increment(spark: SparkSession, increment: DataFrame, star_dir: str) -> tuple[DataFrame, list]:
    """Add the increment to the log; return its stored rows and their days.

    Every load has its own folder, split by ISO week, as weeks are what gets
    recomputed.  Nothing stored is rewritten: the list of loads says which load
    holds a day's current rows, and a load counts once it is in that list.
    The days are collected to the driver: their number is bounded by the
    calendar, not by the data.
    """
    load = f"load-{uuid.uuid4().hex}"
    batch = prepare_increment(increment).select(*LOG_COLUMNS).withColumn("week", F.to_date(F.date_trunc("week", "date_time")))
    folder = f"{star_dir}/stg_user_order_log/load={load}"
    write_partitions(batch, folder, ["week"])
    staged = read_appended(spark, folder, batch.schema)
    days = [r["day"] for r in staged.select(F.to_date("date_time").alias("day")).distinct().collect()]
    if days:
        earlier = read_appended(spark, f"{star_dir}/stg_user_order_loads", LOADS_SCHEMA).agg(F.max("number")).first()[0]
        append_rows(spark.createDataFrame([(d, load, (earlier or 0) + 1) for d in days], LOADS_SCHEMA).coalesce(1),
                    f"{star_dir}/stg_user_order_loads")
    return staged, days


def read_log_weeks(spark: SparkSession, star_dir: str, days: list) -> DataFrame:
    """The current log rows of the ISO weeks that contain ``days``; a NULL day stands for undated rows.

    The log isn't shuffled: the list of days with their current loads is
    broadcast, as it has one row per calendar day however long the log is.
    """
    weeks = {_week_of(d) for d in days}
    current = (read_appended(spark, f"{star_dir}/stg_user_order_loads", LOADS_SCHEMA)
               .groupBy("day").agg(F.max_by("load", "number").alias("load")).collect())
    current = [(r["day"], r["load"]) for r in current if _week_of(r["day"]) in weeks]
    valid = spark.createDataFrame(current, "valid_day date, valid_load string")
    in_weeks = F.col("week").isin([w for w in weeks if w is not None]) | (F.lit(None in weeks) & F.col("week").isNull())
    log = (spark.read.parquet(f"{star_dir}/stg_user_order_log")
           .where(in_weeks & F.col("load").isin(sorted({load for _, load in current}))))
    same_load = (F.col("load") == F.col("valid_load")) & F.to_date("date_time").eqNullSafe(F.col("valid_day"))
    return log.join(F.broadcast(valid), same_load, "left_semi")


def refresh_dimensions(spark: SparkSession, staged: DataFrame, star_dir: str) -> None:
    """Append unseen item, city and customer ids to their dimensions, one row per id."""
    _append_unseen(spark, f"{star_dir}/d_item", _dimension_rows(staged, "item_id", ["item_name"]), "item_id")
    _append_unseen(spark, f"{star_dir}/d_city", _dimension_rows(staged, "city_id", ["city_name"]), "city_id")
    _append_unseen(spark, f"{star_dir}/d_customer",
                   _dimension_rows(staged, "customer_id", ["first_name", "last_name", "city_id"]), "customer_id")


def refresh_fact(staged: DataFrame, star_dir: str) -> None:
    """Overwrite the fact partitions of the staged days."""
    fact = sales_fact(staged).withColumn("day", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))
    write_partitions(fact, f"{star_dir}/f_sales", ["day"])


def refresh_retention(spark: SparkSession, star_dir: str, days: list) -> None:
    """Recompute the ISO weeks that contain ``days`` from the log and overwrite them."""
    touched = read_log_weeks(spark, star_dir, days)
    write_partitions(customer_retention(touched), f"{star_dir}/f_customer_retention", ["period_year", "period_id"])


def load_increment(spark: SparkSession, increment: DataFrame, star_dir: str, parts=STAR_PARTS) -> None:
    """Stage one order-log increment and refresh dimensions, fact days and retention weeks.

    Reading the staged rows back from the log cuts the lineage for the loads
    that follow and pins the increment if the source changes meanwhile.
    """
    ensure_job_conf(spark)
    staged, loaded = stage_increment(spark, increment, star_dir)
    if not loaded:
        return
    if "dimensions" in parts:
        refresh_dimensions(spark, staged, star_dir)
    if "fact" in parts:
        refresh_fact(staged, star_dir)
    if "retention" in parts:
        refresh_retention(spark, star_dir, loaded)


def read_fact(spark: SparkSession, star_dir: str) -> DataFrame:
    """The sales fact over every loaded day."""
    return read_appended(spark, f"{star_dir}/f_sales", FACT_SCHEMA)


def read_retention(spark: SparkSession, star_dir: str) -> DataFrame:
    """The weekly retention table over every loaded week."""
    return read_appended(spark, f"{star_dir}/f_customer_retention", RETENTION_SCHEMA)
