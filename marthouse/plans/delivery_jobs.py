"""Runnable jobs of the delivery warehouse: staging with cursors, dimensions, fact, marts.

Every job reads the raw tables from a folder, writes its tables below an
output folder (a fresh run folder under the session's shared folder when
none is given) and returns the table it produced.

Staging, orders, sales and reports are tables in key buckets with a change
feed (``sinks.keyed``).  How far a table's sources are read is saved with the
table's own load, so an interrupted job repeats its increment on restart and
nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.functions.scalar import parse_ts
from marthouse.operators.windows import first_per
from marthouse.plans import delivery as M
from marthouse.plans import documents as D
from marthouse.session import ensure_job_conf, new_run_dir
from marthouse.sinks.keyed import KeyedTable, matching
from marthouse.sinks.tables import advance_cursor, assign_keys, read_or_empty, replace_table
from marthouse.sources.tables import docs_since, read_table, since_id

STAGING_DOCS_SCHEMA = "collection string, object_id string, object_value string, update_ts timestamp_ntz"
STAGING_API_SCHEMA = ("collection string, staged_key string, object_id string, object_value string, "
                      "update_ts timestamp_ntz")
OUTBOX_SCHEMA = "id bigint, event_ts timestamp_ntz, event_type string, event_value string"
BONUS_USERS_SCHEMA = "id bigint, order_user_id string"
BONUS_RANKS_SCHEMA = "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)"
TS_CURSOR_SCHEMA = "workflow_key string, last_loaded_ts timestamp_ntz"
FACT_SCHEMA = ("event_id bigint, item_position int, order_id string, product_id string, count int, "
               "price decimal(14,2), total_sum decimal(14,2), bonus_payment decimal(14,2), "
               "bonus_grant decimal(14,2)")
DELIVERY_SCHEMA = ("delivery_id string, order_id string, courier_id string, address string, "
                   "order_ts timestamp_ntz, delivery_ts timestamp_ntz, rate int, sum decimal(14,2), "
                   "tip_sum decimal(14,2)")
QUARANTINE_SCHEMA = "object_id string, update_ts timestamp_ntz, object_value string, failed_rule string"
ORDERS_DIM_SCHEMA = ("order_key string, order_status string, restaurant_id string, user_id string, "
                     "ts timestamp_ntz, courier_id string, rate int, tip_sum decimal(14,2), sold_items bigint, "
                     "sold_total decimal(30,8), sold_bonus_payment decimal(30,8), sold_bonus_grant decimal(30,8)")
ORDER_SYSTEM = ("restaurants", "users", "orders")
DELIVERY_SYSTEM = ("couriers", "deliveries")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    ensure_job_conf(spark)
    return out_dir or new_run_dir(spark, name)


# ---------------------------------------------------------------- staging

def stage_order_system(spark: SparkSession, source_docs: DataFrame, out_dir: str,
                       collections=ORDER_SYSTEM) -> KeyedTable:
    """Land documents by their own id: one current version per (collection, object_id).

    Reads the rows newer than each collection's mark (all rows on the first
    run) and keeps the later version of each document.
    """
    table = KeyedTable(spark, f"{out_dir}/stg_order_system", STAGING_DOCS_SCHEMA, ["collection", "object_id"])
    fresh = [(F.col("collection") == c) & (F.col("update_ts") > F.lit(table.marks[c]).cast("timestamp_ntz")) if c in table.marks
             else F.col("collection") == c for c in collections]
    batch = source_docs.where(reduce(Column.__or__, fresh))
    last = batch.groupBy("collection").agg(F.max("update_ts").alias("last")).collect()
    table.merge(batch, newer="update_ts", marks={r["collection"]: r["last"].isoformat() for r in last})
    return table


def stage_delivery_api(spark: SparkSession, source_docs: DataFrame, out_dir: str,
                       run_day: dt.date | None = None) -> KeyedTable:
    """Land courier and delivery records: couriers by id, deliveries by their order id.

    Couriers are read whole (the list is small and refetched every run).
    Deliveries are read for order times in ``[midnight of the latest order
    day loaded, midnight of run_day)``; windows overlap and the merge
    absorbs it.  Records of earlier days that were written since the last
    run are read too, so late deliveries are not lost.
    """
    table = KeyedTable(spark, f"{out_dir}/stg_delivery_api", STAGING_API_SCHEMA, ["collection", "staged_key"])
    couriers = D.collection(source_docs, "couriers").select(
        F.lit("couriers").alias("collection"), F.col("object_id").alias("staged_key"), "object_id", "object_value", "update_ts")
    deliveries = D.collection(source_docs, "deliveries").select(
        F.lit("deliveries").alias("collection"),
        F.get_json_object("object_value", "$.order_id").alias("staged_key"), "object_id",
        "object_value", "update_ts", parse_ts(F.get_json_object("object_value", "$.order_ts")).alias("order_ts")
    ).where(F.col("staged_key").isNotNull())
    if table.marks:
        day, seen = (F.lit(table.marks[k]).cast("timestamp_ntz") for k in ("order_ts", "update_ts"))
        deliveries = deliveries.where((F.col("order_ts") >= F.date_trunc("day", day)) | (F.col("update_ts") > seen))
    if run_day is not None:
        in_window = F.col("order_ts") < F.lit(run_day).cast("timestamp_ntz")
        deliveries = deliveries.where(in_window | F.col("order_ts").isNull())
    last = deliveries.agg(F.max("order_ts").alias("order_ts"), F.max("update_ts").alias("update_ts")).first().asDict()
    marks = {k: max(v.isoformat(), table.marks.get(k, "")) for k, v in last.items() if v}
    table.merge(couriers.unionByName(deliveries.drop("order_ts")), newer="update_ts", marks=marks if len(marks) == 2 else None)
    return table


def stage_by_id(spark: SparkSession, source: DataFrame, out_dir: str, name: str, schema: str,
                batch_size: int | None = None) -> KeyedTable:
    """Append the rows after the table's largest id."""
    table = KeyedTable(spark, f"{out_dir}/stg_{name}", schema, ["id"])
    batch = since_id(source, "id", table.marks.get("id", -1), batch_size)
    last = batch.agg(F.max("id")).first()[0]
    if last is not None:
        table.append(batch.where(F.col("id") <= last).dropDuplicates(["id"]), {"id": last})
    return table


def stage_bonus_outbox(spark: SparkSession, outbox: DataFrame, out_dir: str,
                       batch_size: int | None = None) -> KeyedTable:
    """Copy new events of the loyalty system."""
    return stage_by_id(spark, outbox, out_dir, "bonus_outbox", OUTBOX_SCHEMA, batch_size)


def stage_bonus_registers(spark: SparkSession, users: DataFrame, ranks: DataFrame, out_dir: str) -> DataFrame:
    """Copy new users and ranks of the loyalty system; both staging tables as one, told apart by ``table_name``."""
    staged_users = stage_by_id(spark, users, out_dir, "bonus_users", BONUS_USERS_SCHEMA).read()
    staged_ranks = stage_by_id(spark, ranks, out_dir, "bonus_ranks", BONUS_RANKS_SCHEMA).read()
    both = staged_users.withColumn("table_name", F.lit("users")).unionByName(
        staged_ranks.withColumn("table_name", F.lit("ranks")), allowMissingColumns=True)
    return both.select("table_name", "id", "order_user_id", "name", "bonus_percent", "min_payment_threshold")


# ---------------------------------------------------------------- modelled layer

def load_dimensions(spark: SparkSession, docs: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Upsert the five document dimensions (timestamps insert-only)."""
    builders = {"dm_users": M.users_rows, "dm_restaurants": M.restaurants_rows,
                "dm_timestamps": M.timestamps_rows, "dm_products": M.products_rows,
                "dm_couriers": M.couriers_rows}
    return {name: M.load_dimension(spark, f"{out_dir}/{name}", build(docs), name,
                                   insert_only=(name == "dm_timestamps"))
            for name, build in builders.items()}


def load_deliveries(spark: SparkSession, docs: DataFrame, out_dir: str) -> KeyedTable:
    """Replace the deliveries of ``docs`` by their accepted current versions; quarantine the rejects.

    A delivery accepted earlier leaves the table when its newer version is
    rejected.  Documents carry their delivery's id as their own.
    """
    accepted, rejected = M.deliveries_split(docs)
    quarantine = KeyedTable(spark, f"{out_dir}/quarantine_deliveries", QUARANTINE_SCHEMA, ["object_id", "update_ts", "failed_rule"], ["object_id"])
    quarantine.merge(rejected)
    table = KeyedTable(spark, f"{out_dir}/dm_deliveries", DELIVERY_SCHEMA, ["delivery_id"])
    accepted = first_per(accepted, ["delivery_id"], ["delivery_ts"], latest=True).withColumn("_gone", F.lit(False))
    out = rejected.select(F.col("object_id").alias("delivery_id")).distinct().join(accepted, "delivery_id", "left_anti")
    updates = accepted.unionByName(out.withColumn("_gone", F.lit(True)), allowMissingColumns=True)
    table.merge(updates, gone=updates["_gone"])
    return table


def orders_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The order dimension: one row per order with its delivery and the sums of its sales."""
    return KeyedTable(spark, f"{out_dir}/dm_orders", ORDERS_DIM_SCHEMA, ["order_key"])


def load_orders(spark: SparkSession, docs: DataFrame, deliveries: DataFrame | None, outbox: DataFrame | None, out_dir: str) -> KeyedTable:
    """Bring the order dimension up to date with whole tables of documents, deliveries and loyalty events."""
    table = orders_table(spark, out_dir)
    deliveries = spark.createDataFrame([], DELIVERY_SCHEMA) if deliveries is None else deliveries
    sums = spark.createDataFrame([], M.ORDER_SUMS) if outbox is None else M.order_sums(outbox)
    table.merge(M.orders_dimension(docs, deliveries, sums))
    return table


def update_orders(spark: SparkSession, docs: KeyedTable, deliveries: KeyedTable, outbox: KeyedTable, out_dir: str) -> KeyedTable:
    """Bring the order dimension up to date with what staging has received since its last load.

    An order is rebuilt if its document, a delivery that is or was its own, or its sales changed.  New sales
    are added to the sums so far; the marks, saved with the rows, keep them from being added twice.
    """
    table = orders_table(spark, out_dir)
    marks = {"documents": docs.last_load, "events": outbox.marks.get("id", -1)}
    sums = M.order_sums(outbox.read().where(F.col("id") > table.marks.get("events", -1)))
    order_docs, accepted = docs.read(), deliveries.read()
    if table.last_load:
        changed = docs.changes(table.marks["documents"]).select(F.explode(F.array("old", "new")).alias("doc")).select("doc.*")
        of_delivery = F.get_json_object("object_value", "$.order_id")
        ids = (D.collection(changed, "orders").select(F.col("object_id").alias("order_id"))
               .union(D.collection(changed, "deliveries").select(of_delivery)).union(sums.select("order_id"))
               .where("order_id is not null").distinct().checkpoint())
        order_docs = docs.rows_of(ids.select(F.lit("orders").alias("collection"), F.col("order_id").alias("object_id")))
        accepted = accepted.join(ids, "order_id", "left_semi")
        so_far = table.rows_of(ids.select(F.col("order_id").alias("order_key"))).where("sold_items is not null")
        added = [F.sum(c).cast(t).alias(c) for c, t in (("sold_items", "bigint"), *[(f"sold_{k}", "decimal(30,8)") for k in (
            "total", "bonus_payment", "bonus_grant")])]
        sums = (sums.union(so_far.select("order_key", "sold_items", "sold_total", "sold_bonus_payment", "sold_bonus_grant"))
                .groupBy("order_id").agg(*added))
    table.merge(M.orders_dimension(order_docs, accepted, sums), marks=marks)
    return table


def load_sales_fact(spark: SparkSession, outbox: DataFrame, docs: DataFrame, out_dir: str,
                    products: DataFrame | None = None) -> KeyedTable:
    """Append the sold items of events that the product sales fact doesn't have yet."""
    table = KeyedTable(spark, f"{out_dir}/fct_product_sales", FACT_SCHEMA, ["event_id", "item_position"], ["event_id"])
    fresh = outbox.where(F.col("id") > table.marks.get("events", -1))
    last = fresh.agg(F.max("id")).first()[0]
    if last is not None:
        table.append(M.product_sales(fresh.where(F.col("id") <= last), docs, products), {"events": last})
    return table


# ---------------------------------------------------------------- registered jobs over raw tables

def _docs(spark, base_dir):
    return read_table(spark, base_dir, "source_docs")


def _outbox(spark, base_dir):
    return read_table(spark, base_dir, "bonus_outbox")


def dm_users_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dm_users")
    return M.load_dimension(spark, f"{out}/dm_users", M.users_rows(_docs(spark, base_dir)), "dm_users")


def dm_restaurants_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dm_restaurants")
    return M.load_dimension(spark, f"{out}/dm_restaurants", M.restaurants_rows(_docs(spark, base_dir)),
                            "dm_restaurants")


def dm_timestamps_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dm_timestamps")
    return M.load_dimension(spark, f"{out}/dm_timestamps", M.timestamps_rows(_docs(spark, base_dir)),
                            "dm_timestamps", insert_only=True)


def dm_products_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dm_products")
    return M.load_dimension(spark, f"{out}/dm_products", M.products_rows(_docs(spark, base_dir)),
                            "dm_products")


def dm_couriers_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dm_couriers")
    return M.load_dimension(spark, f"{out}/dm_couriers", M.couriers_rows(_docs(spark, base_dir)),
                            "dm_couriers")


def dm_deliveries_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dm_deliveries")
    return load_deliveries(spark, _docs(spark, base_dir), out).read()


def dm_orders_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dm_orders")
    docs = _docs(spark, base_dir)
    orders = load_orders(spark, docs, load_deliveries(spark, docs, out).read(), None, out)
    return orders.read().select("order_key", "order_status", "restaurant_id", "user_id", "ts", "courier_id", "rate", "tip_sum")


def fct_product_sales_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "fct_product_sales")
    return load_sales_fact(spark, _outbox(spark, base_dir), _docs(spark, base_dir), out).read()


def settlement_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "settlement_report")
    docs = _docs(spark, base_dir)
    orders = load_orders(spark, docs, None, _outbox(spark, base_dir), out)
    return refresh_settlement(spark, orders, D.current_restaurants(docs), out).read()


def order_sales_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose loyalty sales are missing, counted twice or differ from the order."""
    ensure_job_conf(spark)
    return M.order_sales_reconciliation(_outbox(spark, base_dir), _docs(spark, base_dir))


def courier_ledger_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "courier_ledger")
    docs = _docs(spark, base_dir)
    orders = load_orders(spark, docs, load_deliveries(spark, docs, out).read(), _outbox(spark, base_dir), out)
    return refresh_ledger(spark, orders, D.current_couriers(docs), out).read()


def payout_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each nightly run owes every restaurant or takes back."""
    ensure_job_conf(spark)
    return M.payout_runs(_outbox(spark, base_dir), _docs(spark, base_dir))


def bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that customers order together, with how much more often than chance."""
    ensure_job_conf(spark)
    return M.bought_together(_docs(spark, base_dir))


def delivery_schema_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery documents' fields that are absent, NULL or unreadable."""
    ensure_job_conf(spark)
    return D.delivery_schema_failures(D.current_deliveries(_docs(spark, base_dir)))


def delivery_rule_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery documents breaking the rating, amount or tip range rules."""
    ensure_job_conf(spark)
    return D.delivery_rule_failures(D.current_deliveries(_docs(spark, base_dir)))


# Default increment of the document extract: orders changed after this cursor,
# re-reading two days before it.
DOCS_INCREMENT_COLLECTION = "orders"
DOCS_INCREMENT_CURSOR = "2022-06-15 00:00:00"
DOCS_INCREMENT_LOOKBACK = "2 days"


def docs_increment_since_job(spark: SparkSession, base_dir: str, collection_name: str = DOCS_INCREMENT_COLLECTION,
                             cursor=DOCS_INCREMENT_CURSOR, lookback: str | None = DOCS_INCREMENT_LOOKBACK) -> DataFrame:
    """Documents of one collection changed after a timestamp cursor less a look-back."""
    ensure_job_conf(spark)
    return docs_since(_docs(spark, base_dir), collection_name, cursor, lookback).select(
        "object_id", "collection", "update_ts", "object_value")


def outbox_increment_since_id_job(spark: SparkSession, base_dir: str, cursor: int = -1,
                                  batch_size: int | None = None) -> DataFrame:
    """Outbox events after an id cursor, smallest ids first when capped to a batch size."""
    ensure_job_conf(spark)
    return since_id(_outbox(spark, base_dir), "id", cursor, batch_size).select(
        "id", "event_ts", "event_type", "event_value")


def order_system_staging_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "order_system_staging")
    return stage_order_system(spark, _docs(spark, base_dir), out).read().select(
        "collection", "object_id", "object_value", "update_ts")


def delivery_api_staging_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             run_day: dt.date | None = None) -> DataFrame:
    out = _out(spark, out_dir, "delivery_api_staging")
    return stage_delivery_api(spark, _docs(spark, base_dir), out, run_day).read().select(
        "collection", "staged_key", "object_value", "update_ts")


def bonus_outbox_staging_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "bonus_outbox_staging")
    return stage_bonus_outbox(spark, _outbox(spark, base_dir), out).read()


def load_cursor_advance_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-collection cursors after a load that read the whole document table."""
    out = _out(spark, out_dir, "load_cursor_advance")
    cursor_dir = f"{out}/cursors"
    previous = read_or_empty(spark, cursor_dir, TS_CURSOR_SCHEMA)
    batch = _docs(spark, base_dir).select("collection", "update_ts")
    return replace_table(advance_cursor(previous, batch, "collection", "update_ts", "source_docs."), cursor_dir)


def surrogate_keys_assign_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stable integer ids for courier natural keys (new keys get max id + rank)."""
    out = _out(spark, out_dir, "surrogate_keys")
    key_dir = f"{out}/courier_keys"
    existing = read_or_empty(spark, key_dir, "natural_key string, id bigint")
    couriers = D.collection(_docs(spark, base_dir), "couriers").select(F.col("object_id").alias("natural_key"))
    return replace_table(assign_keys(existing, couriers), key_dir)


# ---------------------------------------------------------------- marts with recompute windows

SETTLEMENT_SCHEMA = ("restaurant_id string, restaurant_name string, settlement_date date, orders_count bigint, "
                     "orders_total_sum decimal(14,2), orders_bonus_payment_sum decimal(14,2), "
                     "orders_bonus_granted_sum decimal(14,2), order_processing_fee decimal(14,2), "
                     "restaurant_reward_sum decimal(14,2)")
LEDGER_SCHEMA = ("courier_id string, courier_name string, settlement_year int, settlement_month int, "
                 "orders_count bigint, orders_total_sum decimal(19,5), rate_avg decimal(13,3), "
                 "order_processing_fee decimal(19,5), courier_order_sum decimal(19,5), "
                 "courier_tips_sum decimal(19,5), courier_reward_sum decimal(19,5)")


def _refresh(report: KeyedTable, orders: KeyedTable, groups: Callable[[DataFrame], DataFrame],
             rows: Callable[[DataFrame], DataFrame], names: DataFrame, name: str) -> KeyedTable:
    """Recompute the rows that the old or the new version of a changed order belongs to, and rows with an old name.

    An order that moves to another group thus leaves the group that it was in.  Groups without sales leave the report.
    """
    marks = {"orders": orders.last_load}
    if report.last_load is None:
        report.merge(rows(orders.read()), marks=marks)
        return report
    changed = orders.changes(report.marks["orders"]).select(F.explode(F.array("old", "new")).alias("o")).where("o is not null").select("o.*")
    touched = groups(changed).select(*report.keys).distinct().checkpoint()
    of_groups = matching(groups(orders.read()), touched, report.keys, "left_semi").select(*orders.fields.names)
    new = rows(of_groups).withColumn("_gone", F.lit(False)).checkpoint()
    empty = matching(touched, new, report.keys, "left_anti").withColumn("_gone", F.lit(True))
    current = names.select(F.col(report.keys[0]).alias("_id"), F.col(name).alias("_name"))
    renamed = matching(report.read(), touched, report.keys, "left_anti").join(current, F.col(report.keys[0]) == F.col("_id"))
    renamed = (renamed.where(~F.col(name).eqNullSafe(F.col("_name"))).withColumn(name, F.col("_name")).withColumn("_gone", F.lit(False))
               .select(*new.columns))
    updates = new.unionByName(renamed).unionByName(empty, allowMissingColumns=True)
    report.merge(updates, gone=updates["_gone"], marks=marks)
    return report


def refresh_settlement(spark: SparkSession, orders: KeyedTable, restaurants: DataFrame, out_dir: str) -> KeyedTable:
    """Bring the settlement report up to date with the order dimension."""
    report = KeyedTable(spark, f"{out_dir}/settlement_report", SETTLEMENT_SCHEMA, ["restaurant_id", "settlement_date"], ["restaurant_id"])
    names = restaurants.select("restaurant_id", "restaurant_name")
    return _refresh(report, orders, M.settlement_groups, lambda o: M.settlement_report(o, names), names, "restaurant_name")


def refresh_ledger(spark: SparkSession, orders: KeyedTable, couriers: DataFrame, out_dir: str) -> KeyedTable:
    """Bring the courier ledger up to date with the order dimension."""
    ledger = KeyedTable(spark, f"{out_dir}/courier_ledger", LEDGER_SCHEMA, ["courier_id", "settlement_year", "settlement_month"], ["courier_id"])
    names = couriers.select("courier_id", "courier_name")
    return _refresh(ledger, orders, M.ledger_groups, lambda o: M.courier_ledger(o, names), names, "courier_name")


# ---------------------------------------------------------------- nightly run

def nightly_run(spark: SparkSession, source_docs: DataFrame, outbox: DataFrame, warehouse_dir: str) -> DataFrame:
    """One incremental night: staging, modelled layer, settlement report and courier ledger.

    Only changed documents and new events pass on to the next layer.  The order dimension's marks tell
    what the layer has seen; they are saved last, so a night interrupted half way is repeated and
    ends in the same tables.  Returns one row per table with its row count.
    """
    ensure_job_conf(spark)
    docs = stage_order_system(spark, source_docs, warehouse_dir, ORDER_SYSTEM + DELIVERY_SYSTEM)
    events = stage_bonus_outbox(spark, outbox, warehouse_dir)
    seen = orders_table(spark, warehouse_dir).marks.get("documents")
    changed = docs.changes(seen).where("new is not null").select("new.*")
    tables = load_dimensions(spark, changed, warehouse_dir)
    deliveries = load_deliveries(spark, changed, warehouse_dir)
    sales = load_sales_fact(spark, events.read(), docs.read(), warehouse_dir, tables["dm_products"])
    orders = update_orders(spark, docs, deliveries, events, warehouse_dir)
    report = refresh_settlement(spark, orders, tables["dm_restaurants"], warehouse_dir)
    ledger = refresh_ledger(spark, orders, tables["dm_couriers"], warehouse_dir)
    tables |= {"dm_deliveries": deliveries.read(), "dm_orders": orders.read(), "fct_product_sales": sales.read(),
               "settlement_report": report.read(), "courier_ledger": ledger.read()}
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def delivery_warehouse_nightly_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "delivery_warehouse")
    return nightly_run(spark, _docs(spark, base_dir), _outbox(spark, base_dir), out)
