"""The delivery warehouse: nightly increments give the same tables as one full load."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from marthouse.plans import delivery_jobs as DJ
from marthouse.sinks.keyed import KeyedTable
from marthouse.sinks.tables import current_version
from marthouse.sources.tables import read_table


TABLES = {"stg_order_system": DJ.STAGING_DOCS_SCHEMA, "stg_bonus_outbox": DJ.OUTBOX_SCHEMA, "dm_deliveries": DJ.DELIVERY_SCHEMA,
          "quarantine_deliveries": DJ.QUARANTINE_SCHEMA, "dm_orders": DJ.ORDERS_DIM_SCHEMA, "fct_product_sales": DJ.FACT_SCHEMA,
          "settlement_report": DJ.SETTLEMENT_SCHEMA, "courier_ledger": DJ.LEDGER_SCHEMA}


def stored(spark, folder, name):
    if name in TABLES:
        return KeyedTable(spark, f"{folder}/{name}", TABLES[name], []).read()
    return spark.read.parquet(current_version(spark, f"{folder}/{name}"))


def test_two_nights_equal_one_full_load(spark, small_dir, out_dir):
    docs, outbox = read_table(spark, small_dir, "source_docs"), read_table(spark, small_dir, "bonus_outbox")
    mid = docs.agg(F.expr("percentile_approx(unix_micros(cast(update_ts as timestamp)), 0.5)").alias("m")).first()
    cut = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=mid["m"])
    nightly, full = f"{out_dir}/nightly", f"{out_dir}/full"
    DJ.nightly_run(spark, docs.where(F.col("update_ts") < F.lit(cut)), outbox.where(F.col("event_ts") < F.lit(cut)),
                   nightly)
    DJ.nightly_run(spark, docs, outbox, nightly)
    DJ.nightly_run(spark, docs, outbox, full)
    tables = os.listdir(full.replace("file:", "", 1))
    assert set(TABLES) <= set(tables)
    for t in tables:
        # Surrogate ids follow the order keys were first seen in, so they are
        # left out; every other column must agree.
        a, b = stored(spark, nightly, t), stored(spark, full, t)
        cols = [c for c in b.columns if c != "id"]
        a, b = a.select(*cols), b.select(*cols)
        assert (b.head(1) or t == "quarantine_deliveries") and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t


def _doc(collection, key, day, /, **fields):
    fields = {"_id": key, **fields}
    return collection, key, json.dumps(fields), dt.datetime(2022, 6, day)


def _delivery(key, order, courier, day, order_day, rate=5):
    at = f"2022-{order_day} 12:00:00.000000"
    return _doc("deliveries", key, day, delivery_id=key, order_id=order, courier_id=courier, address="a", order_ts=at,
                delivery_ts=at, rate=rate, sum=100, tip_sum=10)


def _order(key, order_day, day=1, restaurant="r"):
    return _doc("orders", key, day, date=f"2022-{order_day} 12:00:00", final_status="CLOSED", restaurant={"id": restaurant},
                user={"id": "u"}, order_items=[{"id": "p", "name": "tea", "price": 100, "quantity": 1}], cost=100)


def _sale(number, order, day=1):
    value = {"user_id": 1, "order_id": order, "product_payments": [
        {"product_id": "p", "price": 100, "quantity": 1, "bonus_payment": 0, "bonus_grant": 0}]}
    return number, dt.datetime(2022, 6, day), "bonus_transaction", json.dumps(value)


def test_second_night_with_changed_and_late_records_equals_one_load(spark, out_dir):
    # Made-up documents. The second night moves d1 to another courier, rejects d2, brings the
    # delivery d3 of an old order late, and sells the old order o4 only then.
    first = [_doc("restaurants", "r", 1, name="R", menu=[]), _doc("couriers", "c1", 1, name="A"),
             _doc("couriers", "c2", 1, name="B"), *[_order(f"o{i}", "04-10") for i in range(1, 5)], _order("o5", "06-01"),
             _delivery("d1", "o1", "c1", 1, "04-10"), _delivery("d2", "o2", "c1", 1, "04-10"),
             _delivery("d4", "o4", "c2", 1, "04-10"), _delivery("d5", "o5", "c2", 1, "06-01")]
    second = [_delivery("d1", "o1", "c2", 2, "04-10"), _delivery("d2", "o2", "c1", 2, "04-10", rate=9),
              _delivery("d3", "o3", "c1", 2, "04-10", rate=4)]
    docs_schema = "collection string, object_id string, object_value string, update_ts timestamp_ntz"
    sales = [_sale(1, "o1"), _sale(2, "o2"), _sale(3, "o3"), _sale(4, "o5"), _sale(5, "o4")]
    early = spark.createDataFrame(first, docs_schema)
    docs = spark.createDataFrame(first + second, docs_schema)
    outbox = spark.createDataFrame(sales, DJ.OUTBOX_SCHEMA)
    nightly, full = f"{out_dir}/nightly", f"{out_dir}/full"
    DJ.nightly_run(spark, early, outbox.where("id < 5"), nightly)
    DJ.nightly_run(spark, docs, outbox, nightly)
    DJ.nightly_run(spark, docs, outbox, full)
    for t in ["stg_order_system", "dm_deliveries", "dm_orders", "courier_ledger", "settlement_report"]:
        a, b = [sorted(map(str, stored(spark, d, t).collect())) for d in (nightly, full)]
        assert a == b, t
    ledger = {(r["courier_id"], r["settlement_month"]): r["orders_count"]
              for r in stored(spark, nightly, "courier_ledger").collect()}
    assert ledger == {("c1", 4): 1, ("c2", 4): 2, ("c2", 6): 1}


def test_ledger_fails_on_a_sale_of_an_unknown_order(spark, out_dir):
    docs = spark.createDataFrame([_order("o1", "04-10"), _delivery("d1", "o1", "c1", 1, "04-10")],
                                 "collection string, object_id string, object_value string, update_ts timestamp_ntz")
    outbox = spark.createDataFrame([_sale(1, "o1"), _sale(2, "missing")], DJ.OUTBOX_SCHEMA)
    with pytest.raises(Exception, match="unknown order missing"):
        DJ.nightly_run(spark, docs, outbox, out_dir)


def test_registers_resume_from_their_own_cursor(spark, out_dir):
    users = spark.createDataFrame([(0, "a"), (3, "b")], DJ.BONUS_USERS_SCHEMA)
    ranks = spark.createDataFrame([], DJ.BONUS_RANKS_SCHEMA)
    assert DJ.stage_bonus_registers(spark, users, ranks, out_dir).count() == 2
    # The changed row 3 lies behind the cursor and stays as it was copied.
    later = spark.createDataFrame([(3, "changed"), (4, "c")], DJ.BONUS_USERS_SCHEMA)
    ranks = spark.createDataFrame([(1, "gold", 5, 100)], "id bigint, name string, bonus_percent int, min_payment_threshold int")
    for _ in range(2):
        got = sorted((r["table_name"], r["id"], r["order_user_id"], r["name"])
                     for r in DJ.stage_bonus_registers(spark, later, ranks, out_dir).collect())
        assert got == [("ranks", 1, None, "gold"), ("users", 0, "a", None), ("users", 3, "b", None), ("users", 4, "c", None)]
