"""Idempotent loads: upserts, insert-if-absent, key assignment, cursors, vault reloads, sales days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marthouse.operators.vault import hub_rows, link_rows, new_hub_rows, new_link_rows, satellite_changes
from marthouse.plans import sales, social, transactions
from marthouse.quality.checks import DataQualityError, check_references, check_unique
from marthouse.sinks.tables import (advance_cursor, assign_keys, insert_missing, merge_latest, read_or_empty,
                                    replace_table, upsert)

T0 = dt.datetime(2022, 5, 2)  # a Monday


def test_upsert_last_wins_and_keeps_carried_columns(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, sid int")
    updates = spark.createDataFrame([(2, "b2", T0), (2, "b3", T0 + dt.timedelta(1)), (3, "c", T0)],
                                    "k int, v string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in upsert(target, updates.drop("ts"), ["k"], ["v"]).collect())
    assert got == [(1, "a", 10), (2, "b3", 20), (3, "c", None)]


def test_insert_missing_and_merge_latest(spark):
    target = spark.createDataFrame([(1, "a", T0)], "k int, v string, ts timestamp_ntz")
    rows = spark.createDataFrame([(1, "x", T0 + dt.timedelta(1)), (2, "y", T0), (2, "y", T0)],
                                 "k int, v string, ts timestamp_ntz")
    assert sorted(tuple(r)[:2] for r in insert_missing(target, rows, ["k"]).collect()) == [(1, "a"), (2, "y")]
    assert sorted(tuple(r)[:2] for r in merge_latest(target, rows, ["k"], "ts").collect()) == [(1, "x"), (2, "y")]


def test_assign_keys_never_changes_issued_ids(spark):
    existing = spark.createDataFrame([("c", 1), ("a", 2)], "natural_key string, id bigint")
    fresh = spark.createDataFrame([("b",), ("a",), ("d",), (None,), ("b",)], "natural_key string")
    got = dict((r["natural_key"], r["id"]) for r in assign_keys(existing, fresh).collect())
    assert got == {"c": 1, "a": 2, "b": 3, "d": 4}


def test_advance_cursor_keeps_empty_workflows(spark):
    previous = spark.createDataFrame([("w:a", 5), ("w:b", 9)], "workflow_key string, last_loaded_id bigint")
    batch = spark.createDataFrame([("a", 7), ("a", 6), ("c", 1)], "wf string, id bigint")
    got = dict(tuple(r) for r in advance_cursor(previous, batch, "wf", "id", "w:").collect())
    assert got == {"w:a": 7, "w:b": 9, "w:c": 1}


def test_replace_table_reads_previous_version_while_writing(spark, out_dir):
    first = replace_table(spark.createDataFrame([(1,)], "x int"), f"{out_dir}/t")
    again = replace_table(first.unionByName(spark.createDataFrame([(2,)], "x int")), f"{out_dir}/t")
    assert sorted(r["x"] for r in again.collect()) == [1, 2]
    assert sorted(r["x"] for r in read_or_empty(spark, f"{out_dir}/t", "x int").collect()) == [1, 2]


def test_vault_reload_adds_nothing_and_satellite_changes(spark):
    schema = "hk_group_id bigint, group_id bigint, registration_dt timestamp_ntz, load_dt timestamp_ntz, load_src string"
    groups = spark.createDataFrame([(1, T0), (2, T0), (2, T0)], "id bigint, registration_dt timestamp_ntz")
    batch = hub_rows(groups, "id", "hk_group_id", "group_id", ["registration_dt"])
    empty = spark.createDataFrame([], schema)
    first = new_hub_rows(empty, batch, "group_id", T0, "s3")
    assert first.count() == 2
    assert new_hub_rows(first, batch, "group_id", T0, "s3").count() == 0

    links = spark.createDataFrame([(1, 10), (1, 10), (2, None)], "a bigint, b bigint")
    lrows = link_rows(links, {"hk_a": "a", "hk_b": "b"}, "hk_l")
    lstore = spark.createDataFrame([], "hk_l bigint, hk_a bigint, hk_b bigint, load_dt timestamp_ntz, load_src string")
    added = new_link_rows(lstore, lrows, ["hk_a", "hk_b"], T0, "s3")
    assert added.count() == 1 and new_link_rows(added, lrows, ["hk_a", "hk_b"], T0, "s3").count() == 0

    # Made-up names for the test: one stays, one changes, one becomes NULL.
    sat_schema = "k bigint, name string, load_dt timestamp_ntz, load_src string"
    stored = spark.createDataFrame([(1, "x", T0, "s3"), (2, "y", T0, "s3"), (3, "z", T0, "s3")], sat_schema)
    later = spark.createDataFrame([(1, "x"), (2, "y2"), (3, None), (4, "w")], "k bigint, name string")
    got = sorted((r["k"], r["name"]) for r in satellite_changes(stored, later, ["k"], ["name"], T0, "s3").collect())
    assert got == [(2, "y2"), (3, None), (4, "w")]


def test_null_safe_link_keys_reload(spark):
    schema = ("hk_user_id bigint, hk_group_id bigint, user_id_from bigint, event string, event_dt timestamp_ntz, "
              "load_dt timestamp_ntz, load_src string")
    rows = spark.createDataFrame([(1, 2, None, "add", T0), (1, 2, 5, "add", T0)],
                                 "hk_user_id bigint, hk_group_id bigint, user_id_from bigint, event string, "
                                 "event_dt timestamp_ntz")
    keys = ["hk_user_id", "hk_group_id", "user_id_from", "event", "event_dt"]
    first = new_link_rows(spark.createDataFrame([], schema), rows, keys, T0, "s3")
    assert first.count() == 2
    assert new_link_rows(first, rows, keys, T0, "s3").count() == 0


def test_quality_checks(spark):
    child = spark.createDataFrame([(1, "a"), (9, "b"), (None, "c"), (9, "b")], "g bigint, v string")
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert sorted(tuple(r) for r in check_references(child, parent, ["g"], ["id"]).collect()) == [(9, "b"), (9, "b")]
    assert [tuple(r) for r in check_unique(child, ["g", "v"]).collect()] == [(9, "b", 2)]


def test_staging_fails_loudly_and_quarantines(spark, out_dir):
    groups = spark.createDataFrame([(1, 5, "g ", T0, True), (2, None, "h", T0, False)],
                                   "id bigint, admin_id bigint, group_name string, registration_dt timestamp_ntz, "
                                   "is_private boolean")
    report = social.stage_table(spark, "groups", groups, out_dir)
    assert (report["rows_read"], report["rows_loaded"], report["rows_rejected"]) == (2, 1, 1)
    assert spark.read.parquet(f"{out_dir}/quarantine/groups").count() == 1
    with pytest.raises(DataQualityError):
        social.stage_table(spark, "groups", groups.drop("is_private"), out_dir)


def _log(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(days=d), c, "n", None, 1, "city", i, "item", 1, Decimal(a) if a is not None else None, s)
         for d, c, i, a, s in rows],
        "date_time timestamp, customer_id bigint, first_name string, last_name string, city_id int, city_name string, "
        "item_id int, item_name string, quantity bigint, payment_amount decimal(10,2), status string")


def test_corrected_sales_day_replaces_the_earlier_load(spark, out_dir):
    # Made-up sales: day 1 is sent again with another amount, day 0 of the same week stays.
    undated = _log(spark, [(0, 5, 7, "9.00", "shipped")]).withColumn("date_time", F.lit(None).cast("timestamp"))
    first = _log(spark, [(0, 1, 7, "10.00", "shipped"), (1, 2, 7, "5.00", "shipped")]).unionByName(undated)
    sales.load_increment(spark, first, out_dir)
    sales.load_increment(spark, _log(spark, [(1, 2, 7, "6.00", "shipped")]), out_dir)
    sales.load_increment(spark, undated, out_dir)
    assert sorted(r["payment_amount"] for r in sales.read_fact(spark, out_dir).collect()) == [6, 9, 10]
    assert sorted(r["new_customers_revenue"] for r in sales.read_retention(spark, out_dir).collect()) == [9, 16]


def test_weeks_are_read_from_the_log_without_shuffling_it(spark, out_dir):
    # Made-up sales: an undated row, and a day that comes twice, of which the later load counts.
    undated = _log(spark, [(0, 5, 7, "9.00", "shipped")]).withColumn("date_time", F.lit(None).cast("timestamp"))
    _, days = sales.stage_increment(spark, _log(spark, [(0, 1, 7, "1.00", "shipped")]).unionByName(undated), out_dir)
    sales.stage_increment(spark, _log(spark, [(0, 1, 7, "2.00", "shipped"), (0, 1, 7, "2.00", "shipped")]), out_dir)
    rows = sales.read_log_weeks(spark, out_dir, days)
    assert sorted(r["payment_amount"] for r in rows.collect()) == [2, 2, 9]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_retention_counts_each_status_of_a_customer_by_itself(spark):
    # Made-up sales of one week: customer 1 buys twice and returns once, 2 has one amount and one without, 3 only a cancelled order.
    rows = [(0, 1, 7, "10.00", "shipped"), (1, 1, 7, "2.50", "shipped"), (1, 1, 7, "4.00", "refunded"), (2, 2, 7, "5.00", "shipped"),
            (2, 2, 7, None, "shipped"), (3, 2, 7, None, "refunded"), (3, 3, 8, "6.00", "cancelled"), (3, 4, 8, "7.00", None),
            (4, None, 7, "1.00", "shipped"), (4, None, None, "3.00", "refunded")]
    retention = sales.customer_retention(_log(spark, rows))
    got = {r["item_id"]: tuple(r)[4:] for r in retention.collect()}
    assert got == {7: (2, 1, 2, Decimal("6.00"), Decimal("12.50"), Decimal("4.00")), 8: (None,) * 6,
                   None: (None, None, 1, None, None, Decimal("3.00"))}
    first = retention._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[2]
    assert first.count("sum(") == 1  # one amount per customer and status is shuffled


def test_sales_day_by_day_equals_one_load(spark, out_dir):
    # Two weeks of made-up sales: repeats, a refund, a NULL amount and a NULL status.
    rows = [(0, 1, 7, "10.00", "shipped"), (0, 1, 7, "10.00", "shipped"), (1, 2, 7, "5.00", "refunded"),
            (2, 2, 7, None, "shipped"), (8, 1, 7, "3.00", None), (9, 3, 8, "4.00", "shipped")]
    log = _log(spark, rows)
    sales.load_increment(spark, log, f"{out_dir}/once")
    for d in [9, 0, 1, 8, 2, 0]:
        day = (T0 + dt.timedelta(days=d)).date()
        sales.load_increment(spark, log.where(F.to_date("date_time") == F.lit(day)), f"{out_dir}/daily")

    def snap(fn, star):
        return sorted(tuple(r) for r in fn(spark, star).collect())

    assert snap(sales.read_fact, f"{out_dir}/once") == snap(sales.read_fact, f"{out_dir}/daily")
    assert snap(sales.read_retention, f"{out_dir}/once") == snap(sales.read_retention, f"{out_dir}/daily")
    fact = snap(sales.read_fact, f"{out_dir}/once")
    assert len(fact) == len(rows) and any(r[5] == Decimal("-5.00") for r in fact)
    week = {(r["period_id"], r["item_id"]): r for r in sales.read_retention(spark, f"{out_dir}/once").collect()}
    first = week[(T0.isocalendar()[1], 7)]
    assert (first["returning_customers_count"], first["new_customers_count"], first["refunded_customer_count"]) == \
        (1, None, 1)
    assert first["customers_refunded"] == Decimal("5.00")
    dims = spark.read.parquet(f"{out_dir}/daily/d_item")
    assert dims.count() == dims.select("item_id").distinct().count() == 2


def test_increment_keeps_first_row_per_uniq_id(spark):
    rows = spark.createDataFrame([(2, "u1", "shipped"), (1, "u1", "refunded"), (3, "u2", None)],
                                 "id int, uniq_id string, status string")
    got = sorted((r["uniq_id"], r["status"]) for r in sales.prepare_increment(rows).collect())
    assert got == [("u1", "refunded"), ("u2", "shipped")]


def test_hub_collisions_found_against_stored_and_within_batch(spark):
    from marthouse.operators.vault import hub_collisions
    # Made-up hash values: 7 is shared by stored key 1 and new key 2, 9 by new keys 3 and 4.
    stored = spark.createDataFrame([(7, 1), (8, 5)], "hk bigint, k bigint")
    fresh = spark.createDataFrame([(7, 2), (9, 3), (9, 4), (10, 6)], "hk bigint, k bigint")
    got = sorted(tuple(r) for r in hub_collisions(stored, fresh, "hk", "k").collect())
    assert got == [(7, 2), (9, 3), (9, 4)]


def test_social_vault_reload_adds_nothing(spark, small_dir, out_dir):
    from marthouse.sources.tables import read_table
    raw = {"groups": read_table(spark, small_dir, "social_groups"),
           "group_log": read_table(spark, small_dir, "group_log"),
           "dialogs": read_table(spark, small_dir, "dialogs")}
    first = {r["table_name"]: (r["rows_added"], r["rows_stored"])
             for r in social.stage_and_load(spark, raw, out_dir).where(F.col("layer") == "vault").collect()}
    second = {r["table_name"]: (r["rows_added"], r["rows_stored"])
              for r in social.stage_and_load(spark, raw, out_dir).where(F.col("layer") == "vault").collect()}
    assert all(added == stored for added, stored in first.values())
    assert {t: v[1] for t, v in first.items()} == {t: v[1] for t, v in second.items()}
    assert all(added == 0 for added, _ in second.values())


LOG_SCHEMA = "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz"


def test_increments_of_one_day_add_up_in_social_staging(spark, out_dir):
    morning = spark.createDataFrame([(1, 5, None, "add", T0), (1, 5, None, "add", T0)], LOG_SCHEMA)
    evening = spark.createDataFrame([(1, 6, 5, "add", T0 + dt.timedelta(hours=9))], LOG_SCHEMA)
    for part in (morning, evening, morning):
        social.stage_table(spark, "group_log", part, out_dir)
    assert social.read_staged(spark, out_dir, "group_log", morning).count() == 3
    # Made-up users: one has no registration time.
    users = spark.createDataFrame([(1, T0), (2, None)], "id bigint, registration_dt timestamp_ntz")
    for _ in range(2):
        assert social.stage_table(spark, "users", users, out_dir)["rows_loaded"] == 2
    assert social.read_staged(spark, out_dir, "users", users).count() == 2


def test_satellite_reloads_and_unknown_groups_add_nothing(spark, out_dir):
    log = spark.createDataFrame([(99, 5, None, "add", T0)], LOG_SCHEMA)
    dialogs = spark.createDataFrame([], "message_id bigint, message_ts timestamp_ntz, message_from bigint, message_to bigint, "
                                        "message_group bigint")

    def load(name, **kwargs):
        groups = spark.createDataFrame([(1, 5, name, T0, True)], "id bigint, admin_id bigint, group_name string, "
                                                                "registration_dt timestamp_ntz, is_private boolean")
        social.load_vault(spark, out_dir, groups, log, dialogs, tables=["s_group_name", "s_auth_history"], **kwargs)

    for name in ("b", "a", "a", "a"):
        load(name)
    assert social.read_vault(spark, out_dir, "s_group_name").count() == 2
    assert spark.read.parquet(f"{out_dir}/_rejected/group_log").count() == 1
    with pytest.raises(DataQualityError):
        load("c", as_of=T0)


def test_transactions_are_staged_once_per_key_with_one_shuffle(spark, out_dir):
    # Made-up transactions: copies, one operation at two times, and rows without a time, a key or any other value.
    keys = [("a", T0), ("a", T0), ("a", T0 + dt.timedelta(1)), ("b", None), ("b", None), (None, T0), (None, None)]
    rows = spark.createDataFrame([(op, 1, 2, 420, None, "done", "t", 5, ts) for op, ts in keys],
                                 "operation_id string, account_number_from bigint, account_number_to bigint, currency_code bigint, "
                                 "country string, status string, transaction_type string, amount bigint, transaction_dt timestamp_ntz")
    batch = rows.withColumn("day", F.to_date("transaction_dt"))
    plan = transactions.unique_by_day(batch, transactions.TX_KEY, "transaction_dt")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    for _ in range(2):
        staged = transactions.stage_transactions(spark, rows, out_dir)
        got = [tuple(r) for r in staged.where("transaction_dt IS NOT NULL AND operation_id IS NOT NULL").collect()]
        assert sorted(got, key=str) == [("a", 1, 2, 420, None, "done", "t", 5, T0), ("a", 1, 2, 420, None, "done", "t", 5, T0 + dt.timedelta(1))]
        assert staged.where("transaction_dt IS NULL OR operation_id IS NULL").distinct().count() == 3
    assert transactions.stage_transactions(spark, rows.limit(0), f"{out_dir}/empty").count() == 0


def test_rate_coverage_over_staged_rates_that_repeat_or_are_missing(spark, out_dir):
    # Made-up rates and transactions: a repeated rate, a day and a currency without one, and rows without a currency or a day.
    rates = spark.createDataFrame([(T0, 430, 420, Decimal("0.500"))] * 2 + [(T0, 420, 430, Decimal("2.000")), (None, 440, 420, Decimal("1.000"))],
                                  "date_update timestamp_ntz, currency_code bigint, currency_code_with bigint, currency_with_div decimal(5,3)")
    plan = transactions.unique_by_day(rates.withColumn("day", F.to_date("date_update")), transactions.RATE_KEY, "date_update")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1 and "HashAggregate" not in text  # sorted rows pass through; no table of keys is held
    staged = transactions.stage_currencies(spark, rates, out_dir)
    assert staged.count() == 3
    rows = [(430, "done", T0), (430, "done", T0 + dt.timedelta(1)), (440, "chargeback", T0), (440, "done", T0), (440, "queued", T0),
            (420, "done", T0), (None, "done", T0), (430, "done", None)]
    tx = spark.createDataFrame([(str(n), 1, 2, c, "x", s, "t", 5, ts) for n, (c, s, ts) in enumerate(rows)],
                               "operation_id string, account_number_from bigint, account_number_to bigint, currency_code bigint, "
                               "country string, status string, transaction_type string, amount bigint, transaction_dt timestamp_ntz")
    got = {tuple(r) for r in transactions.rate_coverage(transactions.stage_transactions(spark, tx, out_dir), staged).collect()}
    assert got == {((T0 + dt.timedelta(1)).date(), 430, 1), (T0.date(), 440, 2), (None, 430, 1)}
