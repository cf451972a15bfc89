"""Structured Streaming jobs: once-only notifications across restarts, and replay-proof counters."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marthouse.sinks.keyed import KeyedTable
from marthouse.streaming import campaigns as C
from marthouse.streaming import orders as O

AS_OF = 1_678_000_000


def _records(spark, rows):
    """Topic records from (offset, value text) pairs; the texts are made up for the test."""
    data = [(None, v.encode() if v is not None else None, "t", 0, o, dt.datetime(2023, 3, 5), 0) for o, v in rows]
    return spark.createDataFrame(data, C.TOPIC_SCHEMA)


def _campaign(rest, cid, created, start=AS_OF - 10, end=AS_OF + 10):
    return json.dumps({"restaurant_id": rest, "adv_campaign_id": cid, "adv_campaign_content": "promo",
                       "adv_campaign_owner": "owner", "adv_campaign_owner_contact": "owner@example.invalid",
                       "adv_campaign_datetime_start": start, "adv_campaign_datetime_end": end,
                       "datetime_created": created})


def test_notifications_once_across_restart(spark, out_dir):
    topic, out, ck = f"{out_dir}/topic", f"{out_dir}/out", f"{out_dir}/ck"
    subs = spark.createDataFrame([(1, "c1", "r1"), (2, "c2", "r1"), (3, "c2", "r1"), (4, "c3", "r2")],
                                 "id bigint, client_id string, restaurant_id string")
    first = [(0, _campaign("r1", "a", 100)), (1, _campaign("r1", "a", 101)), (2, '{"restaurant_id": "r1", "adv'),
             (3, _campaign("r1", "old", 1, end=AS_OF - 1)), (4, _campaign("r2", "n", 5, end=None))]
    _records(spark, first).coalesce(1).write.mode("append").parquet(topic)
    C.run_notifications(spark, C.topic_stream(spark, topic), subs, out, ck, as_of=AS_OF)
    # After a restart the campaign is published again and a new one starts.
    second = [(5, _campaign("r1", "a", 102)), (6, _campaign("r1", "b", 200))]
    _records(spark, second).coalesce(1).write.mode("append").parquet(topic)
    C.run_notifications(spark, C.topic_stream(spark, topic), subs, out, ck, as_of=AS_OF)
    C.run_notifications(spark, C.topic_stream(spark, topic), subs, out, ck, as_of=AS_OF)

    got = sorted((r["adv_campaign_id"], r["client_id"], r["datetime_created"], r["trigger_datetime_created"])
                 for r in C.read_feedback(spark, out).collect())
    assert got == [("a", "c1", 100, AS_OF), ("a", "c2", 100, AS_OF), ("b", "c1", 200, AS_OF),
                   ("b", "c2", 200, AS_OF)]
    fb = spark.read.parquet(f"{out}/subscribers_feedback")
    assert fb.where(F.col("feedback").isNotNull()).count() == 0
    published = [json.loads(r["value"]) for r in spark.read.text(f"{out}/topic").collect()]
    assert len(published) == 4
    assert all(set(m) == set(C.MESSAGE_FIELDS) for m in published)


def test_windowed_variant_emits_running_campaigns(spark, out_dir):
    topic = f"{out_dir}/topic"
    subs = spark.createDataFrame([(1, "c1", "r1")], "id bigint, client_id string, restaurant_id string")
    _records(spark, [(0, _campaign("r1", "a", 1)), (1, _campaign("r1", "a", 1))]).write.parquet(topic)
    C.run_notifications(spark, C.topic_stream(spark, topic), subs, f"{out_dir}/out", f"{out_dir}/ck", as_of=AS_OF,
                        windowed=True)
    assert C.read_feedback(spark, f"{out_dir}/out").count() == 1


def _order(oid, user, products, ts, status="OPEN"):
    """A made-up order message in the order-service layout."""
    return json.dumps({"object_id": oid, "object_type": "order", "sent_dttm": ts,
                       "payload": {"id": oid, "date": ts, "cost": 10, "payment": 10, "status": status,
                                   "restaurant": {"id": "r1", "name": "Rest"}, "user": {"id": user, "name": "U"},
                                   "products": [{"id": p, "name": n, "category": c} for p, n, c in products]}})


def test_order_vault_and_counters_survive_replays(spark, out_dir):
    topic, out, ck = f"{out_dir}/topic", f"{out_dir}/out", f"{out_dir}/ck"
    x, y = ("x", "tea", "drinks"), ("y", "pie", "snacks")
    first = [(1, _order("o1", "u1", [x, y], "2022-05-01 10:00:00")),
             (2, _order("o2", "u1", [x], "2022-05-01 11:00:00")),
             (3, _order("o1", "u1", [x, y], "2022-05-01 12:00:00", "CLOSED"))]
    _records(spark, first).coalesce(1).write.mode("append").parquet(topic)
    O.run_all(spark, C.topic_stream(spark, topic), out, ck)
    # A replayed message and a later rename of product x.
    second = [(4, _order("o2", "u1", [x], "2022-05-01 11:00:00")),
              (5, _order("o3", "u1", [("x", "green tea", "drinks")], "2022-05-02 09:00:00", "CLOSED"))]
    _records(spark, second).coalesce(1).write.mode("append").parquet(topic)
    O.run_all(spark, C.topic_stream(spark, topic), out, ck)

    counts = {r["product_name"]: r["order_cnt"] for r in O.read_user_product_counters(spark, out).collect()}
    assert counts == {"green tea": 3, "pie": 1}
    cats = {r["category_name"]: r["order_cnt"] for r in O.read_user_category_counters(spark, out).collect()}
    assert cats == {"drinks": 3, "snacks": 1}
    hubs = O.read_hubs(spark, out)
    assert hubs.count() == hubs.select("hub", "business_key").distinct().count() == 9
    status = sorted((r["business_key"], r["status"]) for r in O.read_satellites(spark, out)
                    .where(F.col("satellite") == "s_order_status").collect())
    assert status == [("o1", "CLOSED"), ("o1", "OPEN"), ("o2", "OPEN"), ("o3", "CLOSED")]
    names = sorted(r["name"] for r in O.read_satellites(spark, out).where(F.col("business_key") == "x")
                   .where(F.col("satellite") == "s_product_names").collect())
    assert names == ["green tea", "tea"]


def test_counters_are_folded_into_a_base_table(spark, out_dir, monkeypatch):
    monkeypatch.setattr(O, "FOLD_BATCHES", 2)
    for n in range(6):
        events = [(f"o{n}", "order", "u1", p, f"{p}{n}", "c", dt.datetime(2022, 5, 1, n)) for p in ("x", "y")[:1 + n % 2]]
        events = spark.createDataFrame(events, "object_id string, object_type string, user_id string, product_id string, product_name string, "
                                               "category_name string, update_ts timestamp_ntz")
        O.event_records(events).coalesce(1).write.mode("append").parquet(f"{out_dir}/events")
    stream = (spark.readStream.schema("key binary, value binary").option("maxFilesPerTrigger", 1).parquet(f"{out_dir}/events"))
    for q in O.start_counters(stream, f"{out_dir}/out", f"{out_dir}/ck").values():
        q.awaitTermination()
    assert {r.product_name: r.order_cnt for r in O.read_user_product_counters(spark, f"{out_dir}/out").collect()} == {"x5": 6, "y5": 3}
    updates = spark.read.parquet(f"{out_dir}/out/user_product_counts/updates")
    assert updates.agg(F.min("batch_id")).first()[0] > 0
    assert KeyedTable(spark, f"{out_dir}/out/user_product_counts/base", f"{O.PRODUCT_COUNTS}, batch_id bigint", []).read().count() == 2


def test_unreadable_messages_are_set_aside(spark, out_dir):
    # Made-up messages: cut short, without an id, with an unreadable time, and a good one.
    good = _order("o1", "u1", [("x", "tea", "drinks")], "2022-05-01 10:00:00")
    bad = [good[:40], None, good.replace('"id": "o1"', '"id": null'), good.replace("2022-05-01 10", "2022-35-01 10", 1), good]
    _records(spark, list(enumerate(bad))).write.parquet(f"{out_dir}/topic")
    O.run_all(spark, C.topic_stream(spark, f"{out_dir}/topic"), f"{out_dir}/out", f"{out_dir}/ck",
              queries=("satellites", "unreadable"), counters=False)
    assert O.read_satellites(spark, f"{out_dir}/out").count() == 5
    found = {r.offset: r.reason for r in O.read_unreadable(spark, f"{out_dir}/out").collect()}
    assert found == {0: "no order", 1: "no order", 2: "no order id", 3: "no message time"}


def test_orders_as_of_a_past_moment(spark):
    # A made-up order whose status goes A, A, B, A, with the second message sent again later.
    def at(hour):
        return dt.datetime(2022, 5, 1, hour)
    rows = [(h, s, [(p,)]) for h, s, p in [(1, "A", "x"), (2, "A", "y"), (3, "B", "x"), (4, "A", "x"), (2, "A", "y"), (9, "C", "z")]]
    orders = spark.createDataFrame([("o", at(h), at(0), "u", h, h, s, p) for h, s, p in rows],
                                   "order_id string, update_ts timestamp_ntz, order_dt timestamp_ntz, user_id string, cost int, "
                                   "payment int, status string, products array<struct<id:string>>")
    r = O.orders_as_of(orders, at(5)).collect()
    assert [(x["status"], x["status_since"], x["cost"], x["products"]) for x in r] == [("A", at(4), 4, 2)]


def test_no_running_campaign_gives_no_notifications(spark, out_dir):
    subs = spark.createDataFrame([(1, "c1", "r1")], "id bigint, client_id string, restaurant_id string")
    _records(spark, [(0, _campaign("r1", "old", 1, end=AS_OF - 1))]).write.parquet(f"{out_dir}/topic")
    C.run_notifications(spark, C.topic_stream(spark, f"{out_dir}/topic"), subs, f"{out_dir}/out", f"{out_dir}/ck", as_of=AS_OF)
    assert C.read_feedback(spark, f"{out_dir}/out").count() == 0


def test_satellite_skips_an_older_message_sent_again(spark, out_dir):
    # A made-up order that changes its status; its first message comes again after a restart.
    def message(status, hour):
        return json.dumps({"object_id": "o", "object_type": "order", "sent_dttm": f"2022-05-01 0{hour}:00:00",
                           "payload": {"id": "o", "date": "2022-05-01 00:00:00", "status": status}})
    for rows in ([(0, message("open", 1)), (1, message("closed", 2))], [(2, message("open", 1))]):
        _records(spark, rows).coalesce(1).write.mode("append").parquet(f"{out_dir}/topic")
        O.run_all(spark, C.topic_stream(spark, f"{out_dir}/topic"), f"{out_dir}/out", f"{out_dir}/ck",
                  queries=("satellites",), counters=False)
    statuses = O.read_satellites(spark, f"{out_dir}/out").where("satellite = 's_order_status'")
    assert sorted(r["status"] for r in statuses.collect()) == ["closed", "open"]


def test_satellite_batch_repeated_after_a_failure(spark, out_dir, monkeypatch):
    # A made-up order whose status goes A, A, B, then B, A; each micro-batch is written twice, as after a lost commit.
    monkeypatch.setattr(O, "FOLD_BATCHES", 1)
    write = O._satellite_writer(f"{out_dir}/satellites")
    for batch_id, sent in enumerate([[(1, "A"), (2, "A"), (3, "B")], [(4, "B"), (5, "A")]]):
        messages = [(n, json.dumps({"payload": {"id": "o", "status": s}, "sent_dttm": f"2022-05-01 0{n}:00:00"})) for n, s in sent]
        rows = O.satellite_rows(O.decode_orders(_records(spark, messages)))
        assert "Python" not in O.satellite_changes(rows, spark.createDataFrame([], O.SATELLITE_STATE))._jdf.queryExecution().toString()
        write(rows, batch_id)
        write(rows, batch_id)
    statuses = O.read_satellites(spark, out_dir).where("satellite = 's_order_status'").orderBy("effective_ts")
    assert [(r["effective_ts"].hour, r["status"]) for r in statuses.collect()] == [(1, "A"), (3, "B"), (5, "A")]


def test_new_subscriber_gets_a_campaign_published_again(spark, out_dir):
    # Made-up campaign and clients; the second client subscribes between the two messages.
    clients = [(1, "c1", "r1"), (2, "c2", "r1")]
    for n in (1, 2):
        subs = spark.createDataFrame(clients[:n], "id bigint, client_id string, restaurant_id string")
        _records(spark, [(2 * n, _campaign("r1", "a", n)), (2 * n + 1, _campaign("r1", "a", 9))]).coalesce(1).write.mode("append").parquet(f"{out_dir}/topic")
        C.run_notifications(spark, C.topic_stream(spark, f"{out_dir}/topic"), subs, f"{out_dir}/out", f"{out_dir}/ck", as_of=AS_OF)
    got = C.read_feedback(spark, f"{out_dir}/out").select("client_id", "datetime_created").collect()
    assert sorted(map(tuple, got)) == [("c1", 1), ("c2", 2)]
    published = spark.read.text(f"{out_dir}/out/topic")
    assert published.count() == 2 and all(f.endswith(".gz") for f in published.inputFiles())


def test_repeated_messages_are_left_out_before_the_fan_out(spark):
    # A made-up campaign sent five times, the latest publish time in the middle, and another one sent once.
    minutes = {0: 0, 1: 1, 2: 9, 3: 2, 4: 3, 5: 0}
    rows = [(o, 0, dt.datetime(2023, 3, 5, 0, m), "r1", "b" if o == 5 else "a", None) for o, m in minutes.items()]
    messages = spark.createDataFrame(rows, "offset bigint, partition int, timestamp timestamp, restaurant_id string, "
                                           "adv_campaign_id string, adv_campaign_content string").coalesce(1)
    assert sorted(r["offset"] for r in C.fewer_repeats(messages, C._first_and_latest_messages).collect()) == [0, 2, 5]
    assert sorted(r["offset"] for r in C.fewer_repeats(messages, C._first_messages).collect()) == [0, 5]


def test_hub_and_link_rows_come_once_for_each_key(spark):
    # Made-up orders of one user and one restaurant, with one product in common.
    item = "named_struct('id', 'p', 'name', 'tea', 'category', 'drinks')"
    sent = spark.range(3).selectExpr("cast(id % 2 as string) as order_id", "timestamp_ntz'2022-05-01 10:00:00' as order_dt",
                                     "'u' as user_id", "'r' as restaurant_id", f"array({item}, {item}) as products")
    hubs = [(r.hub, r.business_key) for r in O.hub_rows(sent).collect()]
    links = [(r.link, r.left_key, r.right_key) for r in O.link_rows(sent).collect()]
    assert sorted(hubs) == [("h_category", "drinks"), ("h_order", "0"), ("h_order", "1"), ("h_product", "p"), ("h_restaurant", "r"), ("h_user", "u")]
    assert sorted(links) == [("l_order_product", "0", "p"), ("l_order_product", "1", "p"), ("l_order_user", "0", "u"), ("l_order_user", "1", "u"),
                             ("l_product_category", "p", "drinks"), ("l_product_restaurant", "p", "r")]
