"""Streaming order vault and per-user counters on Structured Streaming.

An order-service topic carries one JSON message per order version::

    {"object_id", "object_type": "order", "sent_dttm",
     "payload": {"id", "date", "cost", "payment", "status",
                 "restaurant": {"id", "name"}, "user": {"id", "name"},
                 "products": [{"id", "name", "category"}]}}

Streaming queries consume it, each exactly once through its checkpoint
and the file sink's commit log (satellites: through partitions that a
repeated micro-batch replaces):

* hubs and links: every message is exploded into hub and link rows, and
  ``dropDuplicates`` on (table, key) keeps each key's first appearance in
  the state store, so replays add nothing;
* satellites: a table beside them holds each (satellite, key)'s latest attribute
  hash and message time.  A window puts the key's rows of the micro-batch in
  message order and keeps those that change it; an older message sent again is skipped;
* product events: one event per message and product, written as JSON
  records to the counters' input topic;
* unreadable: messages without a readable order, order id or message time
  are set aside with the reason, and the other queries pass over them.

The counters consume that topic: ``dropDuplicates`` on (user, product,
order) then ``count`` in update mode, so a replayed or repeated message never
raises a count.  Each micro-batch's updated counters are appended as the
batch's own partition (replaced on replay), and every ``FOLD_BATCHES`` batches
the new partitions are folded into a base table in key buckets.  A key's current
value is its row of the latest batch, or else that of the base table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.functions.scalar import md5_uuid, parse_ts, uuid5_key
from marthouse.operators.vault import hashdiff
from marthouse.operators.windows import first_per
from marthouse.sinks.keyed import KeyedTable
from marthouse.sinks.tables import path_exists, read_appended, remove_folder

# Micro-batches whose counter updates are folded into the base table at once.
FOLD_BATCHES = 20
# Namespace of the vault's name-based keys (the RFC 4122 OID namespace).
ORDER_NS = str(uuid.NAMESPACE_OID)
LOAD_SRC = "stg-service-orders"
ORDER_MESSAGE_SCHEMA = (
    "object_id string, object_type string, sent_dttm string, "
    "payload struct<id: string, date: string, cost: decimal(19,5), payment: decimal(19,5), status: string, "
    "restaurant: struct<id: string, name: string>, user: struct<id: string, name: string>, "
    "products: array<struct<id: string, name: string, category: string>>>")
EVENT_SCHEMA = ("object_id string, object_type string, sent_dttm string, "
                "payload struct<user_id: string, product_id: string, product_name: string, category_name: string>")
HUB_COLUMNS = ["hub", "business_key", "hub_key", "order_dt", "load_src", "load_dt"]
HUB_SCHEMA = "hub string, business_key string, hub_key string, order_dt timestamp_ntz, load_src string, load_dt timestamp_ntz"
LINK_COLUMNS = ["link", "left_key", "right_key", "link_key"]
SATELLITE_COLUMNS = ["satellite", "business_key", "effective_ts", "name", "login", "cost", "payment", "status"]
EVENT_COLUMNS = ["object_id", "object_type", "user_id", "product_id", "product_name", "category_name"]


def _parsed_orders(messages: DataFrame) -> DataFrame:
    m = F.from_json(F.col("value").cast("string"), ORDER_MESSAGE_SCHEMA)
    return messages.select("offset", "partition", "value", m.alias("m")).withColumn("update_ts", parse_ts(F.col("m.sent_dttm")))


def decode_orders(messages: DataFrame) -> DataFrame:
    """Typed order messages: record position, message time and the payload fields.

    Unreadable messages are left out; ``unreadable_messages`` has them.
    """
    return _parsed_orders(messages).where("m.payload.id is not null and update_ts is not null").select(
        "offset", "partition", "update_ts",
        F.col("m.payload.id").alias("order_id"),
        parse_ts(F.col("m.payload.date")).alias("order_dt"),
        F.col("m.payload.cost").alias("cost"), F.col("m.payload.payment").alias("payment"),
        F.col("m.payload.status").alias("status"),
        F.col("m.payload.user.id").alias("user_id"), F.col("m.payload.user.name").alias("user_name"),
        F.col("m.payload.restaurant.id").alias("restaurant_id"),
        F.col("m.payload.restaurant.name").alias("restaurant_name"),
        F.coalesce(F.col("m.payload.products"), F.array()).alias("products"),
    )


def unreadable_messages(messages: DataFrame) -> DataFrame:
    """Messages that no table of the vault can take, with the first ``reason``: no order, no order id or no message time."""
    reason = (F.when(F.expr("m is null or m.payload is null"), "no order").when(F.expr("m.payload.id is null"), "no order id")
              .when(F.col("update_ts").isNull(), "no message time"))
    return _parsed_orders(messages).select("partition", "offset", "value", reason.alias("reason")).where("reason is not null")


def hub_rows(orders: DataFrame, ns: str = ORDER_NS) -> DataFrame:
    """Hub rows of the messages, one per business key: user, restaurant, order, and each product and (known) category."""
    none_ts = F.lit(None).cast("timestamp_ntz")

    def row(hub, key, order_dt=none_ts):
        return F.struct(F.lit(hub).alias("hub"), key.alias("business_key"), order_dt.alias("order_dt"))

    rows = F.concat(
        F.array(row("h_user", F.col("user_id")), row("h_restaurant", F.col("restaurant_id")),
                row("h_order", F.col("order_id"), F.col("order_dt"))),
        F.transform("products", lambda p: row("h_product", p["id"])),
        F.transform(F.filter("products", lambda p: p["category"].isNotNull()), lambda p: row("h_category", p["category"])),
    )
    return (orders.select(F.explode(rows).alias("h")).select("h.*")
            .where(F.col("business_key").isNotNull())
            .dropDuplicates(["hub", "business_key"])
            .withColumn("hub_key", uuid5_key(ns, F.col("business_key"))))


def link_rows(orders: DataFrame, ns: str = ORDER_NS) -> DataFrame:
    """Link rows, one per pair: order-product, product-restaurant, product-category (known) and order-user."""
    def row(link, left, right):
        return F.struct(F.lit(link).alias("link"), left.alias("left_key"), right.alias("right_key"))

    rows = F.concat(
        F.array(row("l_order_user", F.col("order_id"), F.col("user_id"))),
        F.transform("products", lambda p: row("l_order_product", F.col("order_id"), p["id"])),
        F.transform("products", lambda p: row("l_product_restaurant", p["id"], F.col("restaurant_id"))),
        F.transform(F.filter("products", lambda p: p["category"].isNotNull()),
                    lambda p: row("l_product_category", p["id"], p["category"])),
    )
    return (orders.select(F.explode(rows).alias("l")).select("l.*")
            .where(F.col("left_key").isNotNull() & F.col("right_key").isNotNull())
            .dropDuplicates(["link", "left_key", "right_key"])
            .withColumn("link_key", uuid5_key(ns, F.concat_ws("|", "link", "left_key", "right_key"))))


def satellite_rows(orders: DataFrame) -> DataFrame:
    """Satellite candidate rows of each message, with an attribute hash for change detection."""
    null_s, null_m = F.lit(None).cast("string"), F.lit(None).cast("decimal(19,5)")

    def row(sat, key, name=null_s, login=null_s, cost=null_m, payment=null_m, status=null_s):
        return F.struct(F.lit(sat).alias("satellite"), key.alias("business_key"), name.alias("name"),
                        login.alias("login"), cost.alias("cost"), payment.alias("payment"), status.alias("status"))

    rows = F.concat(
        F.array(row("s_user_names", F.col("user_id"), name=F.col("user_name"), login=F.col("user_id")),
                row("s_restaurant_names", F.col("restaurant_id"), name=F.col("restaurant_name")),
                row("s_order_cost", F.col("order_id"), cost=F.col("cost"), payment=F.col("payment")),
                row("s_order_status", F.col("order_id"), status=F.col("status"))),
        F.transform("products", lambda p: row("s_product_names", p["id"], name=p["name"])),
    )
    sats = (orders.select("offset", "partition", F.col("update_ts").alias("effective_ts"), F.explode(rows).alias("s"))
            .select("offset", "partition", "effective_ts", "s.*").where(F.col("business_key").isNotNull()))
    return (sats.withColumn("hashdiff", hashdiff("name", "login", "cost", "payment", "status"))
            .withColumn("sent_us", F.unix_micros(F.col("effective_ts").cast("timestamp"))))


_SAT_OUTPUT = ("satellite string, business_key string, effective_ts timestamp_ntz, name string, login string, "
               "cost decimal(19,5), payment decimal(19,5), status string, hashdiff string")
SATELLITE_STATE = "satellite string, business_key string, hashdiff string, sent_us bigint"


def satellite_changes(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Satellite candidate rows in message order: which ``changed`` their key's attributes, and which is its ``last``.

    ``seen`` holds the last row of every key from before.  Rows sent earlier than that one are left out.
    """
    key = ["satellite", "business_key"]
    before = seen.select(*key, F.col("hashdiff").alias("seen_hash"), F.col("sent_us").alias("seen_us"))
    walk = Window.partitionBy(*key).orderBy("effective_ts", "offset", "partition")
    previous = F.coalesce(F.lag("hashdiff").over(walk), F.col("seen_hash"))
    return (rows.join(before, key, "left").where("seen_us is null or sent_us >= seen_us")
            .withColumn("changed", ~F.col("hashdiff").eqNullSafe(previous))
            .withColumn("last", F.lead("hashdiff").over(walk).isNull()))


def orders_as_of(orders: DataFrame, as_of) -> DataFrame:
    """Every order as it stood at a past moment, from the decoded messages sent by then.

    User, amounts and status come from the order's latest message, its date
    from the first.  ``status_since`` is the time from which on the status
    stayed the same; ``products`` counts the distinct products of all its
    messages.  Later messages and replayed ones change nothing.
    """
    sent = orders.where(F.col("update_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = sent.groupBy("order_id").agg(
        F.min(F.struct("update_ts", "order_dt")).alias("first"),
        F.max(F.struct("update_ts", "user_id", "cost", "payment", "status")).alias("last"))
    statuses = sent.select("order_id", "update_ts", "status").join(
        latest.select("order_id", F.col("last.status").alias("current")), "order_id")
    changed = (statuses.where(~F.col("status").eqNullSafe(F.col("current")))
               .groupBy("order_id").agg(F.max("update_ts").alias("changed")))
    since = (sent.join(changed, "order_id", "left").where("changed is null or update_ts > changed")
             .groupBy("order_id").agg(F.min("update_ts").alias("status_since")))
    products = (sent.select("order_id", F.explode_outer("products.id").alias("product"))
                .groupBy("order_id").agg(F.count_distinct("product").alias("products")))
    return latest.join(since, "order_id").join(products, "order_id").select(
        "order_id", "first.order_dt", "last.user_id", "last.cost", "last.payment", "last.status", "status_since", "products")


def product_events(orders: DataFrame) -> DataFrame:
    """One event per message and product: the order, its user and the product with its category."""
    return (orders.select("order_id", "user_id", "update_ts", F.explode("products").alias("p"))
            .select(F.col("order_id").alias("object_id"), F.lit("order").alias("object_type"), "user_id",
                    F.col("p.id").alias("product_id"), F.col("p.name").alias("product_name"),
                    F.col("p.category").alias("category_name"), "update_ts"))


def event_records(events: DataFrame) -> DataFrame:
    """Events as topic records: JSON ``value`` with the event fields and its message time."""
    payload = F.struct("user_id", "product_id", "product_name", "category_name")
    value = F.to_json(F.struct("object_id", "object_type",
                               F.date_format("update_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("sent_dttm"),
                               payload.alias("payload")))
    return events.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def decode_events(records: DataFrame) -> DataFrame:
    """Typed product events from topic records."""
    e = F.from_json(F.col("value").cast("string"), EVENT_SCHEMA)
    return records.select(e.alias("e")).select(
        F.col("e.object_id").alias("object_id"), F.col("e.object_type").alias("object_type"),
        F.col("e.payload.user_id").alias("user_id"), F.col("e.payload.product_id").alias("product_id"),
        F.col("e.payload.product_name").alias("product_name"),
        F.col("e.payload.category_name").alias("category_name"),
        parse_ts(F.col("e.sent_dttm")).alias("update_ts"))


def _stamp(df: DataFrame) -> DataFrame:
    return df.withColumn("load_src", F.lit(LOAD_SRC)).withColumn("load_dt", F.current_timestamp().cast("timestamp_ntz"))


def _file_sink(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None, available_now: bool):
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="25 seconds")
    return w.start(path)


VAULT_QUERIES = ("hubs", "links", "satellites", "product_events", "unreadable")


def start_order_vault(messages: DataFrame, out_dir: str, checkpoint_dir: str, ns: str = ORDER_NS,
                      available_now: bool = True, queries=VAULT_QUERIES) -> dict:
    """Start the hub, link, satellite and product-event queries (or the named ones); return them by name."""
    orders = decode_orders(messages)
    plans = {
        "hubs": lambda: (_stamp(hub_rows(orders, ns)).select(*HUB_COLUMNS), ["hub"]),
        "links": lambda: (link_rows(orders, ns).select(*LINK_COLUMNS), ["link"]),
        "product_events": lambda: (event_records(product_events(orders)), None),
        "unreadable": lambda: (unreadable_messages(messages), None),
    }
    folders = {"hubs": "hubs", "links": "links", "product_events": "product_events_topic",
               "unreadable": "unreadable_messages"}
    started = {}
    for name in queries:
        if name == "satellites":
            started[name] = _batch_sink(satellite_rows(orders), _satellite_writer(f"{out_dir}/satellites"),
                                        f"{checkpoint_dir}/satellites", "append", available_now)
            continue
        stream, partition_by = plans[name]()
        started[name] = _file_sink(stream, f"{out_dir}/{folders[name]}", f"{checkpoint_dir}/{name}", partition_by,
                                   available_now)
    return started


def _base(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    """The folded updates of a counter or state table; the first two columns of ``schema`` are the key."""
    keys = [field.split()[0] for field in schema.split(",")[:2]]
    return KeyedTable(spark, f"{path}/base", f"{schema}, batch_id bigint", keys)


def _updates(spark: SparkSession, path: str, schema: str, after: int, before: int | None = None) -> DataFrame:
    """Each key's row of the latest micro-batch among those after ``after`` (and ``before`` a given one)."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{path}/updates").where(F.col("batch_id") > after)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return first_per(rows, rows.columns[:2], ["batch_id"], latest=True)


def _latest_writer(path: str, schema: str):
    """Writes each micro-batch's updates and folds them into the base table from time to time.

    Partitions that an earlier fold has taken are removed if this run wrote them; one
    generation stays for readers that have started already.
    """
    columns = [field.split()[0] for field in schema.split(",")]
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*columns, F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{path}/updates"))
        written.append(batch_id)
        spark = batch.sparkSession
        base = _base(spark, path, schema)
        folded = base.marks.get("batch", -1)
        if batch_id - folded >= FOLD_BATCHES:
            base.merge(_updates(spark, path, schema, folded), newer="batch_id", marks={"batch": batch_id})
            for old in [b for b in written if b <= folded]:
                remove_folder(spark, f"{path}/updates/batch_id={old}")
                written.remove(old)
    return write


def _satellite_writer(path: str):
    """Writes each micro-batch's satellite rows, then the last row of every key that they touch.

    A batch repeated after a failure is compared with the keys as they were before it and replaces its own rows.
    """
    state = f"{path}_state"
    remember = _latest_writer(state, SATELLITE_STATE)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _base(spark, state, SATELLITE_STATE).marks.get("batch", -1) >= batch_id:
            return  # Only the stream's own commit was missing.
        rows = satellite_changes(batch, _current(spark, state, SATELLITE_STATE, before=batch_id)).where("changed or last").persist()
        try:
            (_stamp(rows.where("changed")).select(*SATELLITE_COLUMNS, "hashdiff", "load_src", "load_dt", F.lit(batch_id).alias("batch_id"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("satellite", "batch_id").parquet(path))
            remember(rows.where("last"), batch_id)
        finally:
            rows.unpersist()
    return write


def _batch_sink(stream: DataFrame, write, checkpoint: str, mode: str, available_now: bool):
    w = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="25 seconds")
    return w.start()


PRODUCT_COUNTS = "user_id string, product_id string, order_cnt bigint"
PRODUCT_NAMES = "user_id string, product_id string, product_name string"
CATEGORY_COUNTS = "user_id string, category_name string, order_cnt bigint"


def start_counters(event_records_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> dict:
    """Start the per-user product and category counter queries over the event topic."""
    events = decode_events(event_records_stream).where(F.col("user_id").isNotNull() & F.col("object_id").isNotNull())
    products = events.where(F.col("product_id").isNotNull())
    product_counts = (products.dropDuplicates(["user_id", "product_id", "object_id"])
                      .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("order_cnt")))
    product_names = (products.groupBy("user_id", "product_id")
                     .agg(F.max(F.struct("update_ts", "product_name")).alias("latest"))
                     .select("user_id", "product_id", F.col("latest.product_name").alias("product_name")))
    categories = events.where(F.col("category_name").isNotNull())
    category_counts = (categories.dropDuplicates(["user_id", "category_name", "object_id"])
                       .groupBy("user_id", "category_name").agg(F.count(F.lit(1)).alias("order_cnt")))
    return {
        "product_counts": _batch_sink(product_counts, _latest_writer(f"{out_dir}/user_product_counts", PRODUCT_COUNTS),
                                      f"{checkpoint_dir}/product_counts", "update", available_now),
        "product_names": _batch_sink(product_names, _latest_writer(f"{out_dir}/user_product_names", PRODUCT_NAMES),
                                      f"{checkpoint_dir}/product_names", "update", available_now),
        "category_counts": _batch_sink(category_counts, _latest_writer(f"{out_dir}/user_category_counts", CATEGORY_COUNTS),
                                      f"{checkpoint_dir}/category_counts", "update", available_now),
    }


def _current(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Each key's row from the latest micro-batch (``before`` a given one) that updated it; nothing before the first one."""
    base = _base(spark, path, schema)
    rows = base.read()
    if path_exists(spark, f"{path}/updates"):
        rows = rows.unionByName(_updates(spark, path, schema, base.marks.get("batch", -1), before))
    return first_per(rows, rows.columns[:2], ["batch_id"], latest=True).drop("batch_id")


def read_user_product_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = _current(spark, f"{out_dir}/user_product_counts", PRODUCT_COUNTS)
    names = _current(spark, f"{out_dir}/user_product_names", PRODUCT_NAMES)
    return counts.join(names, ["user_id", "product_id"], "left").select(
        md5_uuid(F.col("user_id")).alias("user_id"), md5_uuid(F.col("product_id")).alias("product_id"),
        "product_name", F.col("order_cnt").cast("bigint").alias("order_cnt"))


def read_user_category_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = _current(spark, f"{out_dir}/user_category_counts", CATEGORY_COUNTS)
    return counts.select(md5_uuid(F.col("user_id")).alias("user_id"),
                         md5_uuid(F.col("category_name")).alias("category_id"), "category_name",
                         F.col("order_cnt").cast("bigint").alias("order_cnt"))


def read_hubs(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/hubs", HUB_SCHEMA)


def read_links(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/links", "link string, left_key string, right_key string, link_key string")


def read_satellites(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/satellites", _SAT_OUTPUT).select(*SATELLITE_COLUMNS)


def read_product_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return decode_events(read_appended(spark, f"{out_dir}/product_events_topic", "key binary, value binary")).select(*EVENT_COLUMNS)


def read_unreadable(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/unreadable_messages", "partition int, offset bigint, value binary, reason string")


def run_all(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint_dir: str, ns: str = ORDER_NS,
            timeout_s: float | None = None, queries=VAULT_QUERIES, counters: bool = True) -> None:
    """Process everything available: the vault queries, then the counters over their events."""
    for q in start_order_vault(messages, out_dir, checkpoint_dir, ns, queries=queries).values():
        q.awaitTermination(timeout_s)
    if counters:
        events = spark.readStream.schema("key binary, value binary").parquet(f"{out_dir}/product_events_topic")
        for q in start_counters(events, out_dir, checkpoint_dir).values():
            q.awaitTermination(timeout_s)
