"""Restaurant campaign notifications on Structured Streaming.

Campaign messages arrive on a topic (Kafka record columns: ``key, value,
topic, partition, offset, timestamp, timestampType``).  Each micro-batch
decodes them, keeps the campaigns running at the batch's clock, fans them
out to the restaurant's subscribers and emits each notification once:

* ``notification_stream`` takes each campaign's first message of the
  micro-batch, joins it to lists of the restaurant's subscribers and leaves
  out those who got it before; that state is checkpointed, so a restart
  neither repeats nor loses notifications.  A list becomes one row per
  subscriber only when it is written, so the message isn't shuffled for each.
* ``windowed_notification_stream`` uses ``dropDuplicatesWithinWatermark``
  on the publish time: a key is forgotten once the watermark (ten minutes
  behind the latest publish time) passes it, so the state stays bounded.

Every micro-batch is written by ``foreachBatch`` to a feedback table (all
columns and a NULL ``feedback``) and published as JSON messages of eight
fields without a key.  Both writes replace the batch's own partition, so a
batch replayed after a failure writes the same rows once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marthouse.functions.scalar import epoch_seconds
from marthouse.session import ensure_job_conf
from marthouse.sinks.tables import read_appended

CAMPAIGN_SCHEMA = ("restaurant_id string, adv_campaign_id string, adv_campaign_content string, "
                   "adv_campaign_owner string, adv_campaign_owner_contact string, "
                   "adv_campaign_datetime_start bigint, adv_campaign_datetime_end bigint, datetime_created bigint")
CAMPAIGN_FIELDS = ["restaurant_id", "adv_campaign_id", "adv_campaign_content", "adv_campaign_owner",
                   "adv_campaign_owner_contact", "adv_campaign_datetime_start", "adv_campaign_datetime_end",
                   "datetime_created"]
CAMPAIGN_KEY = ["restaurant_id", "adv_campaign_id", "adv_campaign_content"]
NOTIFICATION_KEY = CAMPAIGN_KEY + ["client_id"]
NOTIFICATION_COLUMNS = CAMPAIGN_FIELDS + ["client_id", "trigger_datetime_created"]
# Fields of a published message: the notification without owner and contact.
MESSAGE_FIELDS = ["restaurant_id", "adv_campaign_id", "adv_campaign_content", "adv_campaign_datetime_start",
                  "adv_campaign_datetime_end", "datetime_created", "client_id", "trigger_datetime_created"]
FEEDBACK_SCHEMA = f"{CAMPAIGN_SCHEMA}, client_id string, trigger_datetime_created bigint, feedback string, batch_id bigint"
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
                "timestampType int")
WATERMARK_DELAY = "10 minutes"
# A restaurant's subscribers are dealt to this many lists.  The emitted notifications are kept by list, so a
# stream can't change it.
CLIENT_LISTS = 16


def batch_clock(as_of: int | None = None) -> Column:
    """The micro-batch's clock in epoch seconds: its processing time, or a fixed moment."""
    if as_of is None:
        return epoch_seconds(F.current_timestamp())
    return F.lit(as_of).cast("bigint")


def decode_campaigns(messages: DataFrame) -> DataFrame:
    """``offset, partition, timestamp`` and the eight campaign fields; invalid JSON gives NULL fields."""
    parsed = F.from_json(F.col("value").cast("string"), CAMPAIGN_SCHEMA, {"mode": "PERMISSIVE"})
    return messages.select("offset", "partition", "timestamp", parsed.alias("c")) \
        .select("offset", "partition", "timestamp", *[F.col(f"c.{f}").alias(f) for f in CAMPAIGN_FIELDS])


def active_campaigns(messages: DataFrame, clock: Column) -> DataFrame:
    """Decoded messages whose campaign runs at ``clock``: start <= clock <= end (NULL bounds drop)."""
    decoded = decode_campaigns(messages)
    return decoded.where((F.col("adv_campaign_datetime_start") <= clock) & (clock <= F.col("adv_campaign_datetime_end")))


def fan_out(campaigns: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Every running campaign joined to each subscriber of its restaurant (repeated subscribers once).

    Spark chooses the join of every micro-batch by the size of the subscriber list.
    """
    subs = subscribers.select("restaurant_id", "client_id").where(F.col("client_id").isNotNull()).distinct()
    return campaigns.join(subs, "restaurant_id")


def _first_messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each campaign's messages that are read together, the one with the smallest offset."""
    for messages in batches:
        yield messages.sort_values(["offset", "partition"], kind="stable").drop_duplicates(CAMPAIGN_KEY)


def _first_and_latest_messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each campaign's messages that are read together, the one with the smallest offset and the one published last."""
    for messages in batches:
        messages = messages.sort_values(["offset", "partition"], kind="stable")
        latest = messages.sort_values("timestamp", kind="stable").drop_duplicates(CAMPAIGN_KEY, keep="last").index
        yield messages[~messages.duplicated(CAMPAIGN_KEY) | messages.index.isin(latest)]


def fewer_repeats(messages: DataFrame, keep: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> DataFrame:
    """Leaves out most repeated messages of a campaign, so that they aren't fanned out.  Some repeats may remain."""
    return messages.repartition(*CAMPAIGN_KEY).mapInPandas(keep, messages.schema)


def client_lists(subscribers: DataFrame) -> DataFrame:
    """Each restaurant's distinct subscribers in up to ``CLIENT_LISTS`` lists, dealt by a hash of the client."""
    return (subscribers.where(F.col("client_id").isNotNull())
            .groupBy("restaurant_id", F.pmod(F.xxhash64("client_id"), F.lit(CLIENT_LISTS)).alias("list"))
            .agg(F.collect_set("client_id").alias("clients")))


def _unsent(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A campaign's first message with those clients of one list who haven't got it yet; the state holds all who have."""
    firsts = [b.sort_values(["offset", "partition"], kind="stable").iloc[[0]] for b in batches if len(b)]
    if not firsts:
        return
    first = pd.concat(firsts).sort_values(["offset", "partition"], kind="stable").iloc[[0]]
    sent = list(state.get[0]) if state.exists else []
    fresh = sorted(set(first["clients"].iloc[0]).difference(sent))
    if fresh:
        state.update((sent + fresh,))
        yield first[CAMPAIGN_FIELDS].assign(clients=[fresh])


def notification_stream(messages: DataFrame, subscribers: DataFrame, as_of: int | None = None) -> DataFrame:
    """Streaming notifications, each key emitted once from its smallest offset.

    What was emitted is kept by campaign and list of clients, so a restaurant
    with many subscribers is spread over several tasks.
    """
    clock = batch_clock(as_of)
    firsts = fewer_repeats(active_campaigns(messages, clock).drop("timestamp"), _first_messages)
    unsent = (firsts.join(client_lists(subscribers), "restaurant_id").groupBy(*CAMPAIGN_KEY, "list")
              .applyInPandasWithState(_unsent, f"{CAMPAIGN_SCHEMA}, clients array<string>", "clients array<string>", "append",
                                      GroupStateTimeout.NoTimeout))
    return (unsent.withColumn("client_id", F.explode("clients"))
            .withColumn("trigger_datetime_created", clock).select(*NOTIFICATION_COLUMNS))


def windowed_notification_stream(messages: DataFrame, subscribers: DataFrame, as_of: int | None = None,
                                 delay: str = WATERMARK_DELAY) -> DataFrame:
    """Notifications deduplicated within the publish-time watermark; state older than it is dropped.

    Most repeated messages of a campaign are left out before the fan-out.  The one published last stays, so the
    watermark moves as with all of them, and a campaign is late only if all its messages are.
    """
    clock = batch_clock(as_of)
    active = fewer_repeats(active_campaigns(messages, clock), _first_and_latest_messages)
    candidates = fan_out(active.withWatermark("timestamp", delay), subscribers)
    return (candidates.dropDuplicatesWithinWatermark(NOTIFICATION_KEY)
            .withColumn("trigger_datetime_created", clock).select(*NOTIFICATION_COLUMNS))


def feedback_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    """Rows of the feedback table: the notification, a NULL ``feedback`` and the batch id."""
    return batch.select(*NOTIFICATION_COLUMNS, F.lit(None).cast("string").alias("feedback"),
                        F.lit(batch_id).cast("bigint").alias("batch_id"))


def topic_messages(batch: DataFrame) -> DataFrame:
    """Outgoing messages: JSON text of the eight message fields, no key."""
    return batch.select(F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"}).alias("value"))


def publish_to_folder(folder: str) -> Callable[[DataFrame, int], None]:
    """A publisher that writes each batch's messages as compressed text under ``folder/batch_id=<n>``."""
    def publish(messages: DataFrame, batch_id: int) -> None:
        (messages.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").text(folder, compression="gzip"))
    return publish


def publish_to_kafka(options: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A publisher that writes each batch's messages to a Kafka topic (needs the Kafka connector)."""
    def publish(messages: DataFrame, batch_id: int) -> None:
        messages.write.format("kafka").options(**options).save()
    return publish


def batch_writer(feedback_dir: str, publish: Callable[[DataFrame, int], None]):
    """``foreachBatch`` body: feedback table partition of the batch, then the published messages."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            (feedback_rows(rows, batch_id).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(feedback_dir))
            publish(topic_messages(rows), batch_id)
        finally:
            rows.unpersist()
    return write


def run_notifications(spark: SparkSession, messages: DataFrame, subscribers: DataFrame, out_dir: str,
                      checkpoint_dir: str, as_of: int | None = None, windowed: bool = False,
                      publish: Callable[[DataFrame, int], None] | None = None, available_now: bool = True,
                      timeout_s: float | None = None):
    """Start the notification stream; with ``available_now`` process what is there and stop.

    Returns the streaming query (finished when ``available_now``).
    """
    stream = (windowed_notification_stream if windowed else notification_stream)(messages, subscribers, as_of)
    writer = batch_writer(f"{out_dir}/subscribers_feedback", publish or publish_to_folder(f"{out_dir}/topic"))
    q = (stream.writeStream.foreachBatch(writer).outputMode("append")
         .option("checkpointLocation", checkpoint_dir))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="25 seconds")
    query = q.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def read_feedback(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every notification written so far, without the feedback and batch columns; none if nothing was sent."""
    return read_appended(spark, f"{out_dir}/subscribers_feedback", FEEDBACK_SCHEMA).select(*NOTIFICATION_COLUMNS)


def topic_stream(spark: SparkSession, folder: str | None = None, kafka_options: dict[str, str] | None = None,
                 files_per_batch: int = 1) -> DataFrame:
    """A topic as a stream: Kafka when options are given, else a folder of Parquet record files."""
    if kafka_options:
        return spark.readStream.format("kafka").options(**kafka_options).load()
    return (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def active_campaigns_job(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Campaign messages of ``campaign_feed`` running at ``as_of`` (epoch seconds), as a batch query."""
    from marthouse.sources.tables import read_table
    feed = read_table(spark, base_dir, "campaign_feed")
    moment = DEFAULT_AS_OF if as_of is None else as_of
    return active_campaigns(feed, batch_clock(moment)).select("offset", *CAMPAIGN_FIELDS)


def campaign_reach(messages: DataFrame, subscribers: DataFrame) -> DataFrame:
    """How often each campaign was published and live, how many subscribers it reached and when first.

    A message is live if its campaign runs at its publish time.  Campaigns that reached nobody keep their row.
    """
    published = F.unix_micros(F.col("timestamp").cast("timestamp"))
    live = F.coalesce((F.col("adv_campaign_datetime_start") <= F.floor(published / 1000000))
                      & (F.ceil(published / 1000000) <= F.col("adv_campaign_datetime_end")), F.lit(False))
    campaigns = (decode_campaigns(messages).withColumn("live", live).groupBy("restaurant_id", "adv_campaign_id")
                 .agg(F.count(F.lit(1)).alias("publications"), F.count_if("live").alias("live_publications"),
                      F.min(F.when(F.col("live"), F.col("timestamp"))).cast("timestamp_ntz").alias("first")))
    followers = subscribers.groupBy("restaurant_id").agg(F.count_distinct("client_id").alias("followers"))
    reached = F.when(F.col("live_publications") > 0, F.coalesce("followers", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return (campaigns.join(followers, "restaurant_id", "left").withColumn("subscribers_reached", reached)
            .select("restaurant_id", "adv_campaign_id", "publications", "live_publications", "subscribers_reached",
                    F.when(F.col("subscribers_reached") > 0, F.col("first")).alias("first_reached_at")))


def campaign_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach of every campaign of ``campaign_feed`` among the restaurants' subscribers."""
    from marthouse.sources.tables import read_table
    ensure_job_conf(spark)
    return campaign_reach(read_table(spark, base_dir, "campaign_feed"), read_table(spark, base_dir, "restaurant_subscribers"))


# The clock the whole-table jobs run the feed at (2023-03-05 07:06:40 UTC),
# a moment inside the feed's month.
DEFAULT_AS_OF = 1678000000

_DECODED_SQL = """
WITH f AS (SELECT "offset", "partition", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
           FROM campaign_feed),
d AS (
  SELECT "offset", "partition", json_extract_string(j, '$.restaurant_id') AS restaurant_id,
         json_extract_string(j, '$.adv_campaign_id') AS adv_campaign_id,
         json_extract_string(j, '$.adv_campaign_content') AS adv_campaign_content,
         json_extract_string(j, '$.adv_campaign_owner') AS adv_campaign_owner,
         json_extract_string(j, '$.adv_campaign_owner_contact') AS adv_campaign_owner_contact,
         TRY_CAST(json_extract(j, '$.adv_campaign_datetime_start') AS BIGINT) AS adv_campaign_datetime_start,
         TRY_CAST(json_extract(j, '$.adv_campaign_datetime_end') AS BIGINT) AS adv_campaign_datetime_end,
         TRY_CAST(json_extract(j, '$.datetime_created') AS BIGINT) AS datetime_created
  FROM f),
active AS (SELECT * FROM d WHERE adv_campaign_datetime_start <= {as_of} AND {as_of} <= adv_campaign_datetime_end)
"""

ACTIVE_CAMPAIGNS_SQL = _DECODED_SQL.format(as_of=DEFAULT_AS_OF) + """
SELECT "offset", restaurant_id, adv_campaign_id, adv_campaign_content, adv_campaign_owner, adv_campaign_owner_contact,
       adv_campaign_datetime_start, adv_campaign_datetime_end, datetime_created
FROM active
"""

CAMPAIGN_NOTIFICATIONS_SQL = _DECODED_SQL.format(as_of=DEFAULT_AS_OF) + f""",
subs AS (SELECT DISTINCT restaurant_id, client_id FROM restaurant_subscribers WHERE client_id IS NOT NULL),
fan AS (SELECT a.*, s.client_id FROM active a JOIN subs s USING (restaurant_id))
SELECT restaurant_id, adv_campaign_id, adv_campaign_content, adv_campaign_owner, adv_campaign_owner_contact,
       adv_campaign_datetime_start, adv_campaign_datetime_end, datetime_created, client_id,
       CAST({DEFAULT_AS_OF} AS BIGINT) AS trigger_datetime_created
FROM fan
QUALIFY row_number() OVER (PARTITION BY restaurant_id, adv_campaign_id, adv_campaign_content, client_id
                           ORDER BY "offset", "partition") = 1
"""

CAMPAIGN_REACH_SQL = """
WITH f AS (SELECT timestamp AS sent, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM campaign_feed),
m AS (
  SELECT json_extract_string(j, '$.restaurant_id') AS restaurant_id, json_extract_string(j, '$.adv_campaign_id') AS adv_campaign_id, sent,
         coalesce(epoch_us(sent) BETWEEN 1000000 * TRY_CAST(json_extract(j, '$.adv_campaign_datetime_start') AS BIGINT)
                  AND 1000000 * TRY_CAST(json_extract(j, '$.adv_campaign_datetime_end') AS BIGINT), false) AS live
  FROM f),
g AS (
  SELECT restaurant_id, adv_campaign_id, count(*) AS publications, count(*) FILTER (WHERE live) AS live_publications,
         min(sent) FILTER (WHERE live) AS first
  FROM m GROUP BY ALL),
r AS (
  SELECT g.*, CASE WHEN live_publications > 0 THEN
              (SELECT count(DISTINCT client_id) FROM restaurant_subscribers s WHERE s.restaurant_id = g.restaurant_id) ELSE 0 END AS subscribers_reached
  FROM g)
SELECT restaurant_id, adv_campaign_id, publications, live_publications, subscribers_reached,
       CASE WHEN subscribers_reached > 0 THEN CAST(first AS TIMESTAMP) END AS first_reached_at
FROM r
"""
