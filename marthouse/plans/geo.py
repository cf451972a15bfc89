"""Geo marts over app events: user locations, zone activity and friend suggestions.

The raw events are flattened once into one row per user action
(``normalize_events``), tagged with their nearest city and written for
reuse; the three marts then read that table.  City lookup is a projection
against the (size-checked) city list, pairs of nearby users come from a
grid-cell equi-join, and every per-user step aggregates before it shuffles,
so the user who produces a tenth of all events never lands whole in one
task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.functions.scalar import local_time, parse_ts
from marthouse.operators.spatial import nearest_place, within_km_pairs
from marthouse.operators.windows import streaks, symmetric_pairs
from marthouse.session import shared_dir

MESSAGE_KINDS = ("message_direct", "message_channel")
NORMALIZED_COLUMNS = ["user_id", "dt", "event_type", "lat", "lon", "channel_id", "message_to"]
CITY_COLUMNS = ["user_id", "dt", "event_type", "lat", "lon", "zone_id", "city"]
USERS_COLUMNS = ["user_id", "act_city", "local_time", "home_city", "travel_count", "travel_array"]
ZONES_COLUMNS = ["month", "week", "zone_id", "week_message", "week_reaction", "week_subscription", "week_user",
                 "month_message", "month_reaction", "month_subscription", "month_user"]
FRIENDS_COLUMNS = ["user_left", "user_right", "processed_dttm", "zone_id", "local_time"]
POSITION_COLUMNS = ["user_id", "dt", "lat", "lon", "zone_id", "city"]


def _user_text(c: Column) -> Column:
    return F.trim(c).try_cast("bigint")


def normalize_events(events: DataFrame, located_only: bool = True) -> DataFrame:
    """One row per user action: ``user_id, dt, event_type, lat, lon, channel_id, message_to``.

    A message with a direct recipient gives ``message_direct``; with a
    channel, ``message_channel`` (time ``datetime``, else ``message_ts``);
    with both, both rows.  Reactions and subscriptions give ``reactions``
    and ``subscriptions``.  Rows whose user or time cannot be read are
    dropped, and with ``located_only`` so are rows missing a coordinate.
    One scan and a generator: no shuffle.
    """
    e = F.col("event")
    is_msg = F.col("event_type") == F.lit("message")
    null_id = F.lit(None).cast("bigint")

    def kind(cond, name, user, ts_text, channel, to):
        return F.when(cond, F.struct(F.lit(name).alias("event_type"), user.alias("user_id"),
                                     parse_ts(ts_text).alias("dt"), channel.alias("channel_id"),
                                     to.alias("message_to")))

    kinds = F.array(
        kind(is_msg & e["message_to"].isNotNull(), "message_direct", e["message_from"], e["message_ts"],
             null_id, e["message_to"]),
        kind(is_msg & e["message_channel_to"].isNotNull(), "message_channel", e["message_from"],
             F.coalesce(e["datetime"], e["message_ts"]), e["message_channel_to"], null_id),
        kind(F.col("event_type") == F.lit("reaction"), "reactions", _user_text(e["reaction_from"]),
             e["datetime"], null_id, null_id),
        kind(F.col("event_type") == F.lit("subscription"), "subscriptions", _user_text(e["user"]),
             e["datetime"], e["subscription_channel"], null_id),
    )
    rows = events.select(F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("k"), "lat", "lon")
    out = rows.select(F.col("k.user_id").cast("bigint").alias("user_id"), F.col("k.dt").alias("dt"),
                      F.col("k.event_type").alias("event_type"), "lat", "lon",
                      F.col("k.channel_id").cast("bigint").alias("channel_id"),
                      F.col("k.message_to").cast("bigint").alias("message_to"))
    out = out.where(F.col("user_id").isNotNull() & F.col("dt").isNotNull())
    if located_only:
        out = out.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return out


def prepare_cities(cities: DataFrame) -> DataFrame:
    """City list with decimal-comma coordinates read as doubles and names trimmed."""
    def coord(c):
        return F.regexp_replace(F.trim(F.col(c).cast("string")), ",", ".").cast("double")
    return cities.select(F.col("id").cast("int").alias("id"), F.trim(F.col("city")).alias("city"),
                         coord("lat").alias("lat"), coord("lng").alias("lon"),
                         F.trim(F.col("timezone")).alias("timezone"))


def with_city(points: DataFrame, cities: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Attach ``zone_id``, ``city`` and ``timezone`` of the nearest city (NULL when unlocated)."""
    placed = nearest_place(points, prepare_cities(cities), lat=lat, lon=lon,
                           place_cols=("id", "city", "timezone"), out="_place")
    return (placed.withColumn("zone_id", F.col("_place.id")).withColumn("city", F.col("_place.city"))
            .withColumn("timezone", F.col("_place.timezone")).drop("_place"))


def write_normalized(events: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """Write every readable action (located or not) with its nearest city to a new folder, and read it back.

    The marts all start from this table, so the raw events are parsed and
    located once per run, and the written table cuts the lineage.
    """
    table = with_city(normalize_events(events, located_only=False), cities)
    table.write.mode("errorifexists").parquet(path)
    return events.sparkSession.read.parquet(path)


def located(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _messages(normalized: DataFrame) -> DataFrame:
    return located(normalized).where(F.col("event_type").isin(*MESSAGE_KINDS))


def actual_city(messages: DataFrame) -> DataFrame:
    """City and local time of each user's latest message (ties: smaller zone id)."""
    latest = messages.groupBy("user_id").agg(
        F.max(F.struct("dt", (-F.col("zone_id")).alias("nz"), "city", "timezone")).alias("m"))
    return latest.select("user_id", F.col("m.city").alias("act_city"),
                         local_time(F.col("m.dt"), F.col("m.timezone")).alias("local_time"))


def home_city(messages: DataFrame, min_days: int = 2) -> DataFrame:
    """City of the run of consecutive message days (at least ``min_days``) whose ``min_days``-th day is latest."""
    days = messages.select("user_id", "zone_id", "city", F.to_date("dt").alias("day")).distinct()
    runs = streaks(days, ["user_id", "zone_id", "city"], "day").where(F.col("run_days") >= min_days)
    best = runs.groupBy("user_id").agg(
        F.max(F.struct(F.date_add("run_start", min_days - 1).alias("d"), (-F.col("zone_id")).alias("nz"),
                       "city")).alias("h"))
    return best.select("user_id", F.col("h.city").alias("home_city"))


def travel(messages: DataFrame) -> DataFrame:
    """Cities travelled to: changes of city along each user's first message per city and day.

    The first message per (user, city, day) bounds every user's sequence by
    days times cities, so the per-user window that follows stays small even
    for the most active user.
    """
    firsts = (messages.groupBy("user_id", "zone_id", "city", F.to_date("dt").alias("day"))
              .agg(F.min("dt").alias("dt")))
    w = Window.partitionBy("user_id").orderBy("dt", "zone_id")
    moves = (firsts.withColumn("_prev", F.lag("zone_id").over(w))
             .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("zone_id"))))
    visits = moves.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("dt", "zone_id", "city"))).alias("v"))
    return visits.select("user_id", F.size("v").cast("int").alias("travel_count"),
                         F.transform("v", lambda x: x["city"]).alias("travel_array"))


def users_geo_mart(normalized: DataFrame) -> DataFrame:
    """Per user with a located message: current city and local time, home city, travels."""
    messages = _messages(normalized)
    return (actual_city(messages).join(travel(messages), "user_id", "left")
            .join(home_city(messages), "user_id", "left").select(*USERS_COLUMNS))


def registrations(normalized: DataFrame) -> DataFrame:
    """Each user's earliest message row, located or not; only located ones carry a zone."""
    msgs = normalized.where(F.col("event_type").isin(*MESSAGE_KINDS))
    first = msgs.groupBy("user_id").agg(F.min(F.struct("dt", "lat", "lon", "zone_id")).alias("r"))
    return first.select("user_id", F.col("r.dt").alias("dt"), F.col("r.zone_id").alias("zone_id")) \
        .where(F.col("zone_id").isNotNull())


def zones_mart(normalized: DataFrame) -> DataFrame:
    """Per month, ISO week and zone: message, reaction, subscription and registration counts.

    Rows are counted per (month, week, zone) first; the week and month
    totals are window sums over that small aggregate, so a week spanning two
    months shows its full total in both rows.
    """
    acts = located(normalized).select(
        "dt", "zone_id",
        F.col("event_type").isin(*MESSAGE_KINDS).cast("int").alias("m"),
        (F.col("event_type") == "reactions").cast("int").alias("r"),
        (F.col("event_type") == "subscriptions").cast("int").alias("s"),
        F.lit(0).alias("u"))
    regs = registrations(normalized).select("dt", "zone_id", F.lit(0).alias("m"), F.lit(0).alias("r"),
                                            F.lit(0).alias("s"), F.lit(1).alias("u"))
    rows = acts.unionByName(regs).where(F.col("zone_id").isNotNull())
    cells = rows.groupBy(F.trunc("dt", "month").alias("month"), F.date_trunc("week", "dt").cast("date").alias("week"),
                         "zone_id").agg(*[F.sum(c).alias(c) for c in ("m", "r", "s", "u")])
    by_week = Window.partitionBy("week", "zone_id")
    by_month = Window.partitionBy("month", "zone_id")
    names = {"m": "message", "r": "reaction", "s": "subscription", "u": "user"}
    out = cells
    for c, n in names.items():
        out = out.withColumn(f"week_{n}", F.sum(c).over(by_week).cast("bigint")) \
                 .withColumn(f"month_{n}", F.sum(c).over(by_month).cast("bigint"))
    return out.select(*ZONES_COLUMNS)


def last_position(normalized: DataFrame) -> DataFrame:
    """Each user's latest located row (ties: smallest lat, then lon) and the nearest city to it."""
    latest = located(normalized).groupBy("user_id").agg(
        F.max(F.struct("dt", (-F.col("lat")).alias("nlat"), (-F.col("lon")).alias("nlon"),
                       "lat", "lon", "zone_id", "city", "timezone")).alias("p"))
    return latest.select("user_id", *[F.col(f"p.{c}").alias(c) for c in ("dt", "lat", "lon", "zone_id", "city",
                                                                             "timezone")])


def contacts(events: DataFrame) -> DataFrame:
    """Unordered pairs with a direct message in either direction, whether its time and place are known or not."""
    direct = events.where(F.col("event_type") == "message").select("event.message_from", "event.message_to")
    return symmetric_pairs(direct, "message_from", "message_to", "user_left", "user_right")


def friend_suggestions(normalized: DataFrame, events: DataFrame, as_of, radius_km: float = 1.0) -> DataFrame:
    """Pairs sharing a located channel subscription, never in direct contact, last seen within the radius.

    Candidates come from an equi-join on (channel, grid cell) of the users'
    last positions, so only pairs that share a channel *and* are near are
    formed; a pair sharing several channels is kept once.  Zone and local
    time follow the left user's nearest city.
    """
    shared_dir(normalized.sparkSession)
    # One row per user, used three times below: materialise it once in the
    # shared checkpoint folder instead of re-aggregating the events.
    positions = last_position(normalized).checkpoint(eager=True)
    subs = (located(normalized).where(F.col("event_type") == "subscriptions")
            .select("user_id", "channel_id").where(F.col("channel_id").isNotNull()).distinct())
    subscribers = subs.join(positions.select("user_id", "lat", "lon"), "user_id")
    near = within_km_pairs(subscribers, radius_km, id_col="user_id", group_col="channel_id")
    pairs = (near.select(F.col("left").alias("user_left"), F.col("right").alias("user_right"))
             .join(contacts(events), ["user_left", "user_right"], "left_anti"))
    stamp = F.lit(as_of).cast("timestamp_ntz")
    return (pairs.join(positions.select(F.col("user_id").alias("user_left"), "timezone"), "user_left")
            .select("user_left", "user_right", stamp.alias("processed_dttm"),
                    F.col("timezone").alias("zone_id"), local_time(stamp, F.col("timezone")).alias("local_time")))


def write_snapshot(df: DataFrame, mart_dir: str, snapshot_date) -> DataFrame:
    """Write a mart as the dated snapshot ``date=<snapshot_date>``, replacing that day only."""
    day = snapshot_date if isinstance(snapshot_date, dt.date) else dt.date.fromisoformat(str(snapshot_date)[:10])
    folder = f"{mart_dir}/date={day}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def daily_run(spark: SparkSession, events: DataFrame, cities: DataFrame, out_dir: str, end_date,
              depth: int, as_of=None) -> dict[str, DataFrame]:
    """Read a window of filed event days and write the three marts as dated snapshots.

    Returns the written snapshots by mart name.  Re-running a day replaces
    that day's snapshots and nothing else.
    """
    from marthouse.sources.tables import scan_days

    end = end_date if isinstance(end_date, dt.date) else dt.date.fromisoformat(str(end_date))
    stamp = as_of or dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    window = scan_days(events, end, depth)
    normalized = write_normalized(window, cities, f"{out_dir}/events_normalized/{end.isoformat()}-{uuid.uuid4().hex[:8]}")
    return {
        "users_geo_mart": write_snapshot(users_geo_mart(normalized), f"{out_dir}/users_geo_mart", end),
        "zones_mart": write_snapshot(zones_mart(normalized), f"{out_dir}/zones_mart", end),
        "friend_suggestions": write_snapshot(friend_suggestions(normalized, window, stamp), f"{out_dir}/friend_suggestions",
                                             end),
    }



# ---------------------------------------------------------------- jobs
#
# Each job reads ``geo_events`` and ``geo_cities`` below ``base_dir``, writes
# the normalised events (and its mart) below a fresh run folder when no
# output folder is given, and returns what it produced.

# The timestamp the whole-table jobs stamp their suggestions with: the
# first moment after the last event day.
AS_OF = "2022-06-01 00:00:00"


def _inputs(spark: SparkSession, base_dir: str):
    from marthouse.sources.tables import read_table
    return read_table(spark, base_dir, "geo_events"), read_table(spark, base_dir, "geo_cities")


def _normalized_job(spark: SparkSession, base_dir: str, out_dir: str | None, name: str):
    from marthouse.session import ensure_job_conf, new_run_dir
    ensure_job_conf(spark)
    out = out_dir or new_run_dir(spark, name)
    events, cities = _inputs(spark, base_dir)
    return write_normalized(events, cities, f"{out}/events_normalized/{uuid.uuid4().hex[:12]}"), out


def geo_events_normalize_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    normalized, _ = _normalized_job(spark, base_dir, out_dir, "geo_events_normalize")
    return located(normalized).select(*NORMALIZED_COLUMNS)


def geo_event_city_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    normalized, _ = _normalized_job(spark, base_dir, out_dir, "geo_event_city")
    return located(normalized).select(*CITY_COLUMNS)


def users_geo_mart_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       snapshot_date=AS_OF[:10]) -> DataFrame:
    normalized, out = _normalized_job(spark, base_dir, out_dir, "users_geo_mart")
    return write_snapshot(users_geo_mart(normalized), f"{out}/users_geo_mart", snapshot_date)


def zones_mart_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   snapshot_date=AS_OF[:10]) -> DataFrame:
    normalized, out = _normalized_job(spark, base_dir, out_dir, "zones_mart")
    return write_snapshot(zones_mart(normalized), f"{out}/zones_mart", snapshot_date)


def friend_suggestions_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           as_of: str = AS_OF) -> DataFrame:
    normalized, out = _normalized_job(spark, base_dir, out_dir, "friend_suggestions")
    events, _ = _inputs(spark, base_dir)
    return write_snapshot(friend_suggestions(normalized, events, as_of), f"{out}/friend_suggestions", as_of[:10])


def geo_last_position_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    normalized, _ = _normalized_job(spark, base_dir, out_dir, "geo_last_position")
    return last_position(normalized).select(*POSITION_COLUMNS)


def geo_events_window_scan_job(spark: SparkSession, base_dir: str, end_date: str = "2022-05-21",
                               depth: int = 7) -> DataFrame:
    """Events filed in the ``depth`` days ending at ``end_date``."""
    from marthouse.sources.tables import scan_days
    events, _ = _inputs(spark, base_dir)
    return scan_days(events, end_date, depth)


def geo_marts_daily_run_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            end_date=None, depth: int | None = None) -> DataFrame:
    """Run the daily batch and report each written snapshot: mart, date and row count.

    Without ``end_date``/``depth`` the window spans every filed day.
    """
    from marthouse.session import ensure_job_conf, new_run_dir
    ensure_job_conf(spark)
    out = out_dir or new_run_dir(spark, "geo_marts_daily_run")
    events, cities = _inputs(spark, base_dir)
    if end_date is None or depth is None:
        span = events.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        if span["hi"] is None:
            return spark.createDataFrame([], "mart string, date date, rows bigint")
        end_date = end_date or span["hi"]
        depth = depth or (span["hi"] - span["lo"]).days + 1
    marts = daily_run(spark, events, cities, out, end_date, depth)
    day = end_date if isinstance(end_date, dt.date) else dt.date.fromisoformat(str(end_date))
    reports = [m.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), F.lit(day).alias("date"),
                                                             "rows")
               for name, m in marts.items()]
    out_df = reports[0]
    for r in reports[1:]:
        out_df = out_df.unionByName(r)
    return out_df


# ---------------------------------------------------------------- DuckDB statements
#
# Brute-force statements of what the geo queries return, over the raw
# ``geo_events`` and ``geo_cities`` tables: every event is compared with
# every city and every pair of subscribers with each other.

def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


_GEO_BASE_SQL = f"""
WITH k AS (
  SELECT event.message_from AS user_id, event.message_ts AS ts, 'message_direct' AS event_type, lat, lon,
         CAST(NULL AS BIGINT) AS channel_id, event.message_to AS message_to
  FROM geo_events WHERE event_type = 'message' AND event.message_to IS NOT NULL
  UNION ALL
  SELECT event.message_from, COALESCE(event.datetime, event.message_ts), 'message_channel', lat, lon,
         event.message_channel_to, CAST(NULL AS BIGINT)
  FROM geo_events WHERE event_type = 'message' AND event.message_channel_to IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(trim(event.reaction_from) AS BIGINT), event.datetime, 'reactions', lat, lon,
         CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
  FROM geo_events WHERE event_type = 'reaction'
  UNION ALL
  SELECT TRY_CAST(trim(event."user") AS BIGINT), event.datetime, 'subscriptions', lat, lon,
         event.subscription_channel, CAST(NULL AS BIGINT)
  FROM geo_events WHERE event_type = 'subscription'),
allrows AS (
  SELECT row_number() OVER () AS rid, user_id,
         TRY_STRPTIME(ts, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS dt,
         event_type, lat, lon, channel_id, message_to
  FROM k),
norm AS (SELECT * FROM allrows WHERE user_id IS NOT NULL AND dt IS NOT NULL),
cities AS (
  SELECT id, trim(city) AS city, CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS clat,
         CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS clon, trim(timezone) AS timezone
  FROM geo_cities),
located AS (
  SELECT n.*, c.id AS zone_id, c.city, c.timezone
  FROM norm n, cities c
  WHERE n.lat IS NOT NULL AND n.lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n.rid
                             ORDER BY {_haversine_sql('n.lat', 'n.lon', 'c.clat', 'c.clon')}, c.id) = 1),
msgs AS (SELECT * FROM located WHERE event_type IN ('message_direct', 'message_channel'))
"""

GEO_EVENTS_NORMALIZE_SQL = _GEO_BASE_SQL + """
SELECT user_id, dt, event_type, lat, lon, channel_id, message_to FROM norm
WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

GEO_EVENT_CITY_SQL = _GEO_BASE_SQL + """
SELECT user_id, dt, event_type, lat, lon, zone_id, city FROM located
"""

USERS_GEO_MART_SQL = _GEO_BASE_SQL + """,
act AS (
  SELECT user_id, city AS act_city, timezone(timezone, timezone('UTC', dt)) AS local_time FROM msgs
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt DESC, zone_id) = 1),
days AS (SELECT DISTINCT user_id, zone_id, city, CAST(dt AS DATE) AS day FROM msgs),
isl AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, zone_id ORDER BY day) AS INTEGER) AS grp
  FROM days),
runs AS (SELECT user_id, zone_id, city, min(day) AS s, count(*) AS n FROM isl GROUP BY user_id, zone_id, city, grp),
home AS (
  SELECT user_id, city AS home_city FROM runs WHERE n >= 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY s DESC, zone_id) = 1),
firsts AS (SELECT user_id, zone_id, city, CAST(dt AS DATE) AS day, min(dt) AS dt FROM msgs GROUP BY ALL),
seq AS (SELECT *, lag(zone_id) OVER (PARTITION BY user_id ORDER BY dt, zone_id) AS prev FROM firsts),
trav AS (
  SELECT user_id, CAST(count(*) AS INTEGER) AS travel_count, list(city ORDER BY dt, zone_id) AS travel_array
  FROM seq WHERE prev IS NOT NULL AND prev <> zone_id GROUP BY user_id)
SELECT a.user_id, a.act_city, a.local_time, h.home_city, t.travel_count, t.travel_array
FROM act a LEFT JOIN trav t USING (user_id) LEFT JOIN home h USING (user_id)
"""

ZONES_MART_SQL = _GEO_BASE_SQL + """,
regs AS (
  SELECT n.user_id, n.dt, l.zone_id
  FROM norm n LEFT JOIN located l USING (rid)
  WHERE n.event_type IN ('message_direct', 'message_channel')
  QUALIFY row_number() OVER (PARTITION BY n.user_id ORDER BY n.dt, n.lat NULLS FIRST, n.lon NULLS FIRST) = 1),
acts AS (
  SELECT dt, zone_id, CASE WHEN event_type IN ('message_direct', 'message_channel') THEN 1 ELSE 0 END AS m,
         CASE WHEN event_type = 'reactions' THEN 1 ELSE 0 END AS r,
         CASE WHEN event_type = 'subscriptions' THEN 1 ELSE 0 END AS s, 0 AS u
  FROM located
  UNION ALL
  SELECT dt, zone_id, 0, 0, 0, 1 FROM regs WHERE zone_id IS NOT NULL),
cells AS (
  SELECT CAST(date_trunc('month', dt) AS DATE) AS month, CAST(date_trunc('week', dt) AS DATE) AS week, zone_id,
         sum(m) AS m, sum(r) AS r, sum(s) AS s, sum(u) AS u
  FROM acts GROUP BY ALL)
SELECT month, week, zone_id,
       CAST(sum(m) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_message,
       CAST(sum(r) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_reaction,
       CAST(sum(s) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_subscription,
       CAST(sum(u) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_user,
       CAST(sum(m) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_message,
       CAST(sum(r) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_reaction,
       CAST(sum(s) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_subscription,
       CAST(sum(u) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_user
FROM cells
"""

_POSITIONS_SQL = """,
pos AS (
  SELECT user_id, dt, lat, lon, zone_id, city, timezone FROM located
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt DESC, lat, lon) = 1)
"""

GEO_LAST_POSITION_SQL = _GEO_BASE_SQL + _POSITIONS_SQL + """
SELECT user_id, dt, lat, lon, zone_id, city FROM pos
"""

FRIEND_SUGGESTIONS_SQL = _GEO_BASE_SQL + _POSITIONS_SQL + f""",
subs AS (SELECT DISTINCT user_id, channel_id FROM located
         WHERE event_type = 'subscriptions' AND channel_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.user_id AS l, b.user_id AS r FROM subs a JOIN subs b
          ON a.channel_id = b.channel_id AND a.user_id < b.user_id),
contacts AS (SELECT DISTINCT least(event.message_from, event.message_to) AS l,
                    greatest(event.message_from, event.message_to) AS r
             FROM geo_events WHERE event_type = 'message' AND event.message_from <> event.message_to)
SELECT p.l AS user_left, p.r AS user_right, TIMESTAMP '{AS_OF}' AS processed_dttm, pl.timezone AS zone_id,
       timezone(pl.timezone, timezone('UTC', TIMESTAMP '{AS_OF}')) AS local_time
FROM pairs p JOIN pos pl ON pl.user_id = p.l JOIN pos pr ON pr.user_id = p.r
WHERE {_haversine_sql('pl.lat', 'pl.lon', 'pr.lat', 'pr.lon')} <= 1.0
  AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.l = p.l AND c.r = p.r)
"""

GEO_EVENTS_WINDOW_SCAN_SQL = """
SELECT event, event_type, lat, lon, date FROM geo_events
WHERE date BETWEEN DATE '2022-05-21' - INTERVAL 6 DAY AND DATE '2022-05-21'
"""
