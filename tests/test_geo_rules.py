"""Event normalisation rules on made-up events, odd rows included."""

from __future__ import annotations

import datetime as dt

from marthouse.plans import geo

SCHEMA = ("event struct<message_from:bigint,message_to:bigint,message_channel_to:bigint,message_ts:string,"
          "datetime:string,user:string,reaction_from:string,subscription_channel:bigint>, event_type string, "
          "lat double, lon double, date date")
D = dt.date(2022, 5, 1)


def test_normalize_rules(spark):
    rows = [
        # A message to a user and a channel at once gives both rows; the channel row has no datetime.
        ((1, 2, 9, "2022-05-01 10:00:00", None, None, None, None), "message", -30.0, 150.0, D),
        ((1, None, 9, "2022-05-01 11:00:00", "2022-05-01 11:00:01.5", None, None, None), "message", -30.0, 150.0, D),
        ((None, None, None, None, "2022-05-01 12:00:00", " 42 ", None, 7), "subscription", -30.0, 150.0, D),
        ((None, None, None, None, "2022-05-01 12:00:00", "anonymous", None, 7), "subscription", -30.0, 150.0, D),
        ((None, None, None, None, "2022-05-01 13:00:00", None, "", None), "reaction", -30.0, 150.0, D),
        ((None, None, None, None, "2022-05-01 14:00:00", None, "5", None), "reaction", -30.0, None, D),
        ((None, None, None, None, "not a time", None, "6", None), "reaction", -30.0, 150.0, D),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["event_type"], r["user_id"], r["dt"], r["channel_id"], r["message_to"])
                 for r in geo.normalize_events(df).collect())
    assert got == [
        ("message_channel", 1, dt.datetime(2022, 5, 1, 10), 9, None),
        ("message_channel", 1, dt.datetime(2022, 5, 1, 11, 0, 1, 500000), 9, None),
        ("message_direct", 1, dt.datetime(2022, 5, 1, 10), None, 2),
        ("subscriptions", 42, dt.datetime(2022, 5, 1, 12), 7, None),
    ]
    everything = geo.normalize_events(df, located_only=False)
    assert everything.where("lon IS NULL").count() == 1


def test_home_city_and_travel_example(spark):
    # Messages in cities A, A, B, B, C on five consecutive days (made up for the test).
    cities = spark.createDataFrame([(1, "A", "0,0", "0,0", "UTC"), (2, "B", "10,0", "0,0", "UTC"),
                                    (3, "C", "20,0", "0,0", "UTC")], "id int, city string, lat string, lng string, "
                                                                    "timezone string")
    lats = [0.0, 0.0, 10.0, 10.0, 20.0]
    rows = [((1, 2, None, f"2022-05-0{i + 1} 08:00:00", None, None, None, None), "message", lat, 0.0, D)
            for i, lat in enumerate(lats)]
    normalized = geo.with_city(geo.normalize_events(spark.createDataFrame(rows, SCHEMA), located_only=False), cities)
    r = geo.users_geo_mart(normalized).first()
    assert (r["act_city"], r["home_city"], r["travel_count"], r["travel_array"]) == ("C", "B", 2, ["B", "C"])


def test_no_suggestion_after_a_message_without_a_time(spark):
    # Made-up users 1 to 3 in one place with a common channel; 1 wrote to 2 at an unreadable time.
    cities = spark.createDataFrame([(1, "A", "0,0", "0,0", "UTC")], "id int, city string, lat string, lng string, timezone string")
    rows = [((None, None, None, None, "2022-05-01 12:00:00", str(u), None, 7), "subscription", 0.0, 0.0, D) for u in (1, 2, 3)]
    rows.append(((1, 2, None, "not a time", None, None, None, None), "message", 0.0, 0.0, D))
    events = spark.createDataFrame(rows, SCHEMA)
    normalized = geo.with_city(geo.normalize_events(events, located_only=False), cities)
    got = sorted((r["user_left"], r["user_right"]) for r in geo.friend_suggestions(normalized, events, "2022-06-01").collect())
    assert got == [(1, 3), (2, 3)]


def test_marts_without_rows_are_empty_snapshots(spark, out_dir):
    cities = spark.createDataFrame([], "id int, city string, lat string, lng string, timezone string")
    marts = geo.daily_run(spark, spark.createDataFrame([], SCHEMA), cities, out_dir, D, 3)
    assert {name: mart.count() for name, mart in marts.items()} == {"users_geo_mart": 0, "zones_mart": 0, "friend_suggestions": 0}


def test_pairs_in_a_crowded_cell(spark, monkeypatch):
    from marthouse.operators import spatial
    monkeypatch.setattr(spatial, "CELL_BLOCK", 7)
    places = [(i, 10 + (i % 20) * 0.0005, 20 + (i // 20) * 0.0005) for i in range(200)]
    points = spark.createDataFrame(places, "id int, lat double, lon double")
    got = {tuple(r) for r in spatial.within_km_pairs(points, 0.2).collect()}
    a, b = points.toDF("a", "alat", "alon"), points.toDF("b", "blat", "blon")
    want = a.join(b, a.a < b.b).where(spatial.haversine_km("alat", "alon", "blat", "blon") <= 0.2).select("a", "b")
    assert got == {tuple(r) for r in want.collect()} and got
