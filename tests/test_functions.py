"""Scalar column functions against plain-Python versions of the same formulas."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import uuid

from pyspark.sql import functions as F

from marthouse.functions import (age_days, epoch_seconds, hash_key, haversine_km, local_time, md5_uuid,
                                 parse_ts, split_field, tiered_fee, uuid5_key, whole_days)


def _haversine(lat1, lon1, lat2, lon2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, a)))


def test_keys_match_python(spark):
    ns = str(uuid.NAMESPACE_OID)
    names = ["abc", "627000033e4cdecc29f927b9", "чай", ""]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    rows = df.select("s", uuid5_key(ns, F.col("s")).alias("u5"), md5_uuid(F.col("s")).alias("m")).collect()
    for r in rows:
        assert r["u5"] == str(uuid.uuid5(uuid.UUID(ns), r["s"]))
        assert r["m"] == str(uuid.UUID(hashlib.md5(r["s"].encode()).hexdigest()))


def test_hash_key_is_md5_prefix(spark):
    ids = [0, 1, 123, 9_000_000_000_123, -5]
    got = {r["x"]: r["h"] for r in spark.createDataFrame([(i,) for i in ids], "x bigint")
           .select("x", hash_key(F.col("x")).alias("h")).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(str(i).encode()).hexdigest()[:15], 16)


def test_haversine_and_nulls(spark):
    pts = [(-33.86, 151.2, -37.81, 144.96), (0.0, 179.9, 0.0, -179.9), (89.9, 0.0, 89.9, 180.0),
           (10.0, 10.0, 10.0, 10.0), (None, 1.0, 2.0, 3.0)]
    rows = spark.createDataFrame(pts, "a double, b double, c double, d double") \
        .select(haversine_km("a", "b", "c", "d").alias("km")).collect()
    for p, r in zip(pts, rows):
        if p[0] is None:
            assert r["km"] is None
        else:
            assert abs(r["km"] - _haversine(*p)) < 1e-6


def test_parse_ts_fractions_and_garbage(spark):
    texts = ["2022-05-01 10:00:00", "2022-05-01 10:00:00.5", "2022-05-01 10:00:00.123456", "not a time", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ts("t").alias("ts")).collect()
    assert [r["ts"] for r in rows] == [dt.datetime(2022, 5, 1, 10), dt.datetime(2022, 5, 1, 10, 0, 0, 500000),
                                       dt.datetime(2022, 5, 1, 10, 0, 0, 123456), None, None]


def test_split_field_and_days(spark):
    df = spark.createDataFrame([("1:a:0.5", dt.datetime(2022, 1, 31, 12), dt.datetime(2022, 3, 1, 11))],
                               "t string, s timestamp_ntz, e timestamp_ntz")
    r = df.select(split_field("t", ":", 2).alias("f2"), split_field("t", ":", 4).alias("f4"),
                  whole_days("s", "e").alias("d"), age_days("s", "e").alias("a")).first()
    assert (r["f2"], r["f4"], r["d"]) == ("a", None, 28)
    # 2022-01-31 12:00 to 2022-03-01 11:00: day difference 1 - 31, one less for the earlier time of
    # day, plus the 31 days of the start's month, gives a day field of 0 (1 month, 0 days, 23 hours).
    assert r["a"] == 0


def test_local_time_and_epoch(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 5, 1, 10), "Australia/Sydney")], "t timestamp_ntz, z string")
    r = df.select(local_time("t", "z").alias("l"), epoch_seconds("t").alias("e")).first()
    assert r["l"] == dt.datetime(2022, 5, 1, 20)
    assert r["e"] == int(dt.datetime(2022, 5, 1, 10, tzinfo=dt.timezone.utc).timestamp())


def test_tiered_fee_bands(spark):
    # (amount, rating sum, rating count): means 3.0, 4.0, 4.5, 4.9 and no ratings.
    rows = [(1000, 3, 1), (1000, 8, 2), (1000, 9, 2), (1000, 49, 10), (1000, None, None), (10000, 5, 1)]
    df = spark.createDataFrame(rows, "a bigint, s bigint, n bigint").withColumn("a", F.col("a").cast("decimal(14,2)"))
    got = [float(r["f"]) for r in df.select(tiered_fee(F.col("a"), F.col("s"), F.col("n")).alias("f")).collect()]
    assert got == [100.0, 150.0, 175.0, 200.0, 100.0, 1000.0]
