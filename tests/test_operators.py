"""Relational operators against brute-force versions on small built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from marthouse.operators import (approx_quantile_score, first_per, global_row_number, latest_rows, nearest_place,
                                 quantile_score, streaks, symmetric_pairs, within_km_pairs)


def _ntile(n_rows, buckets):
    q, rem = divmod(n_rows, buckets)
    out = []
    for b in range(buckets):
        out += [b + 1] * (q + (1 if b < rem else 0))
    return out


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 20), i) for i in range(500)] + [(None, 1000), (None, 1001)]
    df = spark.createDataFrame(rows, "v int, k int")
    got = {r["k"]: r["rn"] for r in global_row_number(df, ["v", "k"], "rn", partitions=7).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert got == {k: i + 1 for i, (_, k) in enumerate(order)}


def test_quantile_scores_equal_ntile_with_ties(spark):
    rows = [(i % 7, i) for i in range(103)]
    df = spark.createDataFrame(rows, "v int, k int")
    expected = dict(zip([k for _, k in sorted(rows)], _ntile(len(rows), 5)))
    exact = {r["k"]: r["score"] for r in quantile_score(df, "v", "k", 5).collect()}
    approx = {r["k"]: r["score"] for r in approx_quantile_score(df, "v", "k", 5).collect()}
    assert exact == expected
    assert approx == expected  # a sample as large as the input is the input


def test_nearest_place_ties_to_smaller_id_and_null_points(spark):
    places = spark.createDataFrame([(0.0, 1.0, 2, "b", "UTC"), (0.0, -1.0, 1, "a", "UTC"), (50.0, 50.0, 3, "c", "UTC")],
                                   "lat double, lon double, id int, city string, timezone string")
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 49.0, 49.0), (3, None, 5.0)], "p int, lat double, lon double")
    got = {r["p"]: (r["place"]["id"] if r["place"] else None) for r in nearest_place(pts, places).collect()}
    assert got == {1: 1, 2: 3, 3: None}


def test_within_km_pairs_equals_brute_force(spark):
    rnd = random.Random(11)
    pts = []
    for i in range(300):
        base = rnd.choice([(-33.86, 151.2), (0.0, 179.999), (89.999, 10.0), (10.0, 10.0)])
        pts.append((i, rnd.choice([1, 2]), base[0] + rnd.uniform(-0.01, 0.01), base[1] + rnd.uniform(-0.01, 0.01)))
    pts.append((999, 1, None, 10.0))
    df = spark.createDataFrame(pts, "id int, g int, lat double, lon double")

    def km(a, b):
        p1, p2 = math.radians(a[2]), math.radians(b[2])
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2)
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    located = [p for p in pts if p[2] is not None]
    want = {(a[0], b[0]) for a in located for b in located
            if a[0] < b[0] and a[1] == b[1] and km(a, b) <= 1.0}
    got = {(r["left"], r["right"]) for r in within_km_pairs(df, 1.0, "id", "g").collect()}
    assert got == want and want


def test_latest_rows_keeps_ties_and_first_per(spark):
    rows = [(1, 10, "a"), (1, 10, "b"), (1, 5, "c"), (2, 7, "d"), (2, 7, "d")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    assert sorted(tuple(r) for r in latest_rows(df, ["k"], "t").select("k", "t", "v").collect()) == \
        [(1, 10, "a"), (1, 10, "b"), (2, 7, "d"), (2, 7, "d")]
    assert sorted(tuple(r) for r in first_per(df, ["k"], ["t"]).collect()) == [(1, 5, "c"), (2, 7, "d")]


def test_streaks_and_symmetric_pairs(spark):
    d = dt.date(2022, 5, 1)
    days = spark.createDataFrame([(1, d), (1, d + dt.timedelta(1)), (1, d + dt.timedelta(3)), (2, d)],
                                 "u int, day date")
    got = sorted((r["u"], r["run_start"], r["run_days"]) for r in streaks(days, ["u"], "day").collect())
    assert got == [(1, d, 2), (1, d + dt.timedelta(3), 1), (2, d, 1)]
    pairs = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (None, 4), (5, 4)], "a int, b int")
    assert sorted(tuple(r) for r in symmetric_pairs(pairs, "a", "b").collect()) == [(1, 2), (4, 5)]


def test_clustered_partition_write_keeps_every_row(spark, out_dir):
    from marthouse.sinks.tables import write_partitions
    rows = [(i, dt.date(2022, 1, 1) + dt.timedelta(days=i % 3)) for i in range(200)] + [(999, None)]
    df = spark.createDataFrame(rows, "x int, day date")
    write_partitions(df, f"{out_dir}/t", ["day"])
    write_partitions(df.where(F.col("day") == dt.date(2022, 1, 1)), f"{out_dir}/t", ["day"])
    back = sorted((r["x"], r["day"]) for r in spark.read.parquet(f"{out_dir}/t").collect())
    assert back == sorted(rows, key=lambda r: (r[0], r[1] or dt.date.min))


def test_clustered_partition_write_computes_rows_once_and_splits_a_hot_day(spark, out_dir):
    from marthouse.sinks.tables import cluster_by_partition, write_partitions
    hot = dt.date(2022, 1, 1)
    days = F.when(F.col("id") % 10 == 0, F.col("id") / 10 % 5 + 1).otherwise(0)
    df = spark.range(0, 40_000, numPartitions=8).select("id", F.date_add(F.lit(hot), days.cast("int")).alias("day"))
    plan = cluster_by_partition(df, ["day"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning" not in plan  # range bounds take a first pass over the rows
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "32k")
    try:
        write_partitions(df, f"{out_dir}/t", ["day"])
    finally:
        spark.conf.set(size, before)
    back = spark.read.parquet(f"{out_dir}/t")
    files = {r["day"]: r["count"] for r in back.select("day", F.input_file_name()).distinct().groupBy("day").count().collect()}
    assert back.count() == 40_000 and files.pop(hot) > 1 and set(files.values()) == {1}


def test_nearest_place_matches_brute_force_at_any_number_of_places(spark):
    import numpy as np
    rng = np.random.default_rng(8)
    points = [(k, float(a), float(b)) for k, (a, b) in enumerate(zip(rng.uniform(-90, 90, 150), rng.uniform(-180, 180, 150)))]
    pts = spark.createDataFrame([*points, (900, None, 1.0)], "p int, lat double, lon double")
    for n, listed in ((0, 10), (1, 10), (1, 0), (300, 1000), (300, 10), (100_000, 1000)):
        where = np.stack([rng.uniform(-90, 90, n), rng.uniform(-180, 180, n)], axis=1)
        places = spark.createDataFrame([(k, "c", "UTC", float(a), float(b)) for k, (a, b) in enumerate(where)],
                                       "id int, city string, timezone string, lat double, lon double")
        got = {r["p"]: r["place"]["id"] if r["place"] else None for r in nearest_place(pts, places, listed_places=listed).collect()}
        assert len(got) == 151 and got[900] is None
        for p, lat, lon in points:
            a, b = np.radians([lat, lon]), np.radians(where)
            term = np.sin((b[:, 0] - a[0]) / 2) ** 2 + np.cos(a[0]) * np.cos(b[:, 0]) * np.sin((b[:, 1] - a[1]) / 2) ** 2
            assert got[p] == (int(term.argmin()) if n else None)
