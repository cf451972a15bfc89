"""File sources, raw landing and schema checks on small files the tests write."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from marthouse.quality.checks import check_schema
from marthouse.sinks.tables import land_raw
from marthouse.sources.files import ingest_pages, ingest_window, load_csv, read_increment, register_views
from marthouse.sources.tables import scan_days, since_id, since_ts


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _local(path: str) -> str:
    return path.replace("file:", "", 1)


def test_increment_with_varying_columns(spark, out_dir):
    base = _local(out_dir)
    # Two made-up daily files: the second has an extra column and lacks none, the first lacks status.
    _write(f"{base}/inc/d1.csv", "id,item,amount\n1,a,10.5\n2,b,oops\n")
    _write(f"{base}/inc2/d2.csv", "id,item,amount,status,extra\n3,c,1,refunded,x\n4,d,2,,y\n")
    schema = "id bigint, item string, amount double, status string"
    d1 = read_increment(spark, f"{base}/inc", schema, {"status": "shipped"})
    d2 = read_increment(spark, f"{base}/inc2", schema, {"status": "shipped"})
    assert d1.columns == d2.columns == ["id", "item", "amount", "status"]
    assert sorted(tuple(r) for r in d1.unionByName(d2).collect()) == [
        (1, "a", 10.5, "shipped"), (2, "b", None, "shipped"), (3, "c", 1.0, "refunded"), (4, "d", 2.0, "shipped")]


def test_folder_of_files_with_different_headers_reads_as_its_files_one_by_one(spark, out_dir):
    base = f"{_local(out_dir)}/mixed files"
    # Made-up files: columns in another order, one missing, one extra, a compressed file, and an empty one.
    texts = {"a.csv": "id,item,amount\n1,a,10.5\n", "b.csv": "amount,id,item\n7,2,b\n", "c.csv": "item,id\nc,3\n",
             "d.csv": "id,item,amount\n4,d,oops\n", "e.csv": ""}
    for name, text in texts.items():
        _write(f"{base}/{name}", text)
    with gzip.open(f"{base}/f.csv.gz", "wt") as fh:
        fh.write("extra,amount,id\nx,1,5\n")
    schema = "id bigint, item string, amount double"
    whole = sorted(tuple(r) for r in read_increment(spark, base, schema, {"item": "none"}).collect())
    assert whole == [(1, "a", 10.5), (2, "b", 7.0), (3, "c", None), (4, "d", None), (5, "none", 1.0)]
    single = [tuple(r) for name in [*texts, "f.csv.gz"]
              for r in read_increment(spark, f"{base}/{name}", schema, {"item": "none"}).collect()]
    assert sorted(single) == whole


def test_positional_csv_keeps_corrupt_lines(spark, out_dir):
    base = _local(out_dir)
    _write(f"{base}/pos/a.csv", "1,x\nnot-a-number,y\n")
    rows = load_csv(spark, f"{base}/pos", "id int, name string").collect()
    assert sorted(((r["name"], r["id"], r["_corrupt_record"] is not None) for r in rows)) == [
        ("x", 1, False), ("y", None, True)]


def test_pages_resume_after_offset(spark, out_dir):
    base = _local(out_dir)
    records = [{"_id": f"c{i}", "name": f"courier {i}"} for i in range(7)]
    for start in (0, 3, 6):
        _write(f"{base}/pages/offset={start}/page.json", json.dumps(records[start:start + 3]))
    got = ingest_pages(spark, f"{base}/pages", "_id string, name string", last_offset=3, page_size=3)
    assert sorted((r["offset"], r["_id"]) for r in got.collect()) == [(4, "c4"), (5, "c5"), (6, "c6")]


def test_window_and_scans(spark, out_dir):
    base = _local(out_dir)
    _write(f"{base}/feed/a.json", json.dumps([{"order_id": "o1", "order_ts": "2022-05-01 23:59:59"},
                                              {"order_id": "o2", "order_ts": "2022-05-02 00:00:00"}]))
    got = ingest_window(spark, f"{base}/feed", "order_id string, order_ts timestamp_ntz", "order_ts",
                        "2022-05-01", "2022-05-02")
    assert [r["order_id"] for r in got.collect()] == ["o1"]
    ev = spark.createDataFrame([(i, dt.date(2022, 5, 1) + dt.timedelta(days=i % 5)) for i in range(10)],
                               "id int, date date")
    assert scan_days(ev, "2022-05-04", 2).count() == 4
    assert [r["id"] for r in since_id(ev, "id", 6, limit=2).collect()] == [7, 8]
    stamped = spark.createDataFrame([(1, dt.datetime(2022, 5, 1, 12)), (2, dt.datetime(2022, 5, 3))],
                                    "id int, ts timestamp_ntz")
    assert since_ts(stamped, "ts", "2022-05-02 00:00:00", "2 days").count() == 2
    assert since_ts(stamped, "ts", "2022-05-02 00:00:00").count() == 1
    register_views(spark, {"ev": ev}, "src_")
    assert spark.sql("SELECT count(*) AS n FROM src_ev").first()["n"] == 10


def test_land_raw_and_schema_check(spark):
    df = spark.createDataFrame([("1", "ok", 5), ("x", "far too long", None)], "id string, name string, rate int")
    raw = land_raw(df, ["id"]).collect()
    assert json.loads(raw[0]["object_value"]) == {"id": "1", "name": "ok", "rate": 5}
    spec = {"id": ("bigint", False, None), "name": ("string", False, 8), "rate": ("int", False, None),
            "absent": ("int", True, None)}
    got = sorted((r["id"], r["column"], r["check"]) for r in check_schema(df, spec, ["id"]).collect())
    assert got == [("1", "absent", "missing"), ("x", "absent", "missing"), ("x", "id", "type"),
                   ("x", "name", "length"), ("x", "rate", "not_null")]
