"""Keyed tables against a dictionary: rows, changes and marks after random loads."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from marthouse.sinks import keyed
from marthouse.sinks.keyed import KeyedTable

SCHEMA = "k string, at int, v string"


def test_random_loads_follow_a_dictionary(spark, out_dir):
    rng, want, seen = random.Random(7), {}, None
    for load in range(6):
        rows = [(rng.choice([None, *"abcdefghij"]), rng.randint(0, 9), rng.choice("xyz")) for _ in range(rng.randint(0, 8))]
        table = KeyedTable(spark, f"{out_dir}/t", SCHEMA, ["k"])
        before = dict(want)
        for k, at, v in sorted(rows, key=lambda r: r[1:]):
            if k not in want or at > want[k][0]:
                want[k] = at, v
            elif at == want[k][0] and before.get(k) != want[k]:
                want[k] = max(want[k], (at, v))
        table.merge(spark.createDataFrame(rows, SCHEMA), newer="at", marks={"load": load})
        table = KeyedTable(spark, f"{out_dir}/t", SCHEMA, ["k"])
        assert {r.k: (r.at, r.v) for r in table.read().collect()} == want and table.marks == {"load": load}
        changes = {(r.new or r.old).k: (r.old and tuple(r.old)[1:], tuple(r.new)[1:]) for r in table.changes(seen).collect()}
        assert changes == {k: (before.get(k), new) for k, new in want.items() if before.get(k) != new}
        seen = table.last_load


def test_one_changed_row_rewrites_one_bucket(spark, out_dir):
    table = KeyedTable(spark, f"{out_dir}/t", SCHEMA, ["k"])
    table.merge(spark.createDataFrame([(str(k), 1, "x") for k in range(200)], SCHEMA))
    table.merge(spark.createDataFrame([("7", 1, "y"), ("8", 1, "x")], SCHEMA))
    folder = f"{out_dir}/{'t'}/{table.last_load}/rows".replace("file:", "", 1)
    assert len([f for f in os.listdir(folder) if f.startswith("_bucket=")]) == 1
    assert table.read().where("v = 'y'").count() == 1 and table.read().count() == 200
    assert [r.k for r in table.rows_of(spark.createDataFrame([("7",), ("gone",)], "k string")).collect()] == ["7"]
    table.merge(spark.createDataFrame([("7", 1, None), ("new", 1, None)], SCHEMA), gone=F.lit(True))
    assert table.read().count() == 199
    assert [(r.old.k, r.new) for r in table.changes(table._state["loads"][-2]).collect()] == [("7", None)]


def test_appended_pieces_are_joined_and_unused_folders_listed(spark, out_dir, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_PIECES", 2)
    table = KeyedTable(spark, f"{out_dir}/t", SCHEMA, ["k"])
    for n in range(5):
        table.append(spark.createDataFrame([(f"{n}-{k}", n, "x") for k in range(20)], SCHEMA), {"n": n})
    assert table.read().count() == 100 and table.changes().count() == 100 and table.marks == {"n": 4}
    assert max(map(len, table._state["current"].values())) <= 2
    unused = table.unused_folders(keep=1)
    assert unused and not {f.rsplit("/", 1)[1] for f in unused} & {load for loads in table._state["current"].values() for load in loads}
