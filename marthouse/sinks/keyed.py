"""Tables in key buckets that keep what each load changed.

A load rewrites only the buckets whose rows it changes and leaves a change feed with the old and the new
version of each row.  Later steps take the changes since the load that they saw last, so their work
follows the size of the changes and not that of the tables.

``<table>/_TABLE`` lists the loads that hold each bucket's current rows.  It is replaced as a whole after
the files are written, together with the table's marks (how far its sources are read), so a load that
stops half way leaves nothing behind but unlisted files and is simply repeated.
"""

from __future__ import annotations

import json
import uuid
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marthouse.sinks.tables import _one_per_key, _read_text, _write_text

#: A bucket that appended loads have spread over more files than this many loads is rewritten in one piece.
MOST_PIECES = 16


class KeyedTable:
    """A table of ``schema`` with unique ``keys``, stored in buckets of the columns ``bucket_by`` (some of the keys, or
    columns that never change for a key)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], bucket_by: list[str] | None = None):
        self.spark, self.path, self.keys, self.bucket_by = spark, path, keys, bucket_by or keys
        self.fields = spark.createDataFrame([], schema).schema

    @cached_property
    def _state(self) -> dict:
        text = _read_text(self.spark, f"{self.path}/_TABLE")
        if text:
            return json.loads(text)
        return {"buckets": int(self.spark.conf.get("spark.sql.shuffle.partitions")), "current": {}, "loads": [], "marks": {}}

    @property
    def marks(self) -> dict:
        """How far the table's sources are read, as saved with its last load."""
        return self._state["marks"]

    @property
    def last_load(self) -> str | None:
        return self._state["loads"][-1] if self._state["loads"] else None

    def _save(self, load: str | None, current: dict[str, list[str]], marks: dict | None) -> None:
        state = self._state
        new = {**state, "current": state["current"] | current, "loads": state["loads"] + ([load] if load else []),
               "marks": state["marks"] | (marks or {})}
        if new != state:
            _write_text(self.spark, f"{self.path}/_TABLE", json.dumps(new))
            self.__dict__["_state"] = new

    def _bucket(self, *columns: Column) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self._state["buckets"])).cast("int")

    def _files(self, kind: str, *loads: str) -> DataFrame:
        bucket = T.StructField("_bucket", T.IntegerType())
        versions = [T.StructField(name, self.fields) for name in ("old", "new")]
        stored = T.StructType([*(self.fields if kind == "rows" else versions), bucket])
        return self.spark.read.schema(stored).parquet(*[f"{self.path}/{load}/{kind}" for load in loads])

    def _typed(self, rows: DataFrame) -> list[Column]:
        return [rows[f.name].cast(f.dataType).alias(f.name) for f in self.fields]

    def _stored(self, buckets: set[int] | None = None) -> DataFrame:
        """Current rows with their ``_bucket``; only the folders of ``buckets`` are read."""
        held: dict[str, list[int]] = {}
        for bucket, loads in self._state["current"].items():
            if buckets is None or int(bucket) in buckets:
                for load in loads:
                    held.setdefault(load, []).append(int(bucket))
        parts = [self._files("rows", load).where(F.col("_bucket").isin(of)) for load, of in held.items()]
        empty = self.spark.createDataFrame([], self.fields).withColumn("_bucket", F.lit(0))
        return reduce(DataFrame.union, parts) if parts else empty

    def read(self) -> DataFrame:
        """The current rows."""
        return self._stored().drop("_bucket")

    def rows_of(self, ids: DataFrame) -> DataFrame:
        """The current rows whose ``bucket_by`` columns occur in ``ids``, read from the buckets of ``ids`` only."""
        if not self._state["current"]:
            return self.read()
        wanted = ids.select(*self.bucket_by).distinct()
        buckets = {r[0] for r in wanted.select(self._bucket(*map(F.col, self.bucket_by))).distinct().collect()}
        return matching(self._stored(buckets).drop("_bucket"), wanted, self.bucket_by, "left_semi")

    def changes(self, after: str | None = None) -> DataFrame:
        """``old`` and ``new`` version of every row changed by the loads after ``after`` (all loads if None).

        ``old`` is null for new rows, ``new`` for removed ones.  A row changed by several loads has a change for each.
        """
        loads = self._state["loads"]
        row = F.struct(*self.fields.names)
        none = F.lit(None).cast(self.fields)
        parts = [self.spark.createDataFrame([], self.fields).select(none.alias("old"), row.alias("new"))]
        later = loads[loads.index(after) + 1 if after else 0:]
        parts += [self._files("rows", load).select(none.alias("old"), row.alias("new")) for load in later if load.endswith("-new")]
        if merged := [load for load in later if not load.endswith("-new")]:
            parts.append(self._files("changes", *merged).select("old", "new"))
        return reduce(DataFrame.union, parts)

    def append(self, rows: DataFrame, marks: dict | None = None) -> None:
        """Adds rows whose keys are new, without reading the table; ``marks`` keep a repeated load from adding them again."""
        load = f"{uuid.uuid4().hex[:16]}-new"
        self._write(rows.select(*self._typed(rows)), load)
        added = [str(r[0]) for r in self._files("rows", load).select("_bucket").distinct().collect()]
        if not added:
            return self._save(None, {}, marks)
        pieces = {b: [*self._state["current"].get(b, []), load] for b in added}
        self._save(load, pieces, marks)
        spread = {int(b) for b, loads in pieces.items() if len(loads) > MOST_PIECES}
        if spread:
            whole = f"{uuid.uuid4().hex[:16]}-whole"
            self._write(self._stored(spread).drop("_bucket"), whole)
            self._save(None, {str(b): [whole] for b in spread}, None)

    def merge(self, updates: DataFrame, newer: str | None = None, gone: Column | None = None, marks: dict | None = None) -> None:
        """Puts each key's last update in place of its row; where ``gone`` is true, the key's row is removed.

        With ``newer``, the update with the greatest value of this column counts, and only if that is greater
        than the stored row's.  Updates equal to their stored row change nothing.
        """
        updates = updates.select(*self._typed(updates), (F.lit(False) if gone is None else F.coalesce(gone, F.lit(False))).alias("_gone"))
        latest = _one_per_key(updates, self.keys, [newer] if newer else None, latest=True)
        if not self._state["current"]:
            return self.append(latest.where("not _gone"), marks)
        load = uuid.uuid4().hex[:16]
        given = f"{self.path}/{load}/given"
        latest.withColumn("_bucket", self._bucket(*map(F.col, self.bucket_by))).write.parquet(given)
        latest = self.spark.read.parquet(given)
        touched = {r[0] for r in latest.select("_bucket").distinct().collect()}
        row = F.struct(*self.fields.names)
        old = self._stored(touched).select(*[F.col(k).alias(f"_{k}") for k in self.keys], row.alias("old"))
        match = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        both = latest.join(old, match, "left").select("old", F.when(~F.col("_gone"), row).alias("new"), "_bucket")
        changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
        if newer:
            changed = changed.where(f"old is null or new is null or old.{newer} is null or new.{newer} > old.{newer}")
        changed.write.parquet(f"{self.path}/{load}/changes")
        changed = self._files("changes", load)
        touched = {r[0] for r in changed.select("_bucket").distinct().collect()}
        if touched:
            keys = changed.select(*[F.coalesce(F.col(f"new.{k}"), F.col(f"old.{k}")).alias(k) for k in self.keys])
            kept = matching(self._stored(touched).drop("_bucket"), keys, self.keys, "left_anti")
            self._write(kept.union(changed.where("new is not null").select("new.*")), load)
        self._save(load if touched else None, {str(b): [load] for b in touched}, marks)

    def _write(self, rows: DataFrame, load: str) -> None:
        placed = rows.withColumn("_bucket", self._bucket(*map(F.col, self.bucket_by)))
        placed.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(f"{self.path}/{load}/rows")

    def unused_folders(self, keep: int = 7) -> list[str]:
        """Folders of loads before the last ``keep`` that hold no current rows, for the storage's own clean-up.

        Readers that started before those loads, and steps that lag behind them, still need the folders.  So does
        everyone who reads the table's history from ``changes``.
        """
        current = {load for loads in self._state["current"].values() for load in loads}
        return [f"{self.path}/{load}" for load in self._state["loads"][:-keep] if load not in current]


def matching(rows: DataFrame, ids: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Semi or anti join that treats nulls as equal."""
    ids = ids.select(*[F.col(c).alias(f"_{c}") for c in columns])
    return rows.join(ids, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]), how)
