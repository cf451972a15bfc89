"""Data Vault loads: hubs, links and satellites, each insert-only and idempotent.

Every loader takes the table as stored and a batch, and returns the rows to
append.  Hubs and links add unseen keys; satellites add a row when a key is
new or its attributes differ from the key's latest stored row.  A reload of
the same batch therefore returns nothing.  All comparisons are joins on
the hash keys (NULL-safe where attributes may be NULL), so nothing is
gathered per key beyond one aggregate row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marthouse.functions.scalar import hash_key


def _stamp(df: DataFrame, load_dt, load_src: str) -> DataFrame:
    return df.withColumn("load_dt", F.lit(load_dt).cast("timestamp_ntz")).withColumn("load_src", F.lit(load_src))


def link_key(*parts) -> Column:
    """Key of a link: the vault hash of its component keys joined by ``|``."""
    return hash_key(F.concat_ws("|", *[(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]))


def hub_rows(df: DataFrame, key_col: str, hk_col: str, business_col: str | None = None,
             attrs: list[str] | None = None, hk: Column | None = None) -> DataFrame:
    """One hub row per distinct business key: ``hk_col, business_col, attrs...``.

    With several rows per key, the smallest attribute values are kept, so the
    choice does not depend on row order.
    """
    attrs = attrs or []
    business_col = business_col or key_col
    keyed = df.where(F.col(key_col).isNotNull())
    if attrs:
        keyed = keyed.groupBy(key_col).agg(F.min(F.struct(*attrs)).alias("_a")) \
            .select(key_col, *[F.col(f"_a.{a}").alias(a) for a in attrs])
    else:
        keyed = keyed.select(key_col).distinct()
    key_hash = hk if hk is not None else hash_key(F.col(key_col))
    return keyed.select(key_hash.alias(hk_col), F.col(key_col).alias(business_col), *attrs)


def new_hub_rows(existing: DataFrame, batch: DataFrame, business_col: str, load_dt, load_src: str) -> DataFrame:
    """Hub rows of ``batch`` whose business key is not yet stored, stamped with the load."""
    fresh = batch.join(existing.select(business_col), business_col, "left_anti")
    return _stamp(fresh, load_dt, load_src).select(*existing.columns)


def hub_collisions(existing: DataFrame, fresh: DataFrame, hk_col: str, business_col: str) -> DataFrame:
    """Hash keys that would stand for two different business keys after adding ``fresh``.

    Only the new rows are checked: against each other and, by a join on the
    hash, against the stored hub.
    """
    new_keys = fresh.select(hk_col, business_col)
    stored = existing.select(hk_col, F.col(business_col).alias("_other")) \
        .join(new_keys.select(hk_col).distinct(), hk_col, "left_semi")
    against_stored = new_keys.join(stored, hk_col).where(F.col("_other") != F.col(business_col)) \
        .select(hk_col, business_col)
    within = new_keys.groupBy(hk_col).agg(F.count_distinct(business_col).alias("_n")).where(F.col("_n") > 1) \
        .join(new_keys, hk_col).select(hk_col, business_col)
    return against_stored.unionByName(within).distinct()


def link_rows(df: DataFrame, parts: dict[str, str], link_col: str) -> DataFrame:
    """Distinct links: ``link_col`` plus one hash column per component.

    ``parts`` maps each hash column name to the business key column it
    hashes; rows with a NULL component give no link.
    """
    present = df
    for src in parts.values():
        present = present.where(F.col(src).isNotNull())
    pairs = present.select(*[F.col(src) for src in parts.values()]).distinct()
    hashed = pairs.select(*[hash_key(F.col(src)).alias(hk) for hk, src in parts.items()])
    return hashed.select(link_key(*parts.keys()).alias(link_col), *parts.keys())


def new_link_rows(existing: DataFrame, batch: DataFrame, key_cols: list[str], load_dt, load_src: str) -> DataFrame:
    """Link (or insert-only satellite) rows whose key is not yet stored; NULL key parts match NULL."""
    cond = None
    for c in key_cols:
        term = batch[c].eqNullSafe(existing[c])
        cond = term if cond is None else (cond & term)
    fresh = batch.join(existing.select(*key_cols), cond, "left_anti")
    return _stamp(fresh, load_dt, load_src).select(*existing.columns)


def satellite_changes(existing: DataFrame, batch: DataFrame, key_cols: list[str], attr_cols: list[str],
                      load_dt, load_src: str) -> DataFrame:
    """Satellite rows to append: keys that are new or whose attributes changed.

    The batch is reduced to one row per key (smallest attribute values on
    ties); the stored side to each key's latest row by ``load_dt``.  The
    change test is NULL-safe, so a NULL attribute equal to a stored NULL is
    no change.
    """
    one = batch.groupBy(*key_cols).agg(F.min(F.struct(*attr_cols)).alias("_a")) \
        .select(*key_cols, *[F.col(f"_a.{a}").alias(a) for a in attr_cols])
    latest = existing.groupBy(*key_cols).agg(F.max(F.struct("load_dt", *attr_cols)).alias("_l")) \
        .select(*key_cols, *[F.col(f"_l.{a}").alias(f"_prev_{a}") for a in attr_cols],
                F.lit(True).alias("_stored"))
    joined = one.join(latest, key_cols, "left")
    same = None
    for a in attr_cols:
        term = F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
        same = term if same is None else (same & term)
    changed = joined.where(F.col("_stored").isNull() | ~same).select(*key_cols, *attr_cols)
    return _stamp(changed, load_dt, load_src).select(*existing.columns)


def hashdiff(*cols) -> Column:
    """MD5 over the attribute values (NULL-safe, ``|``-separated), for change detection."""
    return F.md5(F.concat_ws("|", *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                                               F.lit("\u0000")) for c in cols]))
