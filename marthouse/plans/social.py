"""Social-network Data Vault: typed staging, hubs, links, satellites and a conversion mart.

Staging validates the raw groups, membership log, messages and user
register, writes the passing rows laid out by day and
key hash and the rejected ones to a quarantine table, and fails the job on
any inconsistency instead of carrying on.  The vault loads are insert-only:
each adds unseen keys, new links and changed satellite rows, so a reload
adds nothing.  Vault keys are 60-bit MD5 prefixes; each hub load checks its
new keys for collisions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.functions.scalar import hash_key
from marthouse.operators.vault import (hub_collisions, hub_rows, link_rows, new_hub_rows, new_link_rows,
                                       satellite_changes)
from marthouse.operators.windows import first_per
from marthouse.quality.checks import DataQualityError, check_references, fail_on_rows, missing_values
from marthouse.session import ensure_job_conf, new_run_dir
from marthouse.sinks.keyed import KeyedTable
from marthouse.sinks.tables import append_rows, cluster_by_partition, read_appended, write_partitions
from marthouse.sources.tables import read_table

LOAD_SRC = "s3"
# Load time stamped on vault rows by the whole-table jobs.
VAULT_AS_OF = "2023-01-01 00:00:00"

# Staged tables: mandatory columns, the column giving the day layout, the key that spreads a day's rows.
STAGING = {
    "groups": (["id", "admin_id", "group_name", "registration_dt", "is_private"], "registration_dt", "id"),
    "group_log": (["group_id", "user_id", "event", "datetime"], "datetime", "group_id"),
    "dialogs": (["message_id", "message_ts", "message_from", "message_to"], "message_ts", "message_id"),
    "users": (["id"], "registration_dt", "id"),
}
# Columns that tell a table's rows apart; rows of the log have no key, so all columns do.
ROW_KEYS = {"groups": ["id"], "dialogs": ["message_id"], "users": ["id"]}
STAGING_REPORT_SCHEMA = "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"

_STAMP = "load_dt timestamp_ntz, load_src string"
VAULT_SCHEMAS = {
    "h_users": f"hk_user_id bigint, user_id bigint, registration_dt timestamp_ntz, {_STAMP}",
    "h_groups": f"hk_group_id bigint, group_id bigint, registration_dt timestamp_ntz, {_STAMP}",
    "h_dialogs": f"hk_message_id bigint, message_id bigint, message_ts timestamp_ntz, {_STAMP}",
    "l_user_message": f"hk_l_user_message bigint, hk_user_id bigint, hk_message_id bigint, {_STAMP}",
    "l_admins": f"hk_l_admin_id bigint, hk_user_id bigint, hk_group_id bigint, {_STAMP}",
    "l_groups_dialogs": f"hk_l_groups_dialogs bigint, hk_message_id bigint, hk_group_id bigint, {_STAMP}",
    "l_user_group_activity": f"hk_l_user_group_activity bigint, hk_user_id bigint, hk_group_id bigint, {_STAMP}",
    "s_user_chatinfo": f"hk_user_id bigint, chat_name string, {_STAMP}",
    "s_user_socdem": f"hk_user_id bigint, country string, age int, {_STAMP}",
    "s_group_name": f"hk_group_id bigint, group_name string, {_STAMP}",
    "s_group_private_status": f"hk_group_id bigint, is_private boolean, {_STAMP}",
    "s_dialog_info": (f"hk_message_id bigint, message_ts timestamp_ntz, message_from bigint, message_to bigint, "
                      f"{_STAMP}"),
    "s_admins": f"hk_user_id bigint, hk_group_id bigint, is_admin boolean, admin_from timestamp_ntz, {_STAMP}",
    "s_auth_history": (f"hk_user_id bigint, hk_group_id bigint, user_id_from bigint, event string, "
                       f"event_dt timestamp_ntz, {_STAMP}"),
}

# Satellites whose rows change: their first column is the key, current rows are kept apart from the history.
VERSIONED = ("s_user_chatinfo", "s_user_socdem", "s_group_name", "s_group_private_status", "s_dialog_info")


# ---------------------------------------------------------------- staging

def stage_table(spark: SparkSession, name: str, rows: DataFrame, staging_dir: str) -> dict:
    """Validate and stage one raw table; return its read, loaded and rejected counts.

    Passing rows are merged into the days they cover, laid out by day and
    key hash: a stored row stays unless the batch holds it too, so several
    increments of a day add up and a reload changes nothing.  Rows without a
    day share one folder.  Rejected rows are appended to
    ``quarantine/<name>``.  Raises if a mandatory column is absent or the
    written days do not hold exactly the merged rows.
    """
    mandatory, day_col, key_col = STAGING[name]
    absent = [c for c in mandatory + [day_col] if c not in rows.columns]
    if absent:
        raise DataQualityError(f"{name}: mandatory columns missing from the source: {absent}")
    bad = missing_values(rows, mandatory)
    # One pass for the counts and the loaded days (bounded by the calendar).
    counts = rows.agg(F.count(F.lit(1)).alias("read"), F.count_if(bad).alias("rejected"),
                      F.count_if(~bad & F.col(day_col).isNull()).alias("undated"),
                      F.collect_set(F.when(~bad, F.to_date(day_col))).alias("days")).first()
    passing = rows.where(~bad).withColumn("day", F.to_date(day_col))
    touched = F.col("day").isin(list(counts["days"])) | (F.lit(counts["undated"] > 0) & F.col("day").isNull())
    loaded = counts["read"] - counts["rejected"]
    target = f"{staging_dir}/{name}"
    # Checkpointed because the write replaces the files that these rows are read from.
    stored = read_appended(spark, target, passing.schema).where(touched)
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ROW_KEYS.get(name, rows.columns)]
    kept = stored.alias("s").join(passing.alias("b"), same, "left_anti").select(*passing.columns).checkpoint(eager=True)
    if loaded:
        spread = F.xxhash64(F.col(key_col))
        laid_out = cluster_by_partition(kept.unionByName(passing), ["day"], spread=spread).sortWithinPartitions("day", spread)
        write_partitions(laid_out, target, ["day"], cluster=False)
    if counts["rejected"]:
        append_rows(rows.where(bad).withColumn("rejected_reason", F.lit("mandatory value missing")),
                    f"{staging_dir}/quarantine/{name}")
    expected = loaded + kept.count()
    written = read_appended(spark, target, passing.schema).where(touched).count()
    if written != expected:
        raise DataQualityError(f"{name}: {expected} rows should be stored but {written} are")
    return {"table_name": name, "rows_read": counts["read"], "rows_loaded": loaded,
            "rows_rejected": counts["rejected"]}


def stage_social(spark: SparkSession, sources: dict[str, DataFrame], staging_dir: str) -> DataFrame:
    """Stage every supplied raw table; one report row per table."""
    report = [stage_table(spark, name, df, staging_dir) for name, df in sources.items()]
    return spark.createDataFrame(report, STAGING_REPORT_SCHEMA)


def read_staged(spark: SparkSession, staging_dir: str, name: str, like: DataFrame) -> DataFrame:
    """A staged table; empty, with the columns of ``like``, if no row has passed yet."""
    return read_appended(spark, f"{staging_dir}/{name}", like.schema)


def passing_rows(name: str, rows: DataFrame) -> DataFrame:
    """Rows of a raw table that staging would accept."""
    return rows.where(~missing_values(rows, STAGING[name][0]))


# ---------------------------------------------------------------- vault batches

def known_group_log(group_log: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log rows into those naming a registered group and those naming an unknown one."""
    unknown = check_references(group_log, groups, ["group_id"], ["id"])
    known = group_log.join(groups.select(F.col("id").alias("group_id")).distinct(), "group_id", "left_semi")
    return known, unknown


def batches(groups: DataFrame, group_log: DataFrame, dialogs: DataFrame,
            users: DataFrame | None = None) -> dict[str, tuple]:
    """Batch rows and their load rule for every vault table.

    Each value is ``(kind, batch, keys, attrs)``; kind is ``hub``, ``link``
    (insert-if-absent on ``keys``) or ``sat`` (append changes on ``keys``).
    """
    known_log, _ = known_group_log(group_log, groups)
    hk = hash_key
    out = {
        "h_groups": ("hub", hub_rows(groups, "id", "hk_group_id", "group_id", ["registration_dt"]), ["group_id"], []),
        "h_dialogs": ("hub", hub_rows(dialogs, "message_id", "hk_message_id", "message_id", ["message_ts"]),
                      ["message_id"], []),
        "l_user_message": ("link", link_rows(dialogs, {"hk_user_id": "message_from", "hk_message_id": "message_id"},
                                             "hk_l_user_message"), ["hk_user_id", "hk_message_id"], []),
        "l_admins": ("link", link_rows(groups, {"hk_user_id": "admin_id", "hk_group_id": "id"}, "hk_l_admin_id"),
                     ["hk_user_id", "hk_group_id"], []),
        "l_groups_dialogs": ("link", link_rows(dialogs, {"hk_message_id": "message_id", "hk_group_id": "message_group"},
                                               "hk_l_groups_dialogs"), ["hk_message_id", "hk_group_id"], []),
        "l_user_group_activity": ("link", link_rows(known_log, {"hk_user_id": "user_id", "hk_group_id": "group_id"},
                                                    "hk_l_user_group_activity"), ["hk_user_id", "hk_group_id"], []),
        "s_group_name": ("sat", groups.select(hk(F.col("id")).alias("hk_group_id"), "group_name"),
                         ["hk_group_id"], ["group_name"]),
        "s_group_private_status": ("sat", groups.select(hk(F.col("id")).alias("hk_group_id"), "is_private"),
                                   ["hk_group_id"], ["is_private"]),
        "s_dialog_info": ("sat", dialogs.select(hk(F.col("message_id")).alias("hk_message_id"), "message_ts",
                                                "message_from", "message_to"),
                          ["hk_message_id"], ["message_ts", "message_from", "message_to"]),
        "s_admins": ("link", groups.select(hk(F.col("admin_id")).alias("hk_user_id"), hk(F.col("id")).alias("hk_group_id"),
                                           F.lit(True).alias("is_admin"), F.col("registration_dt").alias("admin_from"))
                     .dropDuplicates(["hk_user_id", "hk_group_id"]), ["hk_user_id", "hk_group_id"], []),
        "s_auth_history": ("link", known_log.select(hk(F.col("user_id")).alias("hk_user_id"),
                                                    hk(F.col("group_id")).alias("hk_group_id"), "user_id_from", "event",
                                                    F.col("datetime").alias("event_dt")).distinct(),
                           ["hk_user_id", "hk_group_id", "user_id_from", "event", "event_dt"], []),
    }
    if users is not None:
        out["h_users"] = ("hub", hub_rows(users, "id", "hk_user_id", "user_id", ["registration_dt"]), ["user_id"], [])
        out["s_user_chatinfo"] = ("sat", users.select(hk(F.col("id")).alias("hk_user_id"), "chat_name"),
                                  ["hk_user_id"], ["chat_name"])
        out["s_user_socdem"] = ("sat", users.select(hk(F.col("id")).alias("hk_user_id"), "country",
                                                    F.col("age").cast("int").alias("age")),
                                ["hk_user_id"], ["country", "age"])
    return out


def load_vault_table(spark: SparkSession, vault_dir: str, name: str, rule: tuple, as_of,
                     load_src: str = LOAD_SRC) -> int:
    """Append one batch to a vault table by its rule; return the number of rows added.

    Hub loads first check the new keys for hash collisions and refuse to
    load (writing the offending keys to ``_collisions/<table>``) if any.
    """
    kind, batch, keys, attrs = rule
    if kind == "sat":
        return load_satellite(satellite(spark, vault_dir, name), batch, attrs, as_of, load_src)
    path = f"{vault_dir}/{name}"
    existing = read_appended(spark, path, VAULT_SCHEMAS[name])
    if kind == "hub":
        fresh = new_hub_rows(existing, batch, keys[0], as_of, load_src).cache()
        hk_col = existing.columns[0]
        clashes = hub_collisions(existing, fresh, hk_col, keys[0])
        if clashes.limit(1).count():
            clashes.write.mode("append").parquet(f"{vault_dir}/_collisions/{name}")
            fail_on_rows(clashes, f"{name}: hash key collision between distinct keys")
        added = fresh.count()
        if added:
            append_rows(fresh, path)
        fresh.unpersist()
        return added
    fresh = new_link_rows(existing, batch, keys, as_of, load_src)
    # Written in one pass; the added count comes from stored row counts,
    # which Parquet answers from file footers.
    before = existing.count()
    append_rows(fresh, path)
    return read_appended(spark, path, VAULT_SCHEMAS[name]).count() - before


def satellite(spark: SparkSession, vault_dir: str, name: str) -> KeyedTable:
    """A satellite's current rows; its change feed holds every version that was loaded."""
    fields = VAULT_SCHEMAS[name]
    return KeyedTable(spark, f"{vault_dir}/{name}", fields, [fields.split()[0]])


def load_satellite(table: KeyedTable, batch: DataFrame, attrs: list[str], as_of, load_src: str = LOAD_SRC) -> int:
    """Add a version for every key of ``batch`` that is new or has changed; return their number.

    The batch is compared with the current rows in its keys' buckets, so a
    load costs the same however long the history is.  A change that is not
    later than the key's current row is refused.
    """
    seen = table.last_load
    current = table.rows_of(batch)
    fresh = satellite_changes(current, batch, table.keys, attrs, as_of, load_src)
    if seen:
        not_earlier = current.where(F.col("load_dt") >= F.lit(as_of).cast("timestamp_ntz"))
        fail_on_rows(fresh.join(not_earlier, table.keys, "left_semi"),
                     f"{table.path}: changes must be loaded at a later time than {as_of}")
    table.merge(fresh, newer="load_dt")
    return table.changes(seen).count()


def load_vault(spark: SparkSession, vault_dir: str, groups: DataFrame, group_log: DataFrame, dialogs: DataFrame,
               users: DataFrame | None = None, as_of=None, tables: list[str] | None = None) -> DataFrame:
    """Load every (or the named) vault table from validated rows; report rows added and stored.

    Rows are stamped with ``as_of``, by default the current time in UTC.  Log rows naming unknown groups are appended to ``_rejected/group_log``.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rules = batches(groups, group_log, dialogs, users)
    names = tables or list(rules)
    if {"l_user_group_activity", "s_auth_history"} & set(names):
        _, unknown = known_group_log(group_log, groups)
        report_unknown_groups(unknown, vault_dir)
    report = []
    for name in names:
        added = load_vault_table(spark, vault_dir, name, rules[name], as_of)
        report.append({"table_name": name, "rows_added": added,
                       "rows_stored": read_vault(spark, vault_dir, name).count()})
    return spark.createDataFrame(report, "table_name string, rows_added bigint, rows_stored bigint")


def report_unknown_groups(unknown: DataFrame, vault_dir: str) -> None:
    """Keep the log rows that name unknown groups for follow-up, each reported once."""
    path = f"{vault_dir}/_rejected/group_log"
    reported = read_appended(unknown.sparkSession, path, unknown.schema)
    same = [F.col(f"u.{c}").eqNullSafe(F.col(f"r.{c}")) for c in unknown.columns]
    append_rows(unknown.alias("u").join(reported.alias("r"), same, "left_anti"), path)


def read_vault(spark: SparkSession, vault_dir: str, name: str) -> DataFrame:
    """All rows of a vault table; of a satellite, every version."""
    if name in VERSIONED:
        return satellite(spark, vault_dir, name).changes().select("new.*")
    return read_appended(spark, f"{vault_dir}/{name}", VAULT_SCHEMAS[name])


# ---------------------------------------------------------------- marts

def group_conversion(h_groups: DataFrame, s_auth_history: DataFrame, l_groups_dialogs: DataFrame,
                     l_user_message: DataFrame, oldest: int = 10) -> DataFrame:
    """For the ``oldest`` groups: distinct added users, distinct senders and their ratio.

    The chosen groups are a fixed-size list (the feature's top ``oldest``),
    broadcast to semi-join the log and message links.  A group with no
    ``add`` has no row; one without messages gets NULL sender count and
    ratio.  Senders need not be added users, so the ratio can exceed 1.
    """
    chosen = F.broadcast(h_groups.orderBy("registration_dt", "group_id").limit(oldest)
                         .select("hk_group_id", "group_id"))
    added = (s_auth_history.where(F.col("event") == "add").join(chosen, "hk_group_id")
             .groupBy("hk_group_id", "group_id")
             .agg(F.count_distinct("hk_user_id").alias("cnt_added_users")))
    senders = (l_groups_dialogs.join(chosen.select("hk_group_id"), "hk_group_id", "left_semi")
               .join(l_user_message.select("hk_message_id", "hk_user_id"), "hk_message_id")
               .groupBy("hk_group_id").agg(F.count_distinct("hk_user_id").alias("cnt_users_in_group_with_messages")))
    return (added.join(senders, "hk_group_id", "left")
            .select("group_id", "cnt_added_users", "cnt_users_in_group_with_messages",
                    (F.col("cnt_users_in_group_with_messages") / F.col("cnt_added_users")).cast("double")
                    .alias("group_conversion"))
            .orderBy(F.col("group_conversion").desc_nulls_last(), "group_id"))


def audience_profile(groups: DataFrame, group_log: DataFrame, users: DataFrame) -> DataFrame:
    """Current members of every registered group by country: ``group_id, country, members, avg_age``.

    A user's latest log rows in a group decide: any ``leave`` among them ends
    the membership.  Country names are compared without case and outer
    spaces; members whose country is unknown form a row of their own.
    """
    known, _ = known_group_log(group_log, groups)
    left = F.coalesce(F.col("event") == "leave", F.lit(False)).alias("left")
    members = (known.groupBy("group_id", "user_id").agg(F.max(F.struct("datetime", left)).alias("last"))
               .where(~F.col("last.left")))
    people = users.select(F.col("id").alias("user_id"), F.lower(F.trim("country")).alias("country"), "age")
    return (members.join(people, "user_id", "left").groupBy("group_id", "country")
            .agg(F.count(F.lit(1)).alias("members"), F.avg("age").alias("avg_age")))


# ---------------------------------------------------------------- jobs
#
# Each job reads the raw tables below ``base_dir``, writes below a fresh run
# folder when no output folder is given, and returns what it produced.

def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {"groups": read_table(spark, base_dir, "social_groups"),
            "group_log": read_table(spark, base_dir, "group_log"),
            "dialogs": read_table(spark, base_dir, "dialogs"),
            "users": read_table(spark, base_dir, "social_users")}


def _vault_job(spark: SparkSession, base_dir: str, out_dir: str | None, tables: list[str], as_of) -> str:
    ensure_job_conf(spark)
    out = out_dir or new_run_dir(spark, "social_vault")
    raw = _raw(spark, base_dir)
    load_vault(spark, out, passing_rows("groups", raw["groups"]), passing_rows("group_log", raw["group_log"]),
               passing_rows("dialogs", raw["dialogs"]), passing_rows("users", raw["users"]), as_of=as_of, tables=tables)
    return out


def vault_table_job(name: str):
    """A job that loads one vault table from the raw tables and returns the stored table."""
    def job(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=VAULT_AS_OF) -> DataFrame:
        return read_vault(spark, _vault_job(spark, base_dir, out_dir, [name], as_of), name)
    job.__name__ = f"{name}_job"
    job.__doc__ = f"Load the vault table ``{name}`` from the raw social tables and return it."
    return job


social_hub_groups_job = vault_table_job("h_groups")
social_hub_dialogs_job = vault_table_job("h_dialogs")
link_user_message_job = vault_table_job("l_user_message")
link_admins_job = vault_table_job("l_admins")
link_groups_dialogs_job = vault_table_job("l_groups_dialogs")
link_user_group_activity_job = vault_table_job("l_user_group_activity")
sat_auth_history_job = vault_table_job("s_auth_history")
sat_group_name_job = vault_table_job("s_group_name")
sat_group_private_status_job = vault_table_job("s_group_private_status")
sat_dialog_info_job = vault_table_job("s_dialog_info")
sat_admins_job = vault_table_job("s_admins")


def social_staging_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the raw groups, membership log and messages; one report row per table."""
    ensure_job_conf(spark)
    out = out_dir or new_run_dir(spark, "social_staging")
    raw = _raw(spark, base_dir)
    return stage_social(spark, {name: raw[name] for name in ("groups", "group_log", "dialogs")}, f"{out}/staging")


def social_vault_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=VAULT_AS_OF) -> DataFrame:
    """Stage all raw social tables and load the whole vault from them; one report row per table."""
    ensure_job_conf(spark)
    return stage_and_load(spark, _raw(spark, base_dir), out_dir or new_run_dir(spark, "social_vault"), as_of)


def social_users_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=VAULT_AS_OF) -> DataFrame:
    """Load the user hub with its chat-name and socio-demographic satellites; return each user with the latest of both."""
    tables = ["h_users", "s_user_chatinfo", "s_user_socdem"]
    out = _vault_job(spark, base_dir, out_dir, tables, as_of)
    hub, chat, socdem = [read_vault(spark, out, t) for t in tables]
    return (hub.join(first_per(chat.drop("load_src"), ["hk_user_id"], ["load_dt"], latest=True).drop("load_dt"), "hk_user_id", "left")
            .join(first_per(socdem.drop("load_src"), ["hk_user_id"], ["load_dt"], latest=True).drop("load_dt"), "hk_user_id", "left")
            .select("hk_user_id", "user_id", "registration_dt", "chat_name", "country", "age", "load_dt", "load_src"))


def group_audience_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current members of every community by country, with their mean age."""
    ensure_job_conf(spark)
    raw = _raw(spark, base_dir)
    return audience_profile(raw["groups"], raw["group_log"], raw["users"])


def group_log_reference_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership log rows naming a group missing from the register."""
    raw = _raw(spark, base_dir)
    return check_references(raw["group_log"], raw["groups"], ["group_id"], ["id"])


def group_conversion_job(spark: SparkSession, base_dir: str, oldest: int = 10) -> DataFrame:
    """Conversion of the oldest groups, from vault rows of these groups alone: nothing else is hashed or written."""
    ensure_job_conf(spark)
    raw = {name: passing_rows(name, df) for name, df in _raw(spark, base_dir).items()}
    ids = (raw["groups"].groupBy("id").agg(F.min("registration_dt").alias("since")).orderBy("since", "id")
           .limit(oldest).select("id"))
    groups = raw["groups"].join(ids, "id", "left_semi")
    log = raw["group_log"].join(ids, F.col("group_id") == F.col("id"), "left_semi")
    dialogs = raw["dialogs"].join(ids, F.col("message_group") == F.col("id"), "left_semi")
    rules = batches(groups, log, dialogs)
    return group_conversion(*[rules[name][1] for name in ("h_groups", "s_auth_history", "l_groups_dialogs", "l_user_message")],
                            oldest=oldest)


def stage_and_load(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str, as_of=None) -> DataFrame:
    """Full run: stage the raw tables, then load the vault from staging; one report row per table."""
    staging = stage_social(spark, sources, f"{out_dir}/staging").withColumn("layer", F.lit("staging"))
    staged = {name: read_staged(spark, f"{out_dir}/staging", name, df) for name, df in sources.items()}
    vault = load_vault(spark, f"{out_dir}/vault", staged["groups"], staged["group_log"], staged["dialogs"],
                       staged.get("users"), as_of=as_of)
    return (staging.select("layer", "table_name", F.col("rows_loaded").alias("rows_added"),
                           F.col("rows_loaded").alias("rows_stored"))
            .unionByName(vault.withColumn("layer", F.lit("vault")).select("layer", "table_name", "rows_added",
                                                                           "rows_stored")))


# ---------------------------------------------------------------- DuckDB statements
#
# What each vault table holds after one load of the raw tables at
# ``VAULT_AS_OF``, written directly over ``social_groups``, ``group_log`` and
# ``dialogs``.

def _hk_sql(expr: str) -> str:
    return f"CAST(('0x' || substr(md5(CAST({expr} AS VARCHAR)), 1, 15)) AS BIGINT)"


def _link_sql(a: str, b: str) -> str:
    return _hk_sql(f"concat_ws('|', CAST({_hk_sql(a)} AS VARCHAR), CAST({_hk_sql(b)} AS VARCHAR))")


_STAMP_SQL = f"TIMESTAMP '{VAULT_AS_OF}' AS load_dt, '{LOAD_SRC}' AS load_src"
_KNOWN_LOG_SQL = "(SELECT * FROM group_log WHERE group_id IN (SELECT id FROM social_groups))"

SOCIAL_HUB_GROUPS_SQL = f"""
SELECT {_hk_sql('id')} AS hk_group_id, id AS group_id, min(registration_dt) AS registration_dt, {_STAMP_SQL}
FROM social_groups GROUP BY id
"""

SOCIAL_HUB_DIALOGS_SQL = f"""
SELECT {_hk_sql('message_id')} AS hk_message_id, message_id, min(message_ts) AS message_ts, {_STAMP_SQL}
FROM dialogs GROUP BY message_id
"""

LINK_USER_MESSAGE_SQL = f"""
SELECT {_link_sql('message_from', 'message_id')} AS hk_l_user_message, {_hk_sql('message_from')} AS hk_user_id,
       {_hk_sql('message_id')} AS hk_message_id, {_STAMP_SQL}
FROM (SELECT DISTINCT message_from, message_id FROM dialogs)
"""

LINK_ADMINS_SQL = f"""
SELECT {_link_sql('admin_id', 'id')} AS hk_l_admin_id, {_hk_sql('admin_id')} AS hk_user_id,
       {_hk_sql('id')} AS hk_group_id, {_STAMP_SQL}
FROM (SELECT DISTINCT admin_id, id FROM social_groups)
"""

LINK_GROUPS_DIALOGS_SQL = f"""
SELECT {_link_sql('message_id', 'message_group')} AS hk_l_groups_dialogs, {_hk_sql('message_id')} AS hk_message_id,
       {_hk_sql('message_group')} AS hk_group_id, {_STAMP_SQL}
FROM (SELECT DISTINCT message_id, message_group FROM dialogs WHERE message_group IS NOT NULL)
"""

LINK_USER_GROUP_ACTIVITY_SQL = f"""
SELECT {_link_sql('user_id', 'group_id')} AS hk_l_user_group_activity, {_hk_sql('user_id')} AS hk_user_id,
       {_hk_sql('group_id')} AS hk_group_id, {_STAMP_SQL}
FROM (SELECT DISTINCT user_id, group_id FROM {_KNOWN_LOG_SQL})
"""

SAT_AUTH_HISTORY_SQL = f"""
SELECT {_hk_sql('user_id')} AS hk_user_id, {_hk_sql('group_id')} AS hk_group_id, user_id_from, event,
       datetime AS event_dt, {_STAMP_SQL}
FROM (SELECT DISTINCT user_id, group_id, user_id_from, event, datetime FROM {_KNOWN_LOG_SQL})
"""

SAT_GROUP_NAME_SQL = f"""
SELECT {_hk_sql('id')} AS hk_group_id, min(group_name) AS group_name, {_STAMP_SQL} FROM social_groups GROUP BY id
"""

SAT_GROUP_PRIVATE_STATUS_SQL = f"""
SELECT {_hk_sql('id')} AS hk_group_id, min(is_private) AS is_private, {_STAMP_SQL} FROM social_groups GROUP BY id
"""

SAT_DIALOG_INFO_SQL = f"""
SELECT {_hk_sql('message_id')} AS hk_message_id, message_ts, message_from, message_to, {_STAMP_SQL} FROM dialogs
"""

SAT_ADMINS_SQL = f"""
SELECT {_hk_sql('admin_id')} AS hk_user_id, {_hk_sql('id')} AS hk_group_id, true AS is_admin,
       registration_dt AS admin_from, {_STAMP_SQL}
FROM social_groups
"""

GROUP_CONVERSION_SQL = """
WITH chosen AS (SELECT id FROM social_groups ORDER BY registration_dt, id LIMIT 10),
added AS (SELECT group_id, count(DISTINCT user_id) AS cnt_added_users FROM group_log
          WHERE event = 'add' AND group_id IN (SELECT id FROM chosen) GROUP BY group_id),
senders AS (SELECT message_group AS group_id, count(DISTINCT message_from) AS cnt_users_in_group_with_messages
            FROM dialogs WHERE message_group IN (SELECT id FROM chosen) GROUP BY message_group)
SELECT a.group_id, a.cnt_added_users, s.cnt_users_in_group_with_messages,
       CAST(s.cnt_users_in_group_with_messages AS DOUBLE) / a.cnt_added_users AS group_conversion
FROM added a LEFT JOIN senders s USING (group_id)
"""

SOCIAL_USERS_SQL = f"""
SELECT {_hk_sql('id')} AS hk_user_id, id AS user_id, registration_dt, chat_name, country, CAST(age AS INTEGER) AS age, {_STAMP_SQL}
FROM social_users
"""

GROUP_AUDIENCE_PROFILE_SQL = """
WITH last AS (
  SELECT group_id, user_id, event FROM group_log WHERE group_id IN (SELECT id FROM social_groups)
  QUALIFY datetime = max(datetime) OVER (PARTITION BY group_id, user_id)),
member AS (SELECT group_id, user_id FROM last GROUP BY ALL HAVING NOT bool_or(event = 'leave'))
SELECT group_id, lower(trim(country)) AS country, count(*) AS members, avg(age) AS avg_age
FROM member LEFT JOIN social_users ON id = user_id GROUP BY ALL
"""

GROUP_LOG_REFERENCE_CHECK_SQL = """
SELECT * FROM group_log g
WHERE g.group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM social_groups s WHERE s.id = g.group_id)
"""

SOCIAL_STAGING_LOAD_SQL = """
SELECT 'groups' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (id IS NULL OR admin_id IS NULL OR group_name IS NULL OR registration_dt IS NULL
                                  OR is_private IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE id IS NULL OR admin_id IS NULL OR group_name IS NULL OR registration_dt IS NULL
                              OR is_private IS NULL) AS rows_rejected
FROM social_groups
UNION ALL
SELECT 'group_log', count(*),
       count(*) FILTER (WHERE NOT (group_id IS NULL OR user_id IS NULL OR event IS NULL OR datetime IS NULL)),
       count(*) FILTER (WHERE group_id IS NULL OR user_id IS NULL OR event IS NULL OR datetime IS NULL)
FROM group_log
UNION ALL
SELECT 'dialogs', count(*),
       count(*) FILTER (WHERE NOT (message_id IS NULL OR message_ts IS NULL OR message_from IS NULL
                                   OR message_to IS NULL)),
       count(*) FILTER (WHERE message_id IS NULL OR message_ts IS NULL OR message_from IS NULL OR message_to IS NULL)
FROM dialogs
"""


# ---------------------------------------------------------------- key collisions

def hub_key_collisions(groups: DataFrame, group_log: DataFrame, dialogs: DataFrame,
                       users: DataFrame | None = None) -> DataFrame:
    """Vault hash keys that stand for more than one business key, per hub: ``hub, hash_key, business_key``.

    Every id that can become a hub key (groups, messages, and users as
    senders, recipients, members, inviters and admins) is hashed once; a
    group-by on (hub, hash) finds shared keys.  Normally empty; a row means
    two entities would merge in the vault.
    """
    ids = [("h_groups", groups.select(F.col("id").alias("k"))),
           ("h_dialogs", dialogs.select(F.col("message_id").alias("k"))),
           ("h_users", dialogs.select(F.col("message_from").alias("k"))),
           ("h_users", dialogs.select(F.col("message_to").alias("k"))),
           ("h_users", group_log.select(F.col("user_id").alias("k"))),
           ("h_users", group_log.select(F.col("user_id_from").alias("k"))),
           ("h_users", groups.select(F.col("admin_id").alias("k")))]
    if users is not None:
        ids.append(("h_users", users.select(F.col("id").alias("k"))))
    keyed = None
    for hub, df in ids:
        part = df.where(F.col("k").isNotNull()).select(F.lit(hub).alias("hub"), "k")
        keyed = part if keyed is None else keyed.unionByName(part)
    distinct_keys = keyed.distinct().withColumn("hash_key", hash_key(F.col("k")))
    shared = distinct_keys.groupBy("hub", "hash_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return distinct_keys.join(shared.select("hub", "hash_key"), ["hub", "hash_key"]) \
        .select("hub", "hash_key", F.col("k").alias("business_key"))


def social_hub_key_collisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash-key collisions over every id of the raw social tables."""
    raw = _raw(spark, base_dir)
    return hub_key_collisions(raw["groups"], raw["group_log"], raw["dialogs"], raw["users"])


SOCIAL_HUB_KEY_COLLISIONS_SQL = f"""
WITH ids AS (
  SELECT 'h_groups' AS hub, id AS k FROM social_groups
  UNION SELECT 'h_dialogs', message_id FROM dialogs
  UNION SELECT 'h_users', message_from FROM dialogs
  UNION SELECT 'h_users', message_to FROM dialogs
  UNION SELECT 'h_users', user_id FROM group_log
  UNION SELECT 'h_users', user_id_from FROM group_log
  UNION SELECT 'h_users', admin_id FROM social_groups
  UNION SELECT 'h_users', id FROM social_users),
h AS (SELECT hub, k, {_hk_sql('k')} AS hash_key FROM ids WHERE k IS NOT NULL)
SELECT hub, hash_key, k AS business_key FROM h
WHERE (hub, hash_key) IN (SELECT hub, hash_key FROM h GROUP BY hub, hash_key HAVING count(*) > 1)
"""
