"""Shipping: normalise the raw shipment state log into dimensions and a shipping mart.

The raw log has one row per state change of a shipment, with the
shipment's attributes repeated on every row.  The load produces

* dimensions with stable ids: country rates, vendor agreements, transfer types;
* ``shipping_info`` (attributes and dimension keys per shipment) and
  ``shipping_status`` (latest status and state, start and end times);
* the shipping mart: durations, delay flags, VAT and profit per shipment.

Every per-shipment value comes out of one group-by over the log, so the log
is shuffled once by ``shippingid``; map-side partial aggregation keeps
repeated rows cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.functions.scalar import split_field, whole_days
from marthouse.operators.windows import latest_rows
from marthouse.session import ensure_job_conf, new_run_dir
from marthouse.sinks.tables import assign_keys, read_or_empty, replace_table
from marthouse.sources.tables import read_table

MART_COLUMNS = ["shipping_id", "vendor_id", "transfer_type", "payment_amount", "full_day_at_shipping",
                "is_delay", "is_shipping_finish", "delay_day_at_shipping", "vat", "profit"]
BOOKED, RECEIVED, FINISHED = "booked", "recieved", "finished"


def latest_states(log: DataFrame) -> DataFrame:
    """Every log row at its shipment's latest ``state_datetime`` (ties all kept)."""
    return latest_rows(log.select("id", "shippingid", "state", "status", "state_datetime"),
                       ["shippingid"], "state_datetime").select(
        "id", "shippingid", "state", "status", "state_datetime")


def parse_agreement(text) -> list:
    """``agreement_id:number:rate:commission`` into typed fields (NULL past the end)."""
    return [split_field(text, ":", 1).try_cast("bigint").alias("agreement_id"),
            split_field(text, ":", 2).alias("agreement_number"),
            split_field(text, ":", 3).try_cast("decimal(14,2)").alias("agreement_rate"),
            split_field(text, ":", 4).try_cast("decimal(14,2)").alias("agreement_commission")]


def agreements(log: DataFrame) -> DataFrame:
    """Distinct parsed vendor agreements (NULLs compare equal, so a malformed copy is its own row)."""
    return log.select(*parse_agreement(F.col("vendor_agreement_description"))).distinct()


def transfers(log: DataFrame) -> DataFrame:
    """Distinct transfer type, model and rate."""
    t = F.col("shipping_transfer_description")
    return log.select(split_field(t, ":", 1).alias("transfer_type"), split_field(t, ":", 2).alias("transfer_model"),
                      F.col("shipping_transfer_rate")).distinct()


def country_rates(log: DataFrame) -> DataFrame:
    """Distinct country and base rate."""
    return log.select("shipping_country", "shipping_country_base_rate").distinct()


def shipment_facts(log: DataFrame) -> DataFrame:
    """Per shipment: maxima of its attributes, start, end and the latest status (one aggregate)."""
    state, ts = F.col("state"), F.col("state_datetime")
    return log.groupBy(F.col("shippingid").alias("shipping_id")).agg(
        F.max("vendorid").alias("vendor_id"),
        F.max("payment_amount").alias("payment_amount"),
        F.max("shipping_plan_datetime").alias("plan_ts"),
        F.max("shipping_country").alias("shipping_country"),
        F.max("shipping_country_base_rate").alias("base_rate"),
        F.max("vendor_agreement_description").alias("agreement_text"),
        F.max("shipping_transfer_description").alias("transfer_text"),
        F.max("shipping_transfer_rate").alias("transfer_rate"),
        F.min(F.when(state == BOOKED, ts)).alias("start_ts"),
        F.max(F.when(state == RECEIVED, ts)).alias("end_ts"),
        F.max(F.struct(ts.alias("ts"), F.col("id").alias("id"), F.col("status").alias("status"),
                       state.alias("state"))).alias("_last"),
    ).withColumn("status", F.col("_last.status")).withColumn("state", F.col("_last.state")).drop("_last")


def shipping_mart(facts: DataFrame) -> DataFrame:
    """Durations, delay flags, VAT and profit per shipment."""
    agreement = parse_agreement(F.col("agreement_text"))
    f = facts.select("*", *agreement)
    is_delay = F.when(F.col("end_ts") > F.col("plan_ts"), 1).otherwise(0)
    pay = F.col("payment_amount")
    return f.select(
        "shipping_id", "vendor_id",
        split_field(F.col("transfer_text"), ":", 1).alias("transfer_type"),
        pay.alias("payment_amount"),
        whole_days("start_ts", "end_ts").cast("bigint").alias("full_day_at_shipping"),
        is_delay.cast("int").alias("is_delay"),
        F.when(F.col("status") == FINISHED, 1).otherwise(0).cast("int").alias("is_shipping_finish"),
        F.when(is_delay == 1, whole_days("plan_ts", "end_ts")).cast("bigint").alias("delay_day_at_shipping"),
        (pay * (F.col("base_rate") + F.col("agreement_rate") + F.col("transfer_rate"))).cast("decimal(24,5)").alias("vat"),
        (pay * F.col("agreement_commission")).cast("decimal(24,5)").alias("profit"),
    )


def _natural_key(*cols) -> F.Column:
    return F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))


def _dimension(spark: SparkSession, rows: DataFrame, key_cols: list[str], dim_dir: str, schema: str) -> DataFrame:
    """Distinct rows with stable ids: known rows keep theirs, new rows get the next ones."""
    existing = read_or_empty(spark, dim_dir, schema)
    keyed_rows = rows.withColumn("natural_key", _natural_key(*key_cols))
    mapping = assign_keys(existing.select(_natural_key(*key_cols).alias("natural_key"), "id"),
                          keyed_rows.select("natural_key"))
    fresh = keyed_rows.join(mapping, "natural_key").join(
        existing.select(_natural_key(*key_cols).alias("natural_key")), "natural_key", "left_anti")
    return replace_table(existing.unionByName(fresh.select(*existing.columns)), dim_dir)


def load_shipping(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Write dimensions, per-shipment info and status, and the mart; return the mart.

    Reruns over the same folder give identical tables: dimension ids are
    stable and the other tables are recomputed whole from the log.
    """
    ensure_job_conf(spark)
    rates = _dimension(spark, country_rates(log), ["shipping_country", "shipping_country_base_rate"],
                       f"{out_dir}/shipping_country_rates",
                       "id bigint, shipping_country string, shipping_country_base_rate decimal(14,2)")
    agr = _dimension(spark, agreements(log),
                     ["agreement_id", "agreement_number", "agreement_rate", "agreement_commission"],
                     f"{out_dir}/shipping_agreement",
                     "id bigint, agreement_id bigint, agreement_number string, agreement_rate decimal(14,2), "
                     "agreement_commission decimal(14,2)")
    trn = _dimension(spark, transfers(log), ["transfer_type", "transfer_model", "shipping_transfer_rate"],
                     f"{out_dir}/shipping_transfer",
                     "id bigint, transfer_type string, transfer_model string, shipping_transfer_rate decimal(14,3)")
    facts = shipment_facts(log).checkpoint(eager=True)
    t = F.col("transfer_text")
    parsed = facts.select(
        "shipping_id", "vendor_id", "payment_amount", "plan_ts", "shipping_country",
        F.col("base_rate").alias("shipping_country_base_rate"), *parse_agreement(F.col("agreement_text")),
        split_field(t, ":", 1).alias("transfer_type"), split_field(t, ":", 2).alias("transfer_model"),
        F.col("transfer_rate").alias("shipping_transfer_rate"))
    # Dimension rows are joined on the same NULL-safe natural key that gave them their ids.
    dims = [(rates, ["shipping_country", "shipping_country_base_rate"], "shipping_country_rate_id"),
            (agr, ["agreement_id", "agreement_number", "agreement_rate", "agreement_commission"], "agreement_key"),
            (trn, ["transfer_type", "transfer_model", "shipping_transfer_rate"], "transfer_type_id")]
    info = parsed
    for dim, cols, id_name in dims:
        lookup = dim.select(_natural_key(*cols).alias(f"_nk_{id_name}"), F.col("id").alias(id_name))
        info = info.withColumn(f"_nk_{id_name}", _natural_key(*cols)).join(lookup, f"_nk_{id_name}", "left")
    info = info.select("shipping_id", "vendor_id", "payment_amount", F.col("plan_ts").alias("shipping_plan_datetime"),
                       "shipping_country_rate_id", "agreement_key", "transfer_type_id")
    replace_table(info, f"{out_dir}/shipping_info")
    status = facts.select("shipping_id", "status", "state", F.col("start_ts").alias("shipping_start_fact_datetime"),
                          F.col("end_ts").alias("shipping_end_fact_datetime"))
    replace_table(status, f"{out_dir}/shipping_status")
    return replace_table(shipping_mart(facts).select(*MART_COLUMNS), f"{out_dir}/shipping_datamart")


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shipping_log")


def shipping_mart_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    ensure_job_conf(spark)
    return load_shipping(spark, _log(spark, base_dir), out_dir or new_run_dir(spark, "shipping"))


def shipment_latest_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_job_conf(spark)
    return latest_states(_log(spark, base_dir))


def shipping_agreements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_job_conf(spark)
    return agreements(_log(spark, base_dir))
