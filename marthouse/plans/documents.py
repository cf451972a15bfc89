"""Typed views of the raw documents landed from the order system and delivery API.

Raw rows are ``object_id, collection, update_ts, object_value`` with the
document as JSON text.  Each JSON column is parsed once with ``from_json``
against a declared schema; numbers are read as text and cast, so money
stays exact and unreadable values become NULL instead of failing a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marthouse.functions.scalar import parse_ts
from marthouse.sources.tables import latest_versions

# Exact decimal type used for money parsed from JSON before output rounding.
MONEY_EXACT = "decimal(24,8)"

USER_DOC = "struct<_id:string,name:string,login:string,update_ts:string>"
RESTAURANT_DOC = ("struct<_id:string,name:string,update_ts:string,"
                  "menu:array<struct<_id:string,name:string,price:string,category:string>>>")
COURIER_DOC = "struct<_id:string,name:string>"
ORDER_DOC = ("struct<_id:string,date:string,update_ts:string,final_status:string,"
             "restaurant:struct<id:string>,user:struct<id:string>,"
             "order_items:array<struct<id:string,name:string,price:string,quantity:string>>,"
             "cost:string,payment:string,bonus_payment:string,bonus_grant:string,"
             "statuses:array<struct<status:string,dttm:string>>>")
DELIVERY_FIELDS = ["delivery_id", "order_id", "courier_id", "address", "order_ts", "delivery_ts",
                   "rate", "sum", "tip_sum"]
DELIVERY_DOC = "struct<" + ",".join(f"`{f}`:string" for f in DELIVERY_FIELDS) + ">"
BONUS_EVENT = ("struct<user_id:string,order_id:string,order_date:string,"
               "product_payments:array<struct<product_id:string,product_name:string,price:string,"
               "quantity:string,product_cost:string,bonus_payment:string,bonus_grant:string>>>")


def collection(source_docs: DataFrame, name: str) -> DataFrame:
    return source_docs.where(F.col("collection") == F.lit(name))


def current_docs(source_docs: DataFrame, name: str) -> DataFrame:
    """Latest version (greatest ``update_ts``) of every document of a collection."""
    return latest_versions(collection(source_docs, name).select("object_id", "update_ts", "object_value"))


def parsed(df: DataFrame, schema: str, col: str = "object_value", out: str = "doc") -> DataFrame:
    return df.withColumn(out, F.from_json(F.col(col), schema))


def current_users(source_docs: DataFrame) -> DataFrame:
    d = parsed(current_docs(source_docs, "users"), USER_DOC)
    return d.select(F.col("doc._id").alias("user_id"), F.col("doc.name").alias("user_name"),
                    F.col("doc.login").alias("user_login"), "update_ts")


def current_restaurants(source_docs: DataFrame) -> DataFrame:
    d = parsed(current_docs(source_docs, "restaurants"), RESTAURANT_DOC)
    return d.select(F.col("doc._id").alias("restaurant_id"), F.col("doc.name").alias("restaurant_name"),
                    F.col("doc.menu").alias("menu"), "update_ts")


def current_couriers(source_docs: DataFrame) -> DataFrame:
    d = parsed(current_docs(source_docs, "couriers"), COURIER_DOC)
    return d.select(F.col("doc._id").alias("courier_id"), F.col("doc.name").alias("courier_name"), "update_ts")


def order_rows(orders_raw: DataFrame) -> DataFrame:
    """Typed order documents (one row per raw row given)."""
    d = parsed(orders_raw, ORDER_DOC)
    return d.select(
        "object_id", "update_ts",
        F.col("doc._id").alias("order_id"),
        parse_ts("doc.date").alias("order_ts"),
        F.col("doc.final_status").alias("final_status"),
        F.col("doc.restaurant.id").alias("restaurant_id"),
        F.col("doc.user.id").alias("user_id"),
        F.col("doc.order_items").alias("order_items"),
        F.col("doc.cost").try_cast(MONEY_EXACT).alias("cost"),
        F.col("doc.payment").try_cast(MONEY_EXACT).alias("payment"),
    )


def current_orders(source_docs: DataFrame) -> DataFrame:
    return order_rows(current_docs(source_docs, "orders"))


def delivery_fields(deliveries_raw: DataFrame) -> DataFrame:
    """Delivery documents with every field as raw text and as its typed value."""
    d = parsed(deliveries_raw, DELIVERY_DOC)
    typed = {
        "delivery_id": F.col("doc.delivery_id"),
        "order_id": F.col("doc.order_id"),
        "courier_id": F.col("doc.courier_id"),
        "address": F.col("doc.address"),
        "order_ts": parse_ts("doc.order_ts"),
        "delivery_ts": parse_ts("doc.delivery_ts"),
        "rate": F.col("doc.rate").try_cast("int"),
        "sum": F.col("doc.sum").try_cast("decimal(14,2)"),
        "tip_sum": F.col("doc.tip_sum").try_cast("decimal(14,2)"),
    }
    return d.select("object_id", "update_ts", "object_value",
                    *[F.col(f"doc.`{f}`").alias(f"raw_{f}") for f in DELIVERY_FIELDS],
                    *[expr.alias(f) for f, expr in typed.items()])


def delivery_schema_failures(fields: DataFrame) -> DataFrame:
    """``object_id, update_ts, field`` for every field absent, JSON null or unreadable."""
    checks = F.array(*[
        F.when(F.col(f).isNull(), F.lit(f)) for f in DELIVERY_FIELDS])
    return (fields.select("object_id", "update_ts", F.explode(checks).alias("field"))
            .where(F.col("field").isNotNull()))


def delivery_rules() -> dict:
    """Range rules on delivery values; a NULL operand passes (it is a schema failure).

    Rating from 1 to 5, amount above 0, tip at least 0.
    """
    return {
        "rate_range": (F.col("rate") >= 1) & (F.col("rate") <= 5),
        "sum_positive": F.col("sum") > 0,
        "tip_non_negative": F.col("tip_sum") >= 0,
    }


def delivery_rule_failures(fields: DataFrame, rules: dict | None = None) -> DataFrame:
    """``object_id, update_ts, rule`` for every broken rule, all rules in one pass."""
    rules = rules or delivery_rules()
    broken = F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules.items()])
    return (fields.select("object_id", "update_ts", F.explode(broken).alias("rule"))
            .where(F.col("rule").isNotNull()))


def split_deliveries(fields: DataFrame):
    """Accepted typed deliveries and rejected rows with the failed rule.

    Rejected: any field missing, NULL or unreadable; rate outside 1..5; sum <= 0.
    """
    rules = [(f"missing_{f}", F.col(f).isNull()) for f in DELIVERY_FIELDS]
    rules += [("rate_range", ~((F.col("rate") >= 1) & (F.col("rate") <= 5))),
              ("sum_positive", F.col("sum") <= 0)]
    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    tagged = fields.withColumn("_failed", failed)
    accepted = tagged.where(F.size("_failed") == 0).select(*DELIVERY_FIELDS)
    rejected = (tagged.where(F.size("_failed") > 0)
                .select("object_id", "update_ts", "object_value", F.explode("_failed").alias("failed_rule")))
    return accepted, rejected


def current_deliveries(source_docs: DataFrame) -> DataFrame:
    return delivery_fields(current_docs(source_docs, "deliveries"))


def bonus_sales(outbox: DataFrame) -> DataFrame:
    """One row per item of each ``bonus_transaction`` event (every outbox id counts)."""
    ev = (outbox.where(F.col("event_type") == F.lit("bonus_transaction"))
          .select(F.col("id").alias("event_id"), F.from_json("event_value", BONUS_EVENT).alias("e")))
    items = ev.select("event_id", F.col("e.order_id").alias("order_id"),
                      F.posexplode("e.product_payments").alias("item_position", "p"))
    return items.select(
        "event_id", F.col("item_position").cast("int").alias("item_position"), "order_id",
        F.col("p.product_id").alias("product_id"),
        F.col("p.quantity").try_cast("int").alias("quantity"),
        F.col("p.price").try_cast(MONEY_EXACT).alias("price"),
        F.col("p.bonus_payment").try_cast(MONEY_EXACT).alias("bonus_payment"),
        F.col("p.bonus_grant").try_cast(MONEY_EXACT).alias("bonus_grant"),
    )
