"""Taking in new customers and new orders, each checked as a whole batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.cleaning import ORDER_STATUSES, norm_status
from orderflow.functions.crypto import encrypt_text
from orderflow.operators.appends import check_new_lines
from orderflow.operators.pricing import line_totals
from orderflow.operators.requests import first_failing, trim_ids

LONGEST_TEXT = 50


def _too_long(*columns: str) -> Column:
    return reduce(Column.__or__, [F.coalesce(F.length(c) > LONGEST_TEXT, F.lit(False)) for c in columns])


def _one_per_key(batch: DataFrame, key: str, existing: DataFrame) -> DataFrame:
    """One row per key of a batch; ``_taken`` tells if the key exists already or has several distinct rows."""
    row = F.struct(*batch.columns)
    one = batch.groupBy(key).agg(F.min(row).alias("_row"), F.max(row).alias("_other"))
    known = existing.select(F.rtrim(key).alias(key), F.lit(True).alias("_known")).distinct()
    return (one.join(known, key, "left")
            .select("_row.*", (F.col("_known").isNotNull() | (F.col("_row") != F.col("_other"))).alias("_taken")))


def check_new_customers(batch: DataFrame, customers: DataFrame, key: bytes) -> DataFrame:
    """One verdict per user_id of a batch of sign-ups, with the columns of ``customers``.

    Passwords come out encrypted, whether the row is accepted or not.
    """
    one = _one_per_key(trim_ids(batch, "user_id"), "user_id", customers)
    missing = F.col("password").isNull() | F.col("first_name").isNull() | F.col("last_name").isNull()
    reason = first_failing(("duplicate_key", F.col("_taken")), ("missing_value", missing),
                           ("too_long", _too_long("user_id", "email", "first_name", "last_name", "address", "phone")))
    return (one.withColumns({"reason": reason, "password": encrypt_text(F.col("password"), key)}).drop("_taken")
            .withColumn("accepted", F.col("reason").isNull()))


def check_new_orders(batch: DataFrame, orders: DataFrame, cards: DataFrame) -> DataFrame:
    """One verdict per order_id of a batch of new orders, with the columns of ``orders``."""
    one = _one_per_key(trim_ids(batch, "order_id", "user_id", "card_id"), "order_id", orders)
    owned = cards.select(F.rtrim("card_id").alias("card_id"), F.rtrim("owner_id").alias("user_id"), F.lit(True).alias("_owned")).distinct()
    reason = first_failing(("duplicate_key", F.col("_taken")), ("foreign_card", F.col("_owned").isNull()),
                           ("invalid_status", ~norm_status("status").isin(*ORDER_STATUSES)),
                           ("too_long", _too_long("order_id", "user_id", "card_id", "shipping_address")))
    return (one.join(owned, ["card_id", "user_id"], "left").withColumn("reason", reason)
            .select(*batch.columns, "reason", F.col("reason").isNull().alias("accepted")))


def check_lines_of_new_orders(batch: DataFrame, checked_orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One verdict per distinct new line; lines of refused orders have the reason refused_order."""
    lines = check_new_lines(items, batch, checked_orders.where("accepted"), products)
    refused = checked_orders.where("not accepted").select("order_id", F.lit("refused_order").alias("_refused"))
    return lines.join(refused, "order_id", "left").withColumn("reason", F.coalesce("_refused", "reason")).drop("_refused")


def opened_orders(checked_orders: DataFrame, checked_lines: DataFrame) -> DataFrame:
    """Per new order its verdict, how many lines were added and refused, and the total of the added ones."""
    counts = checked_lines.groupBy("order_id").agg(F.count_if("accepted").alias("added"), F.count_if(~F.col("accepted")).alias("refused"))
    totals = line_totals(checked_lines.where("accepted")).select("order_id", F.col("total_amount").alias("total"))
    return (checked_orders.join(counts, "order_id", "left").join(totals, "order_id", "left")
            .select("order_id", "accepted", "reason", F.coalesce("added", F.lit(0)).alias("lines_added"),
                    F.coalesce("refused", F.lit(0)).alias("lines_refused"), F.col("total").alias("total_amount")))
