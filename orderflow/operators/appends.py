"""Appending a batch of new order lines with key and reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.cleaning import id_key
from orderflow.functions.money import unit_price
from orderflow.operators.pricing import catalog_prices, trimmed_items
from orderflow.operators.requests import first_failing


def check_new_lines(base: DataFrame, batch: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Checks each distinct batch line (ids trimmed) against the existing lines.

    Reasons, first failing: orphan_order, orphan_product, duplicate_key (the
    key is already in ``base`` or on another batch line).  Accepted lines
    are priced from the catalog.  Returns order_id, product_id, quantity,
    accepted, reason, paid_price.
    """
    b = trimmed_items(batch).distinct()
    base_keys = trimmed_items(base).select("order_id", "product_id").distinct().withColumn("_in_base", F.lit(True))
    batch_dups = (b.groupBy("order_id", "product_id").count().filter(F.col("count") > 1)
                   .select("order_id", "product_id", F.lit(True).alias("_in_batch")))
    known_orders = orders.select(id_key("order_id").alias("order_id")).distinct().withColumn("_order", F.lit(True))
    prices = catalog_prices(products).withColumn("_product", F.lit(True))
    j = (b.join(known_orders, "order_id", "left").join(prices, "product_id", "left")
          .join(base_keys, ["order_id", "product_id"], "left").join(batch_dups, ["order_id", "product_id"], "left"))
    reason = first_failing(("orphan_order", F.col("_order").isNull()),
                           ("orphan_product", F.col("_product").isNull()),
                           ("duplicate_key", F.col("_in_base").isNotNull() | F.col("_in_batch").isNotNull()))
    j = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return j.select("order_id", "product_id", "quantity", "accepted", "reason",
                    F.when(F.col("accepted"), unit_price(F.col("sales_price"), F.col("discount"))).alias("paid_price"))


def combined_lines(base: DataFrame, checked: DataFrame) -> DataFrame:
    """The existing lines plus the accepted batch lines."""
    new = checked.filter("accepted").select("order_id", "product_id", "paid_price", "quantity")
    return trimmed_items(base).distinct().unionByName(new)
