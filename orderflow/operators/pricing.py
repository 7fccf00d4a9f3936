"""Order lines, their prices and order totals.

Lines are de-duplicated by grouping on (order_id, product_id), which spreads
even a very large order over many tasks; the per-order totals are then
partially aggregated before their shuffle, so only one partial sum per order
and task moves.  The catalog join is left to the planner, which broadcasts
the catalog when its measured size allows and otherwise uses a sort-merge
join (split by adaptive execution if one product is very hot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.cleaning import id_key, norm_status
from orderflow.functions.money import line_amount, to_money, unit_price


def _all_equal(x: str) -> F.Column:
    """Aggregate condition: every value of ``x`` in the group is the same (nulls alike)."""
    n, nn = F.count(F.lit(1)), F.count(x)
    return (nn == 0) | ((nn == n) & (F.min(x) == F.max(x)))


def trimmed_items(items: DataFrame) -> DataFrame:
    """order_items with trailing spaces removed from both ids."""
    return items.select(id_key("order_id").alias("order_id"), id_key("product_id").alias("product_id"),
                        "paid_price", "quantity")


def _by_pair(items: DataFrame) -> DataFrame:
    """One row per (order_id, product_id): its values and whether all its rows agree on them."""
    return trimmed_items(items).groupBy("order_id", "product_id").agg(
        (_all_equal("paid_price") & _all_equal("quantity")).alias("single"),
        F.first("quantity", ignorenulls=True).alias("quantity"),
        F.first("paid_price", ignorenulls=True).alias("supplied_paid_price"),
    )


def disputed_lines(items: DataFrame, settled: DataFrame | None = None) -> DataFrame:
    """The distinct rows of order lines that :func:`clean_lines` leaves out because they contradict each other.

    No total counts them, but they stay stored until someone decides which
    holds.  Lines that ``settled`` (order_id, product_id) names have been
    written anew since and are left out.
    """
    pairs = _by_pair(items).where("not single").select("order_id", "product_id")
    if settled is not None:
        pairs = pairs.join(settled.hint("merge"), ["order_id", "product_id"], "left_anti")
    return trimmed_items(items).join(pairs.hint("merge"), ["order_id", "product_id"], "left_semi").distinct()


def clean_lines(items: DataFrame) -> DataFrame:
    """The order lines the shop trusts.

    Ids lose trailing spaces, exact repeated rows count once, and an
    (order_id, product_id) pair still held by two different rows is dropped.
    Returns order_id, product_id, quantity and the client-supplied price
    (kept only for reference; pricing ignores it).
    """
    return _by_pair(items).filter("single").drop("single")


def catalog_prices(products: DataFrame) -> DataFrame:
    return products.select("product_id", "sales_price", "discount")


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``paid_price``: the product's net unit price rounded half up to cents.

    Any supplied price is ignored.  Unknown products and null price or
    discount give a null price.  Exact product_id match (case matters).
    """
    p = catalog_prices(products)
    return (lines.join(p, "product_id", "left")
                 .withColumn("paid_price", unit_price(F.col("sales_price"), F.col("discount")))
                 .drop("sales_price", "discount"))


def order_keys(orders: DataFrame) -> DataFrame:
    """Distinct order ids, trailing spaces removed."""
    return orders.select(id_key("order_id").alias("order_id")).distinct()


def clean_orders(orders: DataFrame) -> DataFrame:
    """Distinct shop_orders rows with trimmed ids and a normalised status column."""
    return (orders.select(id_key("order_id").alias("order_id"), id_key("user_id").alias("user_id"),
                          "order_date", "total_amount", id_key("card_id").alias("card_id"),
                          "shipping_address", "status")
                  .distinct()
                  .withColumn("status_norm", norm_status("status")))


def line_totals(priced: DataFrame) -> DataFrame:
    """Per order: line_count and the total as decimal(10,2) (null on overflow or no priced line)."""
    return (priced.groupBy("order_id")
                  .agg(F.count(F.lit(1)).alias("line_count"),
                       F.sum(line_amount(F.col("paid_price"), F.col("quantity"))).alias("raw_total"))
                  .select("order_id", "line_count", to_money(F.col("raw_total")).alias("total_amount")))


def order_totals(orders: DataFrame, priced: DataFrame) -> DataFrame:
    """One row per known order: order_id, line_count, total_amount.

    Lines of unknown orders are ignored; an order without lines has
    line_count 0 and a null total.
    """
    return (order_keys(orders).join(line_totals(priced).hint("merge"), "order_id", "left")
            .select("order_id", F.coalesce("line_count", F.lit(0)).alias("line_count"), "total_amount"))


def unknown_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose order_id matches no order."""
    return lines.join(order_keys(orders), "order_id", "left_anti")
