"""Restricted views and lookups: what each role may see of the shop tables.

Views select an allow-list of columns, so Catalyst prunes the hidden columns
from the Parquet scan itself: a hidden column is never read, not merely
dropped later.  Per-caller views filter on the caller's id before anything
else, and that filter is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.cleaning import id_key, norm_status
from orderflow.functions.masking import mask_card_number
from orderflow.operators.pricing import trimmed_items


def _principal_filter(x: Column, principal: str | Column) -> Column:
    """``rtrim(x) == principal``.  For a literal principal a ``startswith`` test
    (implied by the equality) is added, which the Parquet scan can use to skip
    row groups; the trimmed comparison alone cannot be pushed down."""
    if isinstance(principal, str):
        return x.startswith(principal) & (id_key(x) == F.lit(principal))
    return id_key(x) == principal


def own_customer(customers: DataFrame, principal: str | Column) -> DataFrame:
    """The caller's own profile row (password as stored, never decrypted)."""
    return (customers.filter(_principal_filter(F.col("user_id"), principal)).distinct()
            .withColumn("user_id", id_key("user_id")))


def own_cards_masked(cards: DataFrame, principal: str | Column) -> DataFrame:
    """The caller's cards, numbers starred but for their last four characters.

    ``cards.card_number`` must hold the clear number here (decrypt first when
    the stored table is encrypted).
    """
    return (cards.filter(_principal_filter(F.col("owner_id"), principal)).distinct()
            .select(id_key("card_id").alias("card_id"), mask_card_number(F.col("card_number")).alias("card_number"),
                    "holder_name", "expire_date", "cvc_code", "billing_address",
                    id_key("owner_id").alias("owner_id")))


CATALOG_COLUMNS = ("product_id", "name", "quantity", "description", "sales_price", "discount")
FULFILMENT_ORDER_COLUMNS = ("order_id", "user_id", "order_date", "shipping_address", "status")
FULFILMENT_ITEM_COLUMNS = ("order_id", "product_id", "quantity")


def product_catalog(products: DataFrame) -> DataFrame:
    """All products without the cost column."""
    return products.select(*CATALOG_COLUMNS)


def fulfilment_orders(orders: DataFrame) -> DataFrame:
    """All orders without total or payment card, exact repeats once."""
    return orders.select(*FULFILMENT_ORDER_COLUMNS).distinct()


def fulfilment_items(items: DataFrame) -> DataFrame:
    """All order lines without the paid price, exact repeats once."""
    return items.select(*FULFILMENT_ITEM_COLUMNS).distinct()


def cards_by_owner(cards: DataFrame) -> DataFrame:
    """Distinct cards sorted by owner then card id (code-point order)."""
    return (cards.distinct()
            .select(id_key("owner_id").alias("owner_id"), id_key("card_id").alias("card_id"),
                    "holder_name", "expire_date")
            .orderBy("owner_id", "card_id"))


def lookup_order_lines(items: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct stored lines whose trimmed ids match a row of ``keys`` (order_id, product_id).

    Stored rows are de-duplicated before trimming, so two stored rows whose
    ids differ only by trailing spaces both appear.
    """
    t = trimmed_items(items.distinct())
    return t.join(keys.select("order_id", "product_id").distinct(), ["order_id", "product_id"], "left_semi") \
            .select("order_id", "product_id", "paid_price", "quantity")


def items_by_order_status(lines: DataFrame, orders: DataFrame, status: str) -> DataFrame:
    """Lines whose order's normalised status equals ``status``."""
    wanted = orders.filter(norm_status("status") == F.lit(status)).select(id_key("order_id").alias("order_id"))
    return lines.join(wanted, "order_id", "left_semi").select("order_id", "product_id", "quantity")


def products_in_orders(products: DataFrame, items: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Catalog products on any line of the orders in ``order_ids`` (column order_id)."""
    lines = trimmed_items(items).join(order_ids.select("order_id"), "order_id", "left_semi")
    return products.join(lines.select("product_id"), "product_id", "left_semi")
