"""Role-restricted views of the shop tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import views
from orderflow.sources.tables import read_table


def _default_principal(spark: SparkSession, tables_dir: str) -> Column:
    """Without a caller, the first customer id in code-point order stands in
    for the signed-in customer (a scalar subquery; nothing is collected)."""
    return read_table(spark, tables_dir, "customers").select(F.min(F.rtrim("user_id"))).scalar()


def own_customer_view(spark: SparkSession, tables_dir: str, principal: str | None = None) -> DataFrame:
    """The signed-in customer's own profile row and nothing else (password as stored)."""
    p = principal if principal is not None else _default_principal(spark, tables_dir)
    return views.own_customer(read_table(spark, tables_dir, "customers"), p)


def own_cards_masked(spark: SparkSession, tables_dir: str, principal: str | None = None) -> DataFrame:
    """The caller's cards with masked numbers (the stored numbers here are clear text)."""
    cards = read_table(spark, tables_dir, "cards")
    p = principal if principal is not None else cards.select(F.min(F.rtrim("owner_id"))).scalar()
    return views.own_cards_masked(cards, p)


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalog without the cost column (which is never read)."""
    return views.product_catalog(read_table(spark, tables_dir, "products"))


def fulfilment_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders for order processors, without totals or payment cards (never read)."""
    return views.fulfilment_orders(read_table(spark, tables_dir, "shop_orders"))


def fulfilment_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order lines for order processors, without the paid price (never read)."""
    return views.fulfilment_items(read_table(spark, tables_dir, "order_items"))


def cards_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cards sorted by owner, then card id."""
    return views.cards_by_owner(read_table(spark, tables_dir, "cards"))
