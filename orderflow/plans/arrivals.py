"""Jobs that take in batches of new customers and new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.crypto import check_key, hide_keys_in_plans, one_off_key
from orderflow.operators import arrivals
from orderflow.plans.io import check_output_dir, write_table
from orderflow.session import cut_lineage
from orderflow.sources.tables import read_table, read_tables


def _checked_customers(spark: SparkSession, tables_dir: str, key: bytes) -> DataFrame:
    hide_keys_in_plans(spark)
    return arrivals.check_new_customers(*read_tables(spark, tables_dir, "new_customers", "customers"), check_key(key))


def register_customers(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Each sign-up accepted with its encrypted password, or refused with a reason."""
    checked = _checked_customers(spark, tables_dir, key or one_off_key())
    return checked.select("user_id", "accepted", "reason", F.when(F.col("accepted"), F.col("password")).alias("password"))


def run_register_customers(spark: SparkSession, tables_dir: str, out_dir: str, key: bytes) -> dict[str, str]:
    """Writes customers with the accepted sign-ups added, and the refused ones with reasons.

    Passwords are encrypted before the first of these writes.
    """
    check_output_dir(out_dir, tables_dir)
    customers = read_table(spark, tables_dir, "customers")
    checked = cut_lineage(_checked_customers(spark, tables_dir, key))
    new = checked.where("accepted").select(customers.columns)
    return {"customers": write_table(customers.unionByName(new), out_dir, "customers"),
            "refused_customers": write_table(checked.where("not accepted").drop("accepted"), out_dir, "refused_customers")}


def _checked_orders(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = cut_lineage(arrivals.check_new_orders(*read_tables(spark, tables_dir, "new_orders", "shop_orders", "cards")))
    return orders, cut_lineage(arrivals.check_lines_of_new_orders(
        read_table(spark, tables_dir, "new_order_items"), orders, *read_tables(spark, tables_dir, "order_items", "products")))


def open_new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new order accepted with its lines priced and totalled, or refused with a reason."""
    return arrivals.opened_orders(*_checked_orders(spark, tables_dir))


def run_open_new_orders(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Writes orders and lines with the accepted new ones added, and what was refused with reasons."""
    check_output_dir(out_dir, tables_dir)
    orders, items = read_tables(spark, tables_dir, "shop_orders", "order_items")
    checked, lines = _checked_orders(spark, tables_dir)
    totals = arrivals.opened_orders(checked, lines).select("order_id", "total_amount")
    new = checked.where("accepted").drop("total_amount").join(totals, "order_id").select(orders.columns)
    new_lines = lines.where("accepted").select(items.columns)
    return {"shop_orders": write_table(orders.unionByName(new), out_dir, "shop_orders"),
            "order_items": write_table(items.unionByName(new_lines), out_dir, "order_items"),
            "refused_orders": write_table(checked.where("not accepted").drop("accepted"), out_dir, "refused_orders"),
            "refused_lines": write_table(lines.where("not accepted").select("order_id", "product_id", "quantity", "reason"), out_dir, "refused_lines")}
