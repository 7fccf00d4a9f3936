"""Request batches applied day by day, each day seeing the tables the previous day left.

A day's catalog requests apply first (so new products and prices are in
place), then its order requests, then its self-service requests.  Every
day's tables are written under ``<out_root>/day=<date>/`` and read back as
the next day's input, which also keeps each day's plan short.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.crypto import check_key
from orderflow.operators import pricing, protection
from orderflow.plans.account_changes import apply_account_batch
from orderflow.plans.catalog_changes import apply_product_requests
from orderflow.plans.io import check_output_dir
from orderflow.plans.order_changes import apply_order_batch
from orderflow.sources.tables import read_table

REQUEST_TABLES = ("product_requests", "order_requests", "account_requests")
STATE_TABLES = ("customers", "cards", "products", "shop_orders", "order_items")


def request_days(spark: SparkSession, tables_dir: str) -> list[dt.date]:
    """The UTC days on which any request was made (a calendar-sized list)."""
    days = None
    for t in REQUEST_TABLES:
        d = read_table(spark, tables_dir, t).select(F.to_date("requested_at").alias("day")).distinct()
        days = d if days is None else days.unionByName(d)
    return sorted(r.day for r in days.distinct().collect() if r.day is not None)


def _initial(spark: SparkSession, tables_dir: str, key: bytes) -> dict[str, DataFrame]:
    return {
        "customers": protection.encrypt_columns(read_table(spark, tables_dir, "customers"), ["password"], key),
        "cards": protection.encrypt_columns(read_table(spark, tables_dir, "cards"), ["card_number"], key),
        "products": protection.encrypt_columns(read_table(spark, tables_dir, "products"), ["cost_price"], key),
        "shop_orders": read_table(spark, tables_dir, "shop_orders"),
        "order_items": pricing.clean_lines(read_table(spark, tables_dir, "order_items"))
                              .select("order_id", "product_id", "quantity", "supplied_paid_price"),
    }


def apply_day(spark: SparkSession, tables_dir: str, tables: dict[str, DataFrame], day: dt.date, key: bytes,
              login: str = "daily_batch") -> dict[str, DataFrame]:
    """One day's requests applied to ``tables``; returns the new tables and the outcome."""
    def of_day(t: str) -> DataFrame:
        return read_table(spark, tables_dir, t).filter(F.to_date("requested_at") == F.lit(day))

    when = dt.datetime.combine(day, dt.time(23, 59, 59))
    cat = apply_product_requests(of_day("product_requests"), tables["products"], tables["order_items"], key, when,
                                 login)
    clear_products = protection.decrypt_columns(cat["products"], ["cost_price"], key)
    orders = apply_order_batch(of_day("order_requests"), tables["shop_orders"], tables["order_items"],
                               clear_products, protection.decrypt_columns(tables["cards"], ["card_number"], key))
    accounts = apply_account_batch(of_day("account_requests"), tables["customers"], tables["cards"],
                                   orders["shop_orders"], key)
    outcome = (cat["outcome"].withColumn("source_table", F.lit("product_requests"))
               .unionByName(orders["outcome"].withColumn("source_table", F.lit("order_requests")))
               .unionByName(accounts["outcome"].withColumn("source_table", F.lit("account_requests")))
               .withColumn("day", F.lit(day)))
    return {
        "customers": accounts["customers"],
        "cards": accounts["cards"],
        "products": protection.encrypt_columns(orders["products"], ["cost_price"], key),
        "shop_orders": orders["shop_orders"],
        "order_items": orders["order_items"].withColumnRenamed("paid_price", "supplied_paid_price"),
        "outcome": outcome,
        "charges": orders["charges"],
        "audit": cat["audit"],
    }


def run_chained_request_batches(spark: SparkSession, tables_dir: str, out_root: str, key: bytes,
                                days: list[dt.date] | None = None) -> list[str]:
    """Applies the requests of each day in turn; returns the day folders written."""
    check_output_dir(out_root, tables_dir)
    k = check_key(key)
    tables = _initial(spark, tables_dir, k)
    written = []
    for day in (days if days is not None else request_days(spark, tables_dir)):
        res = apply_day(spark, tables_dir, tables, day, k)
        folder = f"{out_root.rstrip('/')}/day={day.isoformat()}"
        for name, df in res.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in STATE_TABLES}
        written.append(folder)
    return written
