"""Order pricing jobs: line prices and the daily refresh of order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import cards as card_checks
from orderflow.operators import pricing, sales, stock, views
from orderflow.plans.io import check_output_dir, write_table
from orderflow.sources.tables import read_table, read_tables
from orderflow.work import WorkTables


def price_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trusted order line with its paid unit price from today's catalog."""
    items, products = read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "products")
    priced = pricing.price_lines(pricing.clean_lines(items), products)
    return priced.select("order_id", "product_id", "quantity", "paid_price")


def refresh_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order: order_id, line_count and total recomputed from repriced lines."""
    items = read_table(spark, tables_dir, "order_items")
    orders = read_table(spark, tables_dir, "shop_orders")
    products = read_table(spark, tables_dir, "products")
    priced = pricing.price_lines(pricing.clean_lines(items), products)
    return pricing.order_totals(orders, priced)


def run_refresh_order_totals(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """The daily job: writes repriced lines, orders with fresh totals, lines of
    unknown orders and the per-order report into ``out_dir``.  Lines whose rows
    contradict each other are written as they were; no total counts them.

    ``out_dir`` must be a new folder, never the one being read.
    """
    check_output_dir(out_dir, tables_dir)
    items = read_table(spark, tables_dir, "order_items")
    orders = read_table(spark, tables_dir, "shop_orders")
    products = read_table(spark, tables_dir, "products")
    priced = pricing.price_lines(pricing.clean_lines(items), products).persist()
    report = pricing.order_totals(orders, priced).persist()
    out = {
        "order_items": write_table(priced.select("order_id", "product_id", "paid_price", "quantity"),
                                   out_dir, "order_items"),
        "shop_orders": write_table(
            pricing.clean_orders(orders).drop("total_amount", "status_norm")
                   .join(report.select("order_id", "total_amount"), "order_id", "left")
                   .select("order_id", "user_id", "order_date", "total_amount", "card_id",
                           "shipping_address", "status"),
            out_dir, "shop_orders"),
        "unknown_order_lines": write_table(pricing.unknown_order_lines(orders, priced), out_dir,
                                           "unknown_order_lines"),
        "order_totals": write_table(report, out_dir, "order_totals"),
    }
    pricing.disputed_lines(items).write.mode("append").parquet(out["order_items"])
    priced.unpersist()
    report.unpersist()
    return out


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, products = read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "products")
    return pricing.price_lines(pricing.clean_lines(items), products)


def _orders_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "shop_orders")
    totals = pricing.order_totals(orders, _priced(spark, tables_dir))
    return sales.orders_with_totals(pricing.clean_orders(orders), totals)


def items_by_order_status(spark: SparkSession, tables_dir: str, status: str = "in preparation") -> DataFrame:
    """Trusted lines of the orders whose status is ``status``."""
    lines = pricing.clean_lines(read_table(spark, tables_dir, "order_items"))
    return views.items_by_order_status(lines, read_table(spark, tables_dir, "shop_orders"), status)


def products_in_orders(spark: SparkSession, tables_dir: str, order_ids: list[str] | None = None) -> DataFrame:
    """Catalog products on the lines of the given orders.

    Without a list, the orders are those named by the batch of order
    requests, which is what a service desk reviews before applying it.
    """
    if order_ids is None:
        ids = read_table(spark, tables_dir, "order_requests").select(F.rtrim("order_id").alias("order_id"))
    else:
        ids = spark.createDataFrame([(o,) for o in order_ids], "order_id string")
    return views.products_in_orders(read_table(spark, tables_dir, "products"),
                                    read_table(spark, tables_dir, "order_items"), ids)


def lookup_order_lines(spark: SparkSession, tables_dir: str, order_id: str | None = None,
                       product_id: str | None = None) -> DataFrame:
    """Stored lines for one (order_id, product_id), or, without arguments, for
    every line named by an item request in the order request batch."""
    if order_id is not None:
        keys = spark.createDataFrame([(order_id, product_id)], "order_id string, product_id string")
    else:
        keys = (read_table(spark, tables_dir, "order_requests").filter(F.col("product_id").isNotNull())
                .select(F.rtrim("order_id").alias("order_id"), F.rtrim("product_id").alias("product_id")))
    return views.lookup_order_lines(read_table(spark, tables_dir, "order_items"), keys)


def projected_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of a placed order with the product's stock and what would remain if that order alone were placed."""
    lines = pricing.clean_lines(read_table(spark, tables_dir, "order_items"))
    return stock.projected_stock(lines, read_table(spark, tables_dir, "shop_orders"),
                                 read_table(spark, tables_dir, "products"))


def stock_shortfalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placed orders with at least one line asking for more than the product's whole stock."""
    return stock.stock_shortfalls(projected_stock(spark, tables_dir))


def stock_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product on placed orders: stock, total demand, open orders, and whether stock covers the demand."""
    lines = pricing.clean_lines(read_table(spark, tables_dir, "order_items"))
    return stock.stock_exposure(lines, read_table(spark, tables_dir, "shop_orders"),
                                read_table(spark, tables_dir, "products"))


def restock_removed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New stock per product after every line named by a remove request is removed."""
    lines = pricing.clean_lines(read_table(spark, tables_dir, "order_items"))
    req = (read_table(spark, tables_dir, "order_requests").filter(F.col("action") == "remove_item")
           .select(F.rtrim("order_id").alias("order_id"), F.rtrim("product_id").alias("product_id")).distinct())
    removed = lines.join(req, ["order_id", "product_id"], "left_semi")
    return stock.restock(read_table(spark, tables_dir, "products"), removed)


def purge_empty_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders no line names any more (they are purged by the writing job), with buyer and status."""
    _, purged = stock.purge_empty_orders(read_table(spark, tables_dir, "shop_orders"),
                                         read_table(spark, tables_dir, "order_items"))
    return purged.select("order_id", "user_id", "status").distinct()


def run_purge_empty_orders(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Writes shop_orders without empty orders, and the purged orders."""
    check_output_dir(out_dir, tables_dir)
    kept, purged = stock.purge_empty_orders(read_table(spark, tables_dir, "shop_orders"),
                                            read_table(spark, tables_dir, "order_items"))
    return {"shop_orders": write_table(kept, out_dir, "shop_orders"),
            "purged_orders": write_table(purged, out_dir, "purged_orders")}


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: orders, shipped orders, total spent at recomputed totals, and the latest order date."""
    return sales.customer_order_summary(_orders_with_totals(spark, tables_dir))


def _shipped_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.orders_with_status(read_table(spark, tables_dir, "shop_orders"), "shipped")


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product on shipped orders: orders, units and revenue at the prices the lines were charged."""
    return sales.product_sales(_priced(spark, tables_dir), _shipped_ids(spark, tables_dir))


def daily_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order date and status: orders, orders with a total, and revenue from recomputed totals."""
    return sales.daily_order_revenue(_orders_with_totals(spark, tables_dir))


def total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored total differs from the one recomputed from their lines, for reconciliation."""
    return sales.total_mismatches(_orders_with_totals(spark, tables_dir))


def top_products_by_units(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k products with the most units shipped, ranked (ties by product id)."""
    return sales.top_by_units(product_sales_summary(spark, tables_dir), k)


def approx_order_total_quantiles(spark: SparkSession, tables_dir: str,
                                 probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of recomputed order totals.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    result is an actual total whose rank is within N/accuracy of the target.
    """
    totals = refresh_order_totals(spark, tables_dir).filter(F.col("total_amount").isNotNull())
    q = totals.agg(F.percentile_approx("total_amount", list(probabilities), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("total_amount"))).alias("z"))
             .select(F.col("z.p").alias("p"), F.col("z.total_amount").cast("decimal(10,2)").alias("total_amount")))


def card_expiry_report(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Cards that will fail when their open orders ship: expired, unreadable or
    missing expiry.  Without ``as_of`` the shop's latest order date is the day
    of reference (a scalar subquery; nothing is collected)."""
    from orderflow.functions.cleaning import parse_shop_date
    orders = read_table(spark, tables_dir, "shop_orders")
    day = (F.lit(as_of).cast("date") if as_of is not None
           else orders.select(F.max(parse_shop_date("order_date"))).scalar())
    return card_checks.card_expiry_report(read_table(spark, tables_dir, "cards"), orders, day)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products found in one order, with how often and how much above chance."""
    items, orders, products = read_tables(spark, tables_dir, "order_items", "shop_orders", "products")
    return sales.products_bought_together(pricing.clean_lines(items), orders, products)


def accounts_sharing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts connected through shared payment cards, for fraud review."""
    return card_checks.accounts_sharing_cards(*read_tables(spark, tables_dir, "cards", "shop_orders"), WorkTables(spark, "shared-cards"))
