"""A small invented shop with totals worked out by hand, and stock admission against a sequential version."""

import decimal

import pytest

from orderflow.operators import pricing

D = decimal.Decimal

# product id, stock, cost, sales price, discount, expected unit price
PRODUCTS = [
    ("tea", 40, "1.00", "10.00", "0.25", "7.50"),
    ("cup", 15, "2.00", "9.99", "0.50", "5.00"),
    ("pot", 3, "11", "30.10", "0.05", "28.60"),
    ("tray", 0, "4.5", "12.34", "0.10", "11.11"),
]

# order id, status, lines as (product, quantity), expected total
ORDERS = [
    ("001", "placed", [("tea", 2), ("cup", 3)], "30.00"),
    ("002", "shipped", [("pot", 1)], "28.60"),
    ("003", "in preparation", [("tray", 10), ("pot ", 2), ("tea", 1)], "175.80"),
    ("004", "ready to ship", [("cup", 1)], "5.00"),
]


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame(
        [(p, f"name {p}", q, None, c, D(s), D(d)) for p, q, c, s, d, _ in PRODUCTS],
        "product_id string, name string, quantity int, description string, cost_price string, "
        "sales_price decimal(10,2), discount decimal(4,2)")
    orders = spark.createDataFrame([(o, None, None, None, None, None, s) for o, s, _, _ in ORDERS],
                                   "order_id string, user_id string, order_date string, total_amount decimal(10,2), "
                                   "card_id string, shipping_address string, status string")
    items = spark.createDataFrame([(o, p, None, q) for o, _, ls, _ in ORDERS for p, q in ls],
                                  "order_id string, product_id string, paid_price decimal(10,2), quantity int")
    return products, orders, items


def test_unit_prices_round_half_up(shop):
    products, _, items = shop
    priced = pricing.price_lines(pricing.clean_lines(items), products)
    got = {r.product_id: r.paid_price for r in priced.select("product_id", "paid_price").distinct().collect()}
    assert got == {p: D(e) for p, *_, e in PRODUCTS}


def test_order_totals_and_their_sum(shop):
    products, orders, items = shop
    totals = pricing.order_totals(orders, pricing.price_lines(pricing.clean_lines(items), products))
    got = {r.order_id: r.total_amount for r in totals.collect()}
    assert got == {o: D(t) for o, _, _, t in ORDERS}
    assert sum(got.values()) == D("239.40")


def test_results_do_not_depend_on_partition_count(spark, shop):
    products, orders, items = shop
    def run():
        return sorted(tuple(r) for r in pricing.order_totals(
            orders, pricing.price_lines(pricing.clean_lines(items), products)).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert run() == one
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _sequential(cands, lines, stock):
    stock = dict(stock)
    out = {}
    for rid, oid in sorted(cands):
        ls = [(p, q) for o, p, q in lines if o == oid]
        short = any(p in stock and q is not None and stock[p] - max(q, 0) < 0 for p, q in ls)
        unknown = any(p not in stock for p, _ in ls)
        nullq = any(q is None for _, q in ls)
        reason = "insufficient_stock" if short else "unknown_product" if unknown else "null_quantity" if nullq else None
        if reason is None:
            for p, q in ls:
                stock[p] -= max(q, 0)
        out[rid] = (reason is None, reason)
    return out, stock
