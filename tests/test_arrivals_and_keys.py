"""Sign-ups, new orders, key rotation, shared cards and status histories, against plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderflow.functions.crypto import decrypt_text, encrypt_text
from orderflow.operators.protection import rotated_values, with_rotated_columns
from orderflow.plans import arrivals, orders
from orderflow.sources.tables import read_table

KEY, NEW_KEY = b"k" * 32, b"n" * 32


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_accounts_sharing_cards(spark, request, which):
    d = request.getfixturevalue(which)
    uses = {(r.owner_id.rstrip(" "), r.card_id.rstrip(" ")) for r in read_table(spark, d, "cards").collect()}
    uses |= {(r.user_id.rstrip(" "), r.card_id.rstrip(" ")) for r in read_table(spark, d, "shop_orders").collect()}
    users, cards = defaultdict(set), defaultdict(set)
    for user, card in uses:
        users[card].add(user)
        cards[user].add(card)
    expected, seen = set(), set()
    for start in sorted(cards):
        group, open_ = set(), [start] if start not in seen else []
        while open_:
            user = open_.pop()
            if user not in group:
                group.add(user)
                open_ += [u for c in cards[user] for u in users[c]]
        seen |= group
        if len(group) > 1:
            n_cards = len(set().union(*(cards[u] for u in group)))
            expected |= {(u, start, len(group), n_cards) for u in group}
    got = [tuple(r) for r in orders.accounts_sharing_cards(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_register_customers(spark, request, scratch, which):
    d = request.getfixturevalue(which)
    batch = defaultdict(set)
    for r in read_table(spark, d, "new_customers").collect():
        batch[r.user_id.rstrip(" ")].add((r.user_id.rstrip(" "), *r[1:]))
    known = {r.user_id.rstrip(" ") for r in read_table(spark, d, "customers").collect()}
    expected = {}
    for user, rows in batch.items():
        row = next(iter(rows))
        reason = ("duplicate_key" if user in known or len(rows) > 1 else
                  "missing_value" if None in row[2:5] else
                  "too_long" if any(len(row[i] or "") > 50 for i in (0, 1, 3, 4, 5, 6)) else None)
        expected[user] = (reason is None, reason, None if reason else row[2])
    got = arrivals.register_customers(spark, d, KEY).withColumn("clear", decrypt_text(F.col("password"), KEY)).collect()
    assert {r.user_id: (r.accepted, r.reason, r.clear) for r in got} == expected and len(got) == len(expected)

    paths = arrivals.run_register_customers(spark, d, f"{scratch}/out", KEY)
    before = read_table(spark, d, "customers").count()
    assert spark.read.parquet(paths["customers"]).count() == before + sum(a for a, _, _ in expected.values())
    refused = spark.read.parquet(paths["refused_customers"])
    assert refused.where("password is not null and password not like '0x%'").isEmpty()


def test_new_orders_are_written_with_their_lines(spark, odd, scratch):
    report = arrivals.open_new_orders(spark, odd)
    paths = arrivals.run_open_new_orders(spark, odd, f"{scratch}/out")
    stored = {n: spark.read.parquet(p) for n, p in paths.items()}
    accepted = {r.order_id: r for r in report.where("accepted").collect()}
    assert accepted and stored["refused_orders"].count() == report.where("not accepted").count()
    assert stored["shop_orders"].count() == read_table(spark, odd, "shop_orders").count() + len(accepted)
    added = sum(r.lines_added for r in accepted.values())
    assert stored["order_items"].count() == read_table(spark, odd, "order_items").count() + added
    totals = {r.order_id: r.total_amount for r in stored["shop_orders"].collect() if r.order_id in accepted}
    assert totals == {o: r.total_amount for o, r in accepted.items()}
    lines = read_table(spark, odd, "new_order_items").select(F.rtrim("order_id"), F.rtrim("product_id"), "paid_price", "quantity").distinct()
    assert stored["refused_lines"].count() == lines.count() - added
    assert stored["refused_lines"].where("reason is null").isEmpty()


def test_key_rotation(spark, scratch):
    # values made up for the test: one and three layers, empty text, another key, clear text and damaged forms
    secret = lambda text, key, n=1: encrypt_text(F.lit(text) if n == 1 else secret(text, key, n - 1), key)
    values = {"one": secret("caf\u00e9 1", KEY), "three": secret("abc", KEY, 3), "empty": secret("", KEY), "lower": F.concat(F.lit("0x"), F.lower(F.substring(secret("low", KEY), 3, 999))),
              "other": secret("x", b"o" * 32), "clear": F.lit("hunter2"), "short": F.lit("0x"), "few": F.lit("0xAB"), "none": F.lit(None).cast("string"),
              "bad": F.concat(secret("y", KEY), F.lit("00")), "odd": F.concat(secret("y", KEY), F.lit("0"))}
    one = spark.range(1)
    rows = None
    for name, value in values.items():
        row = one.select(F.lit("t").alias("table_name"), F.lit(name).alias("row_key"), value.alias("password"),
                         F.lit(None).cast("string").alias("card_number"), F.lit(None).cast("string").alias("cost_price"))
        rows = row if rows is None else rows.union(row)
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    got = rotated_values(rows, KEY, NEW_KEY).withColumn("clear", decrypt_text(F.col("ciphertext"), NEW_KEY)).collect()
    rotated = {"one": ("rotated", 1, "caf\u00e9 1"), "three": ("rotated", 3, "abc"), "empty": ("rotated", 1, ""), "lower": ("rotated", 1, "low")}
    assert {r.row_key: (r.outcome, r.layers, r.clear) for r in got} == {
        n: rotated.get(n, ("unreadable", 0, None)) for n in values if n != "none"}
    before = {r.row_key: r.password for r in rows.collect()}
    after = with_rotated_columns(rows, KEY, NEW_KEY).withColumn("clear", decrypt_text(F.col("password"), NEW_KEY)).collect()
    assert {r.row_key: r.clear for r in after if r.row_key in rotated} == {n: t for n, (_, _, t) in rotated.items()}
    assert all(r.password == before[r.row_key] for r in after if r.row_key not in rotated)
