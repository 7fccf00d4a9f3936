"""Declared integrity rules as data-quality checks.

Every check returns violations as (table_name, rule, row_key); a composite
key is joined with "|".  Row-level rules of one table (required values,
length bounds, value domains) are evaluated together in a single pass that
explodes an array of the rule names a row breaks.  Key and reference rules
need a shuffle: uniqueness de-duplicates whole rows first (spreading any hot
key over many tasks) and then counts per key with partial aggregation;
references are anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.cleaning import ORDER_STATUSES, id_key

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")

KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("user_id",),
    "cards": ("card_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "product_id"),
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("password", "first_name", "last_name"),
    "cards": ("card_number", "holder_name", "owner_id"),
    "products": ("quantity",),
    "shop_orders": ("user_id", "card_id"),
    "order_items": (),
}

TEXT_LIMIT = 50
BOUNDED: dict[str, tuple[str, ...]] = {
    "customers": ("user_id", "email", "first_name", "last_name", "address", "phone"),
    "cards": ("card_id", "holder_name", "billing_address", "owner_id"),
    "products": ("product_id", "name", "description"),
    "shop_orders": ("order_id", "user_id", "card_id", "shipping_address", "status"),
    "order_items": ("order_id", "product_id"),
}


def row_key(table: str) -> Column:
    parts = [id_key(k) for k in KEYS[table]]
    return parts[0] if len(parts) == 1 else F.concat(*[p for k in parts for p in (k, F.lit("|"))][:-1])


def _violations(df: DataFrame, table: str, rules: list[Column]) -> DataFrame:
    """Explode the rule names each row breaks; ``rules`` yield a name or null."""
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")
    return (df.select(row_key(table).alias("row_key"), F.explode(F.array_compact(F.array(*rules))).alias("rule"))
              .select(F.lit(table).alias("table_name"), "rule", "row_key").distinct())


def not_null_rules(table: str) -> list[Column]:
    cols = list(dict.fromkeys(KEYS[table] + REQUIRED[table]))
    return [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols]


def too_long_rules(table: str) -> list[Column]:
    return [F.when(F.char_length(c) > TEXT_LIMIT, F.lit(f"too_long:{c}")) for c in BOUNDED[table]]


def discount_rule() -> Column:
    d = F.col("discount")
    return F.when(d.isNotNull() & ((d <= 0) | (d >= 1)), F.lit("discount_range"))


def status_rule() -> Column:
    s = F.lower(F.rtrim("status"))
    return F.when(s.isNotNull() & ~s.isin(*ORDER_STATUSES), F.lit("status_domain"))


def missing_required_values(table: str, df: DataFrame) -> DataFrame:
    return _violations(df, table, not_null_rules(table))


def type_bound_violations(table: str, df: DataFrame) -> DataFrame:
    return _violations(df, table, too_long_rules(table))


def discount_out_of_range(products: DataFrame) -> DataFrame:
    return _violations(products, "products", [discount_rule()])


def invalid_order_status(orders: DataFrame) -> DataFrame:
    return _violations(orders, "shop_orders", [status_rule()])


def row_rules(table: str, df: DataFrame) -> DataFrame:
    """All row-level rules of one table in one pass."""
    extra = {"products": [discount_rule()], "shop_orders": [status_rule()]}.get(table, [])
    return _violations(df, table, not_null_rules(table) + too_long_rules(table) + extra)


def duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    """Keys (trimmed) held by two or more distinct rows."""
    keys = KEYS[table]
    t = df.withColumns({k: id_key(k) for k in keys}).distinct()
    dup = t.groupBy(*keys).count().filter(F.col("count") > 1)
    return dup.select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                      row_key(table).alias("row_key"))


def orphans(child: DataFrame, table: str, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null reference ``ref`` matches no parent key."""
    p = parent.select(id_key(parent_key).alias("_ref")).distinct()
    c = child.filter(F.col(ref).isNotNull()).withColumn("_ref", id_key(ref))
    return (c.join(p, "_ref", "left_anti")
             .select(F.lit(table).alias("table_name"), F.lit(f"fk:{ref}").alias("rule"),
                     row_key(table).alias("row_key")).distinct())


def line_orphans(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Both references of every order line checked in one pass over the lines."""
    o = orders.select(id_key("order_id").alias("order_id")).distinct().withColumn("_o", F.lit(True))
    p = products.select(id_key("product_id").alias("product_id")).distinct().withColumn("_p", F.lit(True))
    t = items.select(id_key("order_id").alias("order_id"), id_key("product_id").alias("product_id"))
    j = t.join(o, "order_id", "left").join(p, "product_id", "left")
    rules = [F.when(F.col("order_id").isNotNull() & F.col("_o").isNull(), F.lit("fk:order_id")),
             F.when(F.col("product_id").isNotNull() & F.col("_p").isNull(), F.lit("fk:product_id"))]
    return _violations(j, "order_items", rules)


def orphan_references(customers: DataFrame, cards: DataFrame, orders: DataFrame, items: DataFrame,
                      products: DataFrame) -> DataFrame:
    return (orphans(cards, "cards", "owner_id", customers, "user_id")
            .unionByName(line_orphans(items, orders, products)))


def foreign_card_orders(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Orders not paid with a card the buyer owns."""
    owned = cards.select(id_key("card_id").alias("card_id"), id_key("owner_id").alias("user_id")).distinct()
    o = (orders.filter(F.col("card_id").isNotNull() & F.col("user_id").isNotNull())
               .select(id_key("order_id").alias("order_id"), id_key("card_id").alias("card_id"),
                       id_key("user_id").alias("user_id")))
    return (o.join(owned, ["card_id", "user_id"], "left_anti")
             .select(F.lit("shop_orders").alias("table_name"), F.lit("card_owner").alias("rule"),
                     F.col("order_id").alias("row_key")).distinct())


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule over the five shop tables, each distinct violation once."""
    parts = [row_rules(t, tables[t]) for t in KEYS]
    parts += [duplicate_keys(t, tables[t]) for t in KEYS]
    parts.append(orphan_references(tables["customers"], tables["cards"], tables["shop_orders"],
                                   tables["order_items"], tables["products"]))
    parts.append(foreign_card_orders(tables["shop_orders"], tables["cards"]))
    return reduce(DataFrame.unionByName, parts).distinct()
