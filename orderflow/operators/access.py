"""Entitlements as tables: effective rights, request screening and read access.

Role grants are expanded into (principal, object, action) rows where any deny
beats any grant.  This is for access reviews and for screening batches of
requests; it is not a security boundary (anyone who can read the files can
bypass it).  The rule table is a fixed policy of a few hundred rows, so it is
broadcast; membership grows with customers and is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUPERUSER = "dbo"


def effective_permissions(members: DataFrame, rules: DataFrame) -> DataFrame:
    """principal, object_name, action (upper case), allowed."""
    m, r = _normalised(members, rules)
    return (m.join(F.broadcast(r), "role")
             .groupBy("principal", "object_name", "action")
             .agg((F.bool_or(F.col("effect") == "GRANT") & ~F.bool_or(F.col("effect") == "DENY")).alias("allowed")))


# The right each kind of request needs: (source table, action) -> (object, action).
NEEDED_RIGHTS = [
    ("order_requests", "add_item", "add_item", "EXECUTE"),
    ("order_requests", "set_quantity", "set_quantity", "EXECUTE"),
    ("order_requests", "remove_item", "remove_item", "EXECUTE"),
    ("order_requests", "set_status", "set_status", "EXECUTE"),
    ("product_requests", "insert", "products", "INSERT"),
    ("product_requests", "reprice", "products", "UPDATE"),
    ("product_requests", "set_cost", "products", "UPDATE"),
    ("product_requests", "update_details", "update_product", "EXECUTE"),
    ("product_requests", "delete", "delete_product", "EXECUTE"),
    ("account_requests", "update_profile", "own_customer", "UPDATE"),
    ("account_requests", "add_card", "own_cards", "INSERT"),
    ("account_requests", "update_card", "own_cards", "UPDATE"),
    ("account_requests", "delete_card", "own_cards", "DELETE"),
]


def needed_rights(requests: DataFrame, source_table: str) -> DataFrame:
    """Distinct requests of one table with the (object_name, action) each needs."""
    obj, act = F.lit(None).cast("string"), F.lit(None).cast("string")
    for src, kind, o, a in NEEDED_RIGHTS:
        if src == source_table:
            obj = F.when(F.col("action") == kind, F.lit(o)).otherwise(obj)
            act = F.when(F.col("action") == kind, F.lit(a)).otherwise(act)
    return (requests.select(F.lit(source_table).alias("source_table"), "request_id",
                            F.rtrim("principal").alias("principal"), obj.alias("object_name"),
                            act.alias("needed_action"))
            .distinct())


def _normalised(members: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    m = members.select(F.rtrim("principal").alias("principal"), F.lower(F.rtrim("role")).alias("role")).distinct()
    r = rules.select(F.lower(F.rtrim("role")).alias("role"), "object_name",
                     F.upper(F.trim("action")).alias("action"), F.upper(F.trim("effect")).alias("effect")).distinct()
    return m, r


def authorize(requests: DataFrame, members: DataFrame, rules: DataFrame) -> DataFrame:
    """Marks each request allowed or refused; no matching right means refused.

    Rights are resolved for the requests at hand only (requests -> the
    caller's roles -> the broadcast rule table), so screening a batch never
    expands the rights of every customer.  Equivalent to a lookup in
    :func:`effective_permissions`.
    """
    m, r = _normalised(members, rules)
    req = requests.select("source_table", "request_id", "principal", "object_name", "needed_action")
    rr = r.select(F.col("role"), F.col("object_name").alias("_rule_object"), F.col("action").alias("_rule_action"),
                  "effect")
    rights = (req.join(m.hint("merge"), "principal")
                 .join(F.broadcast(rr), "role")
                 .filter((F.col("object_name") == F.col("_rule_object"))
                         & (F.col("needed_action") == F.col("_rule_action")))
                 .groupBy("source_table", "request_id")
                 .agg((F.bool_or(F.col("effect") == "GRANT") & ~F.bool_or(F.col("effect") == "DENY"))
                      .alias("granted")))
    j = req.join(rights.hint("merge"), ["source_table", "request_id"], "left")
    return j.select("source_table", "request_id", "principal", "object_name",
                    F.col("needed_action").alias("action"),
                    (F.coalesce("granted", F.lit(False)) | (F.col("principal") == SUPERUSER)).alias("allowed"))


READABLE_OBJECTS = ("customers", "cards", "products", "shop_orders", "order_items",
                    "own_customer", "own_cards", "catalog", "fulfil_orders", "fulfil_items")
VIEW_BASES = {"catalog": "products", "fulfil_orders": "shop_orders", "fulfil_items": "order_items"}


def read_access(members: DataFrame, effective: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """For every principal and readable object: readable and visible_rows.

    The per-object row counts of the shared tables form a ten-row table built
    here, so broadcasting it is safe; per-caller counts of own rows are
    joined on the principal.
    """
    principals = members.select(F.rtrim("principal").alias("principal")).distinct()
    pairs = principals.select("principal", F.explode(F.array(*[F.lit(o) for o in READABLE_OBJECTS]))
                              .alias("object_name"))
    shared = None
    for obj in READABLE_OBJECTS[:5] + tuple(VIEW_BASES):
        base = VIEW_BASES.get(obj, obj)
        cnt = tables[base].distinct().agg(F.count(F.lit(1)).alias("shared_rows")) \
                          .select(F.lit(obj).alias("object_name"), "shared_rows")
        shared = cnt if shared is None else shared.unionByName(cnt)
    own_c = (tables["customers"].distinct().groupBy(F.rtrim("user_id").alias("principal"))
             .agg(F.count(F.lit(1)).alias("own_rows")).withColumn("object_name", F.lit("own_customer")))
    own_k = (tables["cards"].distinct().groupBy(F.rtrim("owner_id").alias("principal"))
             .agg(F.count(F.lit(1)).alias("own_rows")).withColumn("object_name", F.lit("own_cards")))
    sel = effective.filter(F.col("action") == "SELECT").select("principal", "object_name", "allowed")
    j = (pairs.join(F.broadcast(shared), "object_name", "left")
              .join(own_c.unionByName(own_k), ["principal", "object_name"], "left")
              .join(sel, ["principal", "object_name"], "left"))
    readable = F.coalesce("allowed", F.lit(False)) | (F.col("principal") == SUPERUSER)
    rows = F.coalesce("shared_rows", "own_rows", F.lit(0)).cast("long")
    return j.select("principal", "object_name", readable.alias("readable"),
                    F.when(readable, rows).alias("visible_rows"))


class AccessDenied(PermissionError):
    """Raised when a principal may not read the object it asked for."""


def read_as(tables: dict[str, DataFrame], effective: DataFrame, principal: str, object_name: str) -> DataFrame:
    """The table or view ``principal`` may read under ``object_name``, or raises.

    A view grant holds even where its base table is denied.  The single
    permission lookup is a tiny aggregate; the returned data stays lazy.
    ``tables`` holds customers, cards (clear numbers), products, shop_orders
    and order_items.
    """
    from orderflow.operators import views

    if principal != SUPERUSER:
        ok = (effective.filter((F.col("principal") == principal) & (F.col("object_name") == object_name)
                               & (F.col("action") == "SELECT"))
                       .agg(F.bool_and("allowed").alias("ok")).first())
        if ok is None or not ok["ok"]:
            raise AccessDenied(f"{principal} may not read {object_name}")
    shaped = {
        "own_customer": lambda: views.own_customer(tables["customers"], principal),
        "own_cards": lambda: views.own_cards_masked(tables["cards"], principal),
        "catalog": lambda: views.product_catalog(tables["products"]),
        "fulfil_orders": lambda: views.fulfilment_orders(tables["shop_orders"]),
        "fulfil_items": lambda: views.fulfilment_items(tables["order_items"]),
    }
    if object_name in shaped:
        return shaped[object_name]()
    if object_name in tables:
        return tables[object_name]
    raise KeyError(object_name)
