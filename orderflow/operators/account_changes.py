"""Customers' self-service changes to their own profile and cards.

The caller (``principal``) may only touch their own rows.  Passwords and card
numbers are encrypted only when newly supplied, under the caller-supplied
key, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.cleaning import id_key
from orderflow.functions.crypto import encrypt_text
from orderflow.operators.requests import first_failing, mark_applied, of_action, resolve_conflicts, trim_ids

PROFILE_FIELDS = ("email", "password", "first_name", "last_name", "address", "phone")
CARD_COLUMNS = ("card_id", "card_number", "holder_name", "expire_date", "cvc_code", "billing_address", "owner_id")


def _assigned(field: str):
    return F.array_contains(F.col("assigned"), F.lit(field))


def _profiles(customers: DataFrame) -> DataFrame:
    """One current row per trimmed user_id (the smallest where copies disagree)."""
    c = customers.withColumn("user_id", id_key("user_id"))
    g = c.groupBy("user_id").agg(F.min(F.struct(*PROFILE_FIELDS)).alias("_cur"))
    return g.select("user_id", *[F.col(f"_cur.{f}").alias(f"cur_{f}") for f in PROFILE_FIELDS]) \
            .withColumn("_exists", F.lit(True))


def update_own_profile(requests: DataFrame, customers: DataFrame, key: bytes) -> dict:
    """Applies assigned profile fields to the caller's own row.

    Reasons key_change, not_own, not_found, missing_value, conflict.
    Returns results, customers (password column encrypted where newly set)
    and rejected requests.
    """
    r = trim_ids(of_action(requests, "update_profile"), "principal", "user_id")
    r = r.join(_profiles(customers), "user_id", "left")
    required_null = F.lit(False)
    for f in ("password", "first_name", "last_name"):
        required_null = required_null | (_assigned(f) & F.col(f).isNull())
    r = r.withColumn("reason", first_failing(
        ("key_change", _assigned("user_id")),
        ("not_own", F.coalesce(F.col("user_id") != F.col("principal"), F.lit(True))),
        ("not_found", F.col("_exists").isNull()),
        ("missing_value", required_null)))
    r = mark_applied(resolve_conflicts(r, ["user_id"]))
    r = r.withColumns({f"new_{f}": F.when(_assigned(f), F.col(f)).otherwise(F.col(f"cur_{f}")) for f in PROFILE_FIELDS})
    supplied = {f: F.col(f) for f in PROFILE_FIELDS} | {"password": encrypt_text(F.col("password"), key)}
    edits = r.filter("applied").select("user_id", *[F.when(_assigned(f), F.struct(v.alias("value"))).alias(f"_new_{f}")
                                                    for f, v in supplied.items()])
    # every stored row of the user gets the assigned fields and keeps its others
    new_customers = (customers.withColumn("user_id", id_key("user_id")).join(edits, "user_id", "left")
                     .withColumns({f: F.when(F.col(f"_new_{f}").isNotNull(), F.col(f"_new_{f}.value")).otherwise(F.col(f))
                                   for f in PROFILE_FIELDS}).select(*customers.columns))
    res = r.select("request_id", "applied", "reason",
                   *[F.when(F.col("applied"), F.col(f"new_{f}")).alias(f) for f in PROFILE_FIELDS if f != "password"])
    return {"results": res, "customers": new_customers}


def _cards(cards: DataFrame) -> DataFrame:
    return cards.withColumns({"card_id": id_key("card_id"), "owner_id": id_key("owner_id")})


def insert_own_cards(requests: DataFrame, customers: DataFrame, cards: DataFrame, key: bytes) -> dict:
    """Adds cards owned by the caller, whatever owner the request names.

    Reasons not_found (caller is no customer), duplicate_key, missing_value, conflict.
    """
    users = customers.select(id_key("user_id").alias("principal")).distinct().withColumn("_user", F.lit(True))
    known = _cards(cards).select("card_id").distinct().withColumn("_card", F.lit(True))
    r = (trim_ids(of_action(requests, "add_card"), "principal", "card_id")
         .join(users, "principal", "left").join(known, "card_id", "left"))
    r = r.withColumn("reason", first_failing(
        ("not_found", F.col("_user").isNull()),
        ("duplicate_key", F.col("_card").isNotNull()),
        ("missing_value", F.col("card_number").isNull() | F.col("holder_name").isNull())))
    r = mark_applied(resolve_conflicts(r, ["card_id"]))
    new_rows = r.filter("applied").select(
        "card_id", encrypt_text(F.col("card_number"), key).alias("card_number"), "holder_name", "expire_date",
        "cvc_code", "billing_address", F.col("principal").alias("owner_id"))
    res = r.select("request_id", "card_id", "applied", "reason",
                   F.when(F.col("applied"), F.col("principal")).alias("owner_id"))
    return {"results": res, "cards": cards.select(*CARD_COLUMNS).unionByName(new_rows)}


def update_own_cards(requests: DataFrame, cards: DataFrame) -> dict:
    """Applies assigned holder name and billing address to the caller's own card rows.

    Other assigned fields are ignored.  Reasons not_found, not_own,
    missing_value, conflict.
    """
    r = trim_ids(of_action(requests, "update_card"), "principal", "card_id")
    owned = (_cards(cards).select("card_id", F.col("owner_id").alias("principal")).distinct()
             .withColumn("_own", F.lit(True)))
    known = _cards(cards).select("card_id").distinct().withColumn("_card", F.lit(True))
    r = r.join(known, "card_id", "left").join(owned, ["card_id", "principal"], "left")
    r = r.withColumn("reason", first_failing(
        ("not_found", F.col("_card").isNull()),
        ("not_own", F.col("_own").isNull()),
        ("missing_value", _assigned("holder_name") & F.col("holder_name").isNull())))
    r = mark_applied(resolve_conflicts(r, ["card_id"]))
    upd = r.filter("applied").select("card_id", F.col("principal").alias("owner_id"),
                                     _assigned("holder_name").alias("_set_h"), F.col("holder_name").alias("_h"),
                                     _assigned("billing_address").alias("_set_b"), F.col("billing_address").alias("_b"))
    c = _cards(cards).join(upd, ["card_id", "owner_id"], "left")
    new_cards = c.select("card_id", "card_number",
                         F.when(F.col("_set_h"), F.col("_h")).otherwise(F.col("holder_name")).alias("holder_name"),
                         "expire_date", "cvc_code",
                         F.when(F.col("_set_b"), F.col("_b")).otherwise(F.col("billing_address"))
                          .alias("billing_address"),
                         "owner_id")
    after = (new_cards.join(upd.select("card_id", "owner_id"), ["card_id", "owner_id"], "left_semi")
             .groupBy("card_id", "owner_id")
             .agg(F.min("holder_name").alias("a_h"), F.min("billing_address").alias("a_b")))
    res = (r.join(after.withColumnRenamed("owner_id", "principal"), ["card_id", "principal"], "left")
            .select("request_id", "applied", "reason", F.when(F.col("applied"), F.col("a_h")).alias("holder_name"),
                    F.when(F.col("applied"), F.col("a_b")).alias("billing_address")))
    return {"results": res, "cards": new_cards}


def delete_own_cards(requests: DataFrame, cards: DataFrame, orders: DataFrame) -> dict:
    """Deletes the caller's rows of a card unless an order was paid with it.

    Reasons not_found, not_own, referenced, conflict.
    """
    r = trim_ids(of_action(requests, "delete_card"), "principal", "card_id")
    owned = (_cards(cards).select("card_id", F.col("owner_id").alias("principal")).distinct()
             .withColumn("_own", F.lit(True)))
    known = _cards(cards).select("card_id").distinct().withColumn("_card", F.lit(True))
    used = orders.select(id_key("card_id").alias("card_id")).distinct().withColumn("_used", F.lit(True))
    r = (r.join(known, "card_id", "left").join(owned, ["card_id", "principal"], "left")
          .join(used, "card_id", "left"))
    r = r.withColumn("reason", first_failing(
        ("not_found", F.col("_card").isNull()),
        ("not_own", F.col("_own").isNull()),
        ("referenced", F.col("_used").isNotNull())))
    r = mark_applied(resolve_conflicts(r, ["card_id"]))
    gone = r.filter("applied").select("card_id", F.col("principal").alias("owner_id"))
    new_cards = _cards(cards).join(gone, ["card_id", "owner_id"], "left_anti")
    return {"results": r.select("request_id", "card_id", "applied", "reason"), "cards": new_cards}
