"""Payment-card checks ahead of charging, and accounts that share cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.cleaning import id_key, norm_status, parse_shop_date
from orderflow.operators.components import connected_components
from orderflow.work import WorkTables

MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{2}$"


def card_expiry(text: Column) -> Column:
    """The last day a card is valid: a full date as written, or the end of the
    month for ``MM/yy``; null when unreadable."""
    parts = F.split(text, "/")
    month_start = F.try_to_date(F.concat(F.lit("20"), parts.getItem(1), F.lit("-"), parts.getItem(0), F.lit("-1")),
                                "y-M-d")
    return F.when(text.rlike(MONTH_YEAR), F.last_day(month_start)).otherwise(parse_shop_date(text))


def card_expiry_report(cards: DataFrame, orders: DataFrame, as_of: Column) -> DataFrame:
    """Cards that are expired on ``as_of``, or whose expiry is unreadable or
    missing, with the number of orders not yet shipped that they pay for.

    Problems: expired, unreadable_expiry, missing_expiry.
    """
    c = cards.select(id_key("card_id").alias("card_id"), id_key("owner_id").alias("owner_id"), "expire_date") \
             .distinct().withColumn("expires_on", card_expiry(F.col("expire_date")))
    problem = (F.when(F.col("expire_date").isNull(), F.lit("missing_expiry"))
                .when(F.col("expires_on").isNull(), F.lit("unreadable_expiry"))
                .when(F.col("expires_on") < as_of, F.lit("expired")))
    bad = c.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    open_orders = (orders.filter(F.coalesce(norm_status("status") != "shipped", F.lit(True)))
                         .select(id_key("order_id").alias("order_id"), id_key("card_id").alias("card_id"))
                         .distinct().groupBy("card_id").agg(F.count(F.lit(1)).alias("open_orders")))
    return (bad.join(open_orders, "card_id", "left")
               .select("card_id", "owner_id", "expire_date", "expires_on", "problem",
                       F.coalesce("open_orders", F.lit(0)).alias("open_orders")))


def accounts_sharing_cards(cards: DataFrame, orders: DataFrame, work: WorkTables) -> DataFrame:
    """Groups of two or more accounts connected by the cards that they own or order with.

    Each card links its users to the first of them, so a card with many
    users adds one link for each, not one for each pair.  Returns user_id,
    group_id (the group's smallest user_id), accounts and cards.
    """
    uses = work.keep(cards.select(id_key("owner_id").alias("user_id"), id_key("card_id").alias("card_id"))
                     .union(orders.select(id_key("user_id"), id_key("card_id")))
                     .where("user_id is not null and card_id is not null").distinct())
    first = work.keep(uses.groupBy("card_id").agg(F.min("user_id").alias("first")))
    groups = connected_components(uses.join(first, "card_id").select(F.col("user_id").alias("a"), F.col("first").alias("b")), work)
    n_accounts = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    n_cards = (first.join(groups, first["first"] == groups["id"]).groupBy("component").agg(F.count("*").alias("cards")))
    return (groups.join(n_accounts.join(n_cards, "component"), "component")
            .select(F.col("id").alias("user_id"), F.col("component").alias("group_id"), "accounts", "cards"))
