"""Before-and-after change history of products.

The before and after images of the touched rows are matched with a full
outer join on the key: a row only after is an INSERT, only before a DELETE,
on both sides an UPDATE (even when nothing changed).  Only touched rows are
joined, never the whole table.  Costs in the images must already be
ciphertext: the history never holds clear costs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.ordered import next_in_order

AUDITED = ("name", "quantity", "description", "cost_price", "sales_price", "discount")


def audit_changes(before: DataFrame, after: DataFrame, touched: DataFrame, event_time: dt.datetime,
                  login: str, user: str | None = None, statement: str | None = None,
                  key: str = "product_id", columns: tuple[str, ...] = AUDITED) -> DataFrame:
    """One audit row per touched key present before or after the change."""
    b = before.join(touched, key, "left_semi").select(key, F.lit(True).alias("_b"),
                                                      *[F.col(c).alias(f"old_{c}") for c in columns])
    a = after.join(touched, key, "left_semi").select(key, F.lit(True).alias("_a"),
                                                     *[F.col(c).alias(f"new_{c}") for c in columns])
    j = b.join(a, key, "full_outer")
    kind = (F.when(F.col("_b").isNull(), F.lit("INSERT")).when(F.col("_a").isNull(), F.lit("DELETE"))
             .otherwise(F.lit("UPDATE")))
    pairs = [F.col(f"{p}_{c}") for c in columns for p in ("old", "new")]
    return j.select(F.lit(event_time).cast("timestamp").alias("event_time"), F.lit(login).alias("login_name"),
                    F.lit(user if user is not None else login).alias("user_name"), kind.alias("instruction_type"),
                    F.lit(statement).cast("string").alias("statement"), key, *pairs)


def history_newest_first(audit: DataFrame) -> DataFrame:
    return audit.orderBy(F.desc("event_time"))


def replay(before: DataFrame, audit: DataFrame, key: str = "product_id",
           columns: tuple[str, ...] = AUDITED) -> DataFrame:
    """Rebuilds a table from a snapshot and the audit rows written after it.

    For every audited key the newest row wins: an INSERT or UPDATE gives its
    new values, a DELETE removes the key.  The newest row per key comes from
    a partially aggregated ``max_by``, so a busy key is still one small group.
    """
    last = (audit.groupBy(key)
                 .agg(F.max_by(F.struct("instruction_type", *[f"new_{c}" for c in columns]), "event_time")
                      .alias("_l")))
    kept = before.join(last.select(key), key, "left_anti").select(key, *columns)
    changed = (last.filter(F.col("_l.instruction_type") != "DELETE")
                   .select(key, *[F.col(f"_l.new_{c}").alias(c) for c in columns]))
    return kept.unionByName(changed)


CATALOG = ("name", "quantity", "description", "sales_price", "discount")


def table_as_of(current: DataFrame, audit: DataFrame, instant: dt.datetime, key: str = "product_id",
                columns: tuple[str, ...] = CATALOG) -> DataFrame:
    """A table as it stood at ``instant``, from today's rows and the change history.

    The last change up to the instant gives its new values.  Without one, the
    first change after it gives its old values, and rows that never changed
    hold as they are.  Keys that did not exist at the time are left out.
    """
    at, when = F.lit(instant).cast("timestamp"), F.struct("event_time", "audit_id")
    image = lambda side, absent: F.struct((F.col("instruction_type") != absent).alias("_exists"),
                                          *[F.col(f"{side}_{c}").alias(c) for c in columns])
    past, later = F.col("event_time") <= at, F.col("event_time") > at
    changes = audit.groupBy(key).agg(F.max_by(image("new", "DELETE"), F.when(past, when)).alias("_past"),
                                     F.min_by(image("old", "INSERT"), F.when(later, when)).alias("_later"))
    stored = current.select(key, F.struct(F.lit(True).alias("_exists"), *columns).alias("_stored"))
    return (stored.join(changes, key, "full_outer").select(key, F.coalesce("_past", "_later", "_stored").alias("_row"))
            .where("_row._exists").select(key, *[F.col(f"_row.{c}").alias(c) for c in columns]))


def check_history(current: DataFrame, audit: DataFrame, key: str = "product_id", columns: tuple[str, ...] = CATALOG) -> DataFrame:
    """Whether each key's changes follow from one another and lead to today's row.

    A break is a change that does not start from what the one before it left: an
    insert of a row that exists, a change of one that doesn't, or other old values.
    Returns the key, changes, breaks, first_break (its audit_id) and
    matches_catalog; rows without history match.
    """
    image = lambda side: F.struct(*[F.col(f"{side}{c}").alias(c) for c in columns])
    h = audit.select(key, "audit_id", "event_time", F.col("instruction_type").alias("kind"), image("old_").alias("old"),
                     image("new_").alias("new")).dropDuplicates(["audit_id"])
    day = F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000))
    h = next_in_order(h, key, ["event_time", "audit_id"], day, ["audit_id", "event_time", "kind", "old"])
    gone = F.col("kind") == "DELETE"
    follows = F.when(F.col("next_kind") == "INSERT", gone).otherwise(~gone & F.col("new").eqNullSafe(F.col("next_old")))
    broken = F.col("next_audit_id").isNotNull() & ~follows
    per_key = h.groupBy(key).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(broken).alias("breaks"),
        F.min_by("next_audit_id", F.when(broken, F.struct("next_event_time", "next_audit_id"))).alias("first_break"),
        F.max_by(F.struct("kind", "new"), F.struct("event_time", "audit_id")).alias("last"))
    stored = current.select(key, image("").alias("stored")).distinct()
    matches = (F.when(F.col("last").isNull(), True).when(F.col("last.kind") == "DELETE", F.col("stored").isNull())
                .otherwise(F.col("stored").eqNullSafe(F.col("last.new"))))
    return (per_key.join(stored, key, "full_outer").groupBy(key)
            .agg(F.coalesce(F.max("changes"), F.lit(0)).alias("changes"), F.coalesce(F.max("breaks"), F.lit(0)).alias("breaks"),
                 F.max("first_break").alias("first_break"), F.bool_or(matches).alias("matches_catalog")))
