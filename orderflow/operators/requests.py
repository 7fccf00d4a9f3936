"""Shared handling of request batches.

A request stands for one call of a shop procedure.  Batches are processed
whole: each request is either applied or rejected with the first reason it
fails.  Among requests that pass every other check for the same key, the
lowest request_id wins and the rest are rejected as ``conflict``; the
winner per key is found with a partially aggregated ``min``, so a busy key
does not pile into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.cleaning import id_key

REQUEST_ID_BUCKET = 1 << 20


def of_action(requests: DataFrame, action: str) -> DataFrame:
    """Requests of one kind, exact repeats once (rows equal in request_id are copies)."""
    return requests.filter(F.col("action") == F.lit(action)).dropDuplicates(["request_id"])


def trim_ids(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: id_key(c) for c in cols})


def first_failing(*checks: tuple[str, Column]) -> Column:
    """The name of the first check whose condition is true, else null."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in checks])


def resolve_conflicts(df: DataFrame, key: list[str], reason: str = "reason") -> DataFrame:
    """Rejects as ``conflict`` every passing request but the lowest request_id per key."""
    winners = (df.filter(F.col(reason).isNull()).groupBy(*key)
                 .agg(F.min("request_id").alias("_winner")))
    out = df.join(winners.hint("merge"), key, "left")
    r = F.when(F.col(reason).isNull() & (F.col("request_id") != F.col("_winner")), F.lit("conflict")) \
         .otherwise(F.col(reason))
    return out.withColumn(reason, r).drop("_winner")


def mark_applied(df: DataFrame, reason: str = "reason") -> DataFrame:
    return df.withColumn("applied", F.col(reason).isNull())


def resubmitted(requests: DataFrame, content: list[str]) -> DataFrame:
    """Requests whose content repeats an earlier request_id's.

    Nulls count as equal to nulls (grouping treats them alike).  Returns
    request_id, first_request_id and the number of request_ids sharing the
    content, for every request after the first.
    """
    r = requests.select("request_id", *content).dropDuplicates(["request_id"])
    g = (r.groupBy(*content).agg(F.min("request_id").alias("first_request_id"),
                                 F.count(F.lit(1)).alias("copies"))
          .filter(F.col("copies") > 1)
          .select(*[F.col(c).alias(f"_g_{c}") for c in content], "first_request_id", "copies"))
    cond = [r[c].eqNullSafe(g[f"_g_{c}"]) for c in content]
    j = r.join(g, cond, "inner")
    return (j.filter(F.col("request_id") != F.col("first_request_id"))
             .select("request_id", "first_request_id", "copies"))
