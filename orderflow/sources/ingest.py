"""Typed loading of the raw shop tables with a quarantine for bad rows.

Each table is read with its explicit schema and cleaned: ids lose trailing
spaces, statuses are trimmed and lower-cased, and text dates become dates.
Exact repeats then count once.  A row is quarantined when a required value
is missing or its key is held by more than one distinct row (every row of
such a key goes).  One grouping on all columns yields the distinct rows
together with how many raw rows each stands for, so counting raw,
collapsed, quarantined and written rows takes no extra pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.cleaning import id_key, norm_status, parse_shop_date
from orderflow.sources.tables import read_table

ID_COLUMNS = ("user_id", "card_id", "owner_id", "product_id", "order_id")
KEYS = {"customers": ("user_id",), "cards": ("card_id",), "products": ("product_id",),
        "shop_orders": ("order_id",), "order_items": ("order_id", "product_id")}
REQUIRED = {"customers": ("password", "first_name", "last_name"),
            "cards": ("card_number", "holder_name", "owner_id"),
            "products": ("quantity",),
            "shop_orders": ("user_id", "card_id"),
            "order_items": ()}
DATE_COLUMNS = ("order_date", "expire_date")


def clean_columns(df: DataFrame) -> DataFrame:
    """Trailing spaces off ids, normalised status, parsed dates; other text as is."""
    exprs: dict[str, Column] = {}
    for c in df.columns:
        if c in ID_COLUMNS:
            exprs[c] = id_key(c)
        elif c == "status":
            exprs[c] = norm_status(c)
        elif c in DATE_COLUMNS:
            exprs[c] = parse_shop_date(c)
    return df.withColumns(exprs)


def classify(table: str, raw: DataFrame) -> DataFrame:
    """Distinct cleaned rows with ``_copies`` (raw rows behind each) and ``reason``
    (null for rows to write, else missing_value or duplicate_key)."""
    cleaned = clean_columns(raw)
    cols = cleaned.columns
    key = list(KEYS[table])
    distinct = cleaned.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_key_rows"))
                       .select(*[F.col(k).alias(f"_k_{k}") for k in key], "_key_rows"))
    j = distinct.join(per_key, [distinct[k].eqNullSafe(per_key[f"_k_{k}"]) for k in key], "left")
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key + list(REQUIRED[table])])
    reason = F.when(missing, F.lit("missing_value")).when(F.col("_key_rows") > 1, F.lit("duplicate_key"))
    return j.select(*cols, "_copies", reason.alias("reason"))


def ingest_stats(table: str, classified: DataFrame) -> DataFrame:
    """table_name, rows_read, rows_collapsed, rows_quarantined, rows_written."""
    return classified.agg(
        F.sum("_copies").cast("long").alias("rows_read"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("rows_collapsed"),
        F.count("reason").alias("rows_quarantined"),
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
    ).select(F.lit(table).alias("table_name"), "rows_read", "rows_collapsed", "rows_quarantined", "rows_written")


def quarantine_rows(table: str, classified: DataFrame) -> DataFrame:
    """Quarantined rows of any table as table_name, reason and the row as JSON."""
    cols = [c for c in classified.columns if c not in ("_copies", "reason")]
    return classified.filter(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"), "reason", F.to_json(F.struct(*cols)).alias("row"))


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [ingest_stats(t, classify(t, read_table(spark, tables_dir, t))) for t in KEYS]
    return reduce(DataFrame.unionByName, parts)
