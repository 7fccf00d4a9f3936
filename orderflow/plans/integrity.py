"""Integrity checks over the five shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import integrity, protection
from orderflow.plans.io import check_output_dir, write_table
from orderflow.sources.tables import read_table

SHOP_TABLES = tuple(integrity.KEYS)


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in SHOP_TABLES}


def _per_table(spark, tables_dir, fn) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reduce(DataFrame.unionByName, [fn(name, t[name]) for name in SHOP_TABLES])


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by more than one distinct row, in each shop table."""
    return _per_table(spark, tables_dir, integrity.duplicate_keys)


def missing_required_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows missing a value the schema requires."""
    return _per_table(spark, tables_dir, integrity.missing_required_values)


def type_bound_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than their declared fifty characters."""
    return _per_table(spark, tables_dir, integrity.type_bound_violations)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card owners, line orders and line products pointing at no existing parent."""
    t = _tables(spark, tables_dir)
    return integrity.orphan_references(t["customers"], t["cards"], t["shop_orders"], t["order_items"],
                                       t["products"])


def foreign_card_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders paid with a card that does not belong to the buyer."""
    return integrity.foreign_card_orders(read_table(spark, tables_dir, "shop_orders"),
                                         read_table(spark, tables_dir, "cards"))


def discount_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose discount is not strictly between zero and one."""
    return integrity.discount_out_of_range(read_table(spark, tables_dir, "products"))


def invalid_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose status is outside the four allowed values."""
    return integrity.invalid_order_status(read_table(spark, tables_dir, "shop_orders"))


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every integrity rule over the five shop tables: one row per distinct violation."""
    return integrity.integrity_report(_tables(spark, tables_dir))


def run_integrity_report(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Writes the violation table, partitioned by table name.

    Each input is read from its files once: the five tables are cached
    (memory, spilling to disk) for the run, since every table feeds
    several rules.
    """
    from pyspark import StorageLevel

    check_output_dir(out_dir, tables_dir)
    tables = {t: df.persist(StorageLevel.MEMORY_AND_DISK) for t, df in _tables(spark, tables_dir).items()}
    try:
        return write_table(integrity.integrity_report(tables), out_dir, "violations", ["table_name"])
    finally:
        for df in tables.values():
            df.unpersist()


def margin_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose clear cost is unreadable or above the net price."""
    return protection.margin_violations(read_table(spark, tables_dir, "products"))


def key_change_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change requests whose assigned fields include the key of the row they edit."""
    pr = read_table(spark, tables_dir, "product_requests")
    ar = read_table(spark, tables_dir, "account_requests")
    parts = [
        pr.filter((F.col("action") != "insert") & F.array_contains("assigned", "product_id"))
          .select(F.lit("product_requests").alias("source_table"), "request_id", "principal",
                  F.lit("product_id").alias("key_column")),
        ar.filter((F.col("action") == "update_profile") & F.array_contains("assigned", "user_id"))
          .select(F.lit("account_requests").alias("source_table"), "request_id", "principal",
                  F.lit("user_id").alias("key_column")),
        ar.filter(F.col("action").isin("update_card", "delete_card") & F.array_contains("assigned", "card_id"))
          .select(F.lit("account_requests").alias("source_table"), "request_id", "principal",
                  F.lit("card_id").alias("key_column")),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def ingest_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: rows read, collapsed as repeats, quarantined and written."""
    from orderflow.sources.ingest import ingest_report
    return ingest_report(spark, tables_dir)


def run_ingest_shop_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the cleaned typed tables, the quarantine and the per-table report.

    Each table's classification is checkpointed once and feeds all three outputs.
    """
    from orderflow.session import cut_lineage
    from orderflow.sources import ingest

    check_output_dir(out_dir, tables_dir)
    out, stats, quarantine = {}, [], []
    for t in ingest.KEYS:
        c = cut_lineage(ingest.classify(t, read_table(spark, tables_dir, t)))
        out[t] = write_table(c.filter(F.col("reason").isNull()).drop("_copies", "reason"), out_dir, t)
        stats.append(ingest.ingest_stats(t, c))
        quarantine.append(ingest.quarantine_rows(t, c))
    out["quarantine"] = write_table(reduce(DataFrame.unionByName, quarantine), out_dir, "quarantine", ["table_name"])
    out["report"] = write_table(reduce(DataFrame.unionByName, stats), out_dir, "ingest_report")
    return out
