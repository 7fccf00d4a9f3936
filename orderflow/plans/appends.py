"""Appending batches of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import appends
from orderflow.plans.io import write_table
from orderflow.session import cut_lineage


def run_append_rows(spark: SparkSession, base: DataFrame, batch: DataFrame, orders: DataFrame, products: DataFrame,
                    out_dir: str) -> dict[str, str]:
    """Checks the whole batch first, stores the verdicts, and only then writes
    the combined lines table and the rejected rows."""
    checked = cut_lineage(appends.check_new_lines(base, batch, orders, products))
    return {"rejected": write_table(checked.filter("NOT accepted"), out_dir, "rejected_lines"),
            "order_items": write_table(appends.combined_lines(base, checked), out_dir, "order_items")}
