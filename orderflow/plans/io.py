"""Writing job outputs safely."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def _norm(p: str) -> str:
    p = p[len("file:"):] if p.startswith("file:") else p
    return os.path.normpath(p).rstrip("/")


def check_output_dir(out_dir: str, tables_dir: str) -> None:
    """Refuse to write into the folder the job reads from (or inside it)."""
    o, t = _norm(out_dir), _norm(tables_dir)
    if o == t or o.startswith(t + "/"):
        raise ValueError("output folder must differ from the input table folder")


def write_table(df: DataFrame, out_dir: str, name: str, partition_by: list[str] | None = None) -> str:
    path = f"{out_dir.rstrip('/')}/{name}.parquet"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
