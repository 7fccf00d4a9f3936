"""Collecting security log files into one table, each file once.

A run takes the files that came since the last one: Spark's file stream keeps
the list of those already read in its checkpoint, so old files are never opened
again.  Every record keeps the name of its file and its position there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.session import new_run_dir
from orderflow.sources.tables import RAW_SCHEMAS
from orderflow.streaming.common import run_to_completion, stream_path


def collect_log_files(spark: SparkSession, path_pattern: str, schema: StructType | str, table: str, checkpoint: str) -> None:
    """Adds the records of all new files that match a path pattern to a Parquet table, with log_file and log_position."""
    records = (spark.readStream.schema(schema).parquet(path_pattern)
               .select("*", F.col("_metadata.file_name").alias("log_file"), F.col("_metadata.row_index").alias("log_position")))
    run_to_completion(records.writeStream.option("path", table).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def collected_security_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of the security log's files, collected into a new table with the place that each was read from."""
    run = new_run_dir(spark, "log-files")
    collect_log_files(spark, stream_path(tables_dir, "audit_events"), RAW_SCHEMAS["audit_events"], f"{run}/records", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/records")
