"""Intermediate tables of one run, in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import new_run_dir


BROADCAST_ROWS = 1_000_000
"""Tables of a few numbers a row are sent to every executor up to this size (about 16 MB)."""


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table for a broadcast join if it has at most so many rows.

    This spares the other side, often whole texts, a shuffle.  Larger tables
    are joined by a shuffle of both sides.
    """
    return F.broadcast(table) if table.count() <= rows else table


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkTables:
    """Writes intermediate tables as Parquet and reads them back.

    A table that is written once is not computed again when a later step
    needs it twice, and it outlives the executors that made it.  Only tables
    that this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_run_dir(spark, name)
        self._made: dict[int, str] = {}

    def keep(self, df: DataFrame, free_shuffles: bool = False) -> DataFrame:
        """Stores a table; with ``free_shuffles`` Spark removes the shuffle files of this step once it is written."""
        path = f"{self.folder}/{len(self._made)}"
        self._made[len(self._made)] = path
        before = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, "true" if free_shuffles else before)
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored._work_path = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Removes tables that :meth:`keep` returned and that nothing will read again."""
        for table in tables:
            path = getattr(table, "_work_path", None)
            if path in self._made.values():
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)
