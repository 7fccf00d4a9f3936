"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Settings for large clusters (tens of terabytes per job).  Shuffles start
# wide and adaptive execution merges partitions to about 256 MB by size, so
# the same jobs fit small and large inputs; skewed partitions above 1 GB are
# split; files are read in 256 MB splits.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "orderflow", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Return a session with the settings every job here relies on.

    Times are UTC throughout, and adaptive execution is on so that joins
    against small tables become broadcasts only after their real size is
    known, and skewed shuffle partitions are split at run time.
    ``cluster=True`` adds :data:`CLUSTER_CONF`; ``conf`` overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    This is the cluster's ``spark.checkpoint.dir``; when a session has none,
    the warehouse folder is used instead.  Both are shared locations on a
    cluster, never a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/orderflow/{name}-{uuid.uuid4().hex[:12]}"


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes what :func:`cut_lineage` wrote inside the block when the block ends.

    For jobs that run on and on, such as streams.  No DataFrame made from
    these tables may be used afterwards.
    """
    written: list[str] = []
    before = _temporary.set(written)
    try:
        yield
    finally:
        _temporary.reset(before)
        for path in written:
            where = spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame with a short plan.

    Writes Parquet into the shared checkpoint folder (or :func:`work_dir`),
    so that it survives executor loss, and reads it back.  Unlike a checkpoint, which keeps every shuffle partition
    as a task of its own in all later steps, files are read in as many tasks
    as their size needs, so loops that unite many such tables stay cheap.
    """
    spark = df.sparkSession
    path = f"{spark.sparkContext.getCheckpointDir() or work_dir(spark)}/orderflow/lineage-{uuid.uuid4().hex[:12]}"
    if (written := _temporary.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_utc(spark: SparkSession) -> None:
    """Jobs on timestamps assume a UTC session: wall-clock conversions and
    UTC dates rely on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
