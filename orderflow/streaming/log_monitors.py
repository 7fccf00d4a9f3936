"""Windowed monitors over the security log stream.

Copies of a record are dropped within the allowed lateness (event-time
watermark), then records are counted per window.  The stream emits a window
once the watermark passes its end, so each is written exactly once and never
revised; records later than the allowed lateness may be ignored.  Windows that
are still open are counted from the log when a result is read: the checkpoint
never learns of an end, and the next run goes on where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.session import new_run_dir
from orderflow.sources.tables import read_table
from orderflow.streaming.common import read_stream, run_to_completion, with_trigger

DEFAULT_LATENESS = "4 days"


def _deduped(events: DataFrame, lateness: str, keep=None) -> DataFrame:
    """Each record once; ``events`` may be a stream, watermarked here, or a table."""
    e = events.withWatermark("event_time", lateness) if events.isStreaming else events
    if keep is not None:
        e = e.filter(keep)
    return e.dropDuplicatesWithinWatermark(["event_id"]) if events.isStreaming else e.dropDuplicates(["event_id"])


def hourly_counts(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per UTC hour and action: records, failed records and distinct logins.

    Records are first counted per login, so a busy hour is spread over many
    small states instead of one that holds all its logins.
    """
    e = _deduped(events, lateness)
    by_login = e.groupBy(F.window("event_time", "1 hour").alias("w"), "action_id", "server_principal_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("succeeded")).alias("failed"))
    g = by_login.groupBy("w", "action_id").agg(
        F.sum("records").alias("records"),
        F.sum("failed").alias("failed"),
        F.count("server_principal_name").alias("logins"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action_id", "records", "failed", "logins")


def failed_login_bursts(events: DataFrame, lateness: str = DEFAULT_LATENESS, threshold: int = 5) -> DataFrame:
    """Logins with at least ``threshold`` failed logins in a ten-minute window."""
    e = _deduped(events, lateness, F.col("action_id") == "LGIF")
    g = e.groupBy(F.window("event_time", "10 minutes").alias("w"),
                  F.col("server_principal_name").alias("login")).agg(F.count(F.lit(1)).alias("failures"))
    return (g.filter(F.col("failures") >= threshold)
             .select("login", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "failures"))


def start_monitor(spark: SparkSession, monitor: Callable[..., DataFrame], tables_dir: str, sink: str, checkpoint: str,
                  trigger: str | None = "1 minute", lateness: str = DEFAULT_LATENESS,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts :func:`hourly_counts` or :func:`failed_login_bursts` over the log; closed windows go to ``sink``."""
    df = monitor(read_stream(spark, tables_dir, "audit_events", max_files_per_trigger), lateness)
    w = (df.writeStream.format("parquet").outputMode("append")
           .option("path", sink).option("checkpointLocation", checkpoint))
    return with_trigger(w, trigger).start()


def windows_so_far(spark: SparkSession, monitor: Callable[..., DataFrame], tables_dir: str, sink: str) -> DataFrame:
    """The closed windows of a monitor and, counted from the log, those still open.

    Windows close in order of time, so the open ones come after the last in
    the sink, and only that part of the log is read again.
    """
    log = read_table(spark, tables_dir, "audit_events")
    closed = spark.read.schema(monitor(log).schema).parquet(sink)
    last = closed.agg(F.max("window_end").alias("end")).first().end
    return closed.unionByName(monitor(log if last is None else log.where(F.col("event_time") >= F.lit(last))))


def _run(spark: SparkSession, name: str, monitor: Callable[..., DataFrame], tables_dir: str, run_dir: str | None) -> DataFrame:
    d = run_dir or new_run_dir(spark, name)
    run_to_completion(start_monitor(spark, monitor, tables_dir, f"{d}/out", f"{d}/checkpoint", trigger=None))
    return windows_so_far(spark, monitor, tables_dir, f"{d}/out")


def stream_security_log_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs the hourly monitor over what is new in the log and returns all windows.

    A later run with the same ``run_dir`` goes on from there.
    """
    return _run(spark, "log-counts", hourly_counts, tables_dir, run_dir) \
        .select("window_start", "action_id", "records", "failed", "logins")


def stream_failed_login_bursts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs the burst monitor over what is new in the log; returns every flagged (login, window).

    A later run with the same ``run_dir`` goes on from there.
    """
    return _run(spark, "login-bursts", failed_login_bursts, tables_dir, run_dir)
