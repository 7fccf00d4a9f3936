"""Login sessions maintained continuously from the security log stream.

Each micro-batch joins the new login and logout records to the carried
state and re-pairs them with the same bucketed "next record per login" step
as the batch report, entirely in Spark SQL (no per-login Python), so a login
that writes a third of the log is still split over many tasks.

The state per login holds only the records whose pairing could still
change: every record at or after the watermark (the largest event time seen,
minus the allowed lateness), plus the last record before it, since a future
record can only land after the watermark.  A login whose last old record is
a logout needs none.  Records later than the lateness are ignored.

Sessions are emitted in update style: every session touched by a batch is
written with the batch id, and readers take the latest version per
start_event_id.  State, sessions and a commit marker are written per batch;
a replayed batch that committed is skipped, a half-written one is redone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.security_log import LOGIN, LOGOUT, pair_sessions
from orderflow.streaming.common import BatchLedger, read_stream, run_to_completion, with_trigger

DEFAULT_LATENESS = dt.timedelta(days=4)
EVENT_COLUMNS = ("login", "event_id", "event_time", "action_id")


class SessionState:
    """Carried records and the event-time high mark as of the last committed batch."""

    def __init__(self, spark: SparkSession, state_dir: str, sink: str, lateness: dt.timedelta = DEFAULT_LATENESS):
        self.spark, self.state_dir, self.sink, self.lateness = spark, state_dir, sink, lateness
        self.ledger = BatchLedger(spark, state_dir)

    def _previous(self, batch_id: int) -> tuple[DataFrame, dt.datetime | None]:
        prev = self.ledger.latest_before(batch_id)
        if prev is None:
            return self.spark.createDataFrame(
                [], "login string, event_id long, event_time timestamp, action_id string"), None
        last, extra = prev
        return self.spark.read.parquet(f"{self.state_dir}/records/batch_id={last}"), extra["high_mark"]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.is_committed(batch_id):
            return
        carried, high = self._previous(batch_id)
        watermark = (high - self.lateness) if high is not None else None
        new = (batch.filter(F.col("action_id").isin(LOGIN, LOGOUT))
                    .select(F.col("server_principal_name").alias("login"), "event_id", "event_time", "action_id"))
        if watermark is not None:
            new = new.filter(F.col("event_time") >= F.lit(watermark))
        records = carried.unionByName(new).dropDuplicates(["event_id"]).persist()
        try:
            touched_logins = new.select("login").distinct()
            affected = records.join(touched_logins, "login", "left_semi")
            sessions = pair_sessions(affected)
            sessions.withColumn("batch_id", F.lit(batch_id)) \
                    .write.mode("overwrite").parquet(f"{self.sink}/batch_id={batch_id}")
            seen = records.agg(F.max("event_time")).first()[0]
            high_now = max([t for t in (high, seen) if t is not None], default=None)
            self._write_state(records, high_now, batch_id)
        finally:
            records.unpersist()

    def _write_state(self, records: DataFrame, high: dt.datetime | None, batch_id: int) -> None:
        d = self.state_dir
        if high is None:
            keep = records
        else:
            wm = F.lit(high - self.lateness)
            recent = records.filter(F.col("event_time") >= wm)
            last_old = (records.filter(F.col("event_time") < wm).groupBy("login")
                        .agg(F.max_by(F.struct(*EVENT_COLUMNS[1:]), F.struct("event_time", "event_id")).alias("r"))
                        .select("login", "r.*")
                        .filter(F.col("action_id") == LOGIN))
            keep = recent.unionByName(last_old)
        keep.write.mode("overwrite").parquet(f"{d}/records/batch_id={batch_id}")
        self.ledger.commit(batch_id, "high_mark timestamp", (high,))


def start_sessions(spark: SparkSession, tables_dir: str, sink: str, checkpoint: str,
                   trigger: str | None = "1 second", lateness: dt.timedelta = DEFAULT_LATENESS,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends each micro-batch's session versions (tagged with the batch id) to ``sink``."""
    state = SessionState(spark, f"{checkpoint}/session_state", sink, lateness)
    stream = read_stream(spark, tables_dir, "audit_events", max_files_per_trigger)
    w = stream.writeStream.foreachBatch(lambda df, bid: state.apply(df, bid)).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def current_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """The latest version of every session written to ``sink``."""
    v = spark.read.parquet(sink)
    latest = v.groupBy("start_event_id").agg(F.max_by(F.struct("login", "session_start", "end_event_id",
                                                               "session_end"), "batch_id").alias("s"))
    return latest.select(F.col("s.login").alias("login"), "start_event_id",
                         F.col("s.session_start").alias("session_start"),
                         F.col("s.end_event_id").alias("end_event_id"), F.col("s.session_end").alias("session_end"))


def stream_user_sessions(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs the session stream over the whole log; returns the latest version of every session."""
    from orderflow.session import new_run_dir
    d = run_dir or new_run_dir(spark, "sessions")
    run_to_completion(start_sessions(spark, tables_dir, f"{d}/sessions", f"{d}/checkpoint", trigger=None))
    return current_sessions(spark, f"{d}/sessions")
