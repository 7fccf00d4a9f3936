"""Continuous capture of login, logout and permission records into date-partitioned log files.

Copies of a record (the same event_id read twice) are dropped however far
apart they arrive, and a first copy is kept however late its file comes.  For
this the state holds every captured event_id, eight bytes each; on a busy log
run the stream with the RocksDB state store, which keeps it on disk.  The
file sink's commit log makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.streaming.common import BatchLedger, read_stream, run_to_completion, with_trigger

CAPTURED_ACTIONS = ("LGIS", "LGO", "LGIF", "G", "R", "D")
CAPTURED_COLUMNS = ("event_id", "event_time", "event_date", "action_id", "succeeded", "server_principal_name",
                    "database_principal_name", "target_database_principal_name", "object_name", "statement",
                    "audit_file", "audit_file_offset")
RECORDS_PER_FILE = 1_000_000
"""About 128 MB of records."""

SECONDS_PER_DAY = 86_400


def captured_events(stream: DataFrame) -> DataFrame:
    """First copies of the captured kinds of records, with the UTC date of event_time in any session."""
    utc_date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("event_time") / SECONDS_PER_DAY).cast("int"))
    return (stream.filter(F.col("action_id").isin(*CAPTURED_ACTIONS)).dropDuplicates(["event_id"])
                  .withColumn("event_date", utc_date).select(*CAPTURED_COLUMNS))


def _by_date(records: DataFrame, records_per_file: int) -> DataFrame:
    """Deals records to tasks so that each date has as many writers as it has files' worth of records.

    Ids are given in written order, so the records of an ordinary day lie in
    one or two blocks of ids, and only those of a very busy one in several.
    """
    return records.repartition("event_date", F.floor(F.col("event_id") / records_per_file))


def start_capture(spark: SparkSession, tables_dir: str, sink: str, checkpoint: str,
                  trigger: str | None = "1 second", max_files_per_trigger: int | None = None,
                  records_per_file: int = RECORDS_PER_FILE) -> StreamingQuery:
    """Starts the capture; ``trigger=None`` processes what is available and stops."""
    df = captured_events(read_stream(spark, tables_dir, "audit_events", max_files_per_trigger))
    df = _by_date(df, records_per_file)
    w = (df.writeStream.format("parquet").outputMode("append").partitionBy("event_date")
           .option("path", sink).option("checkpointLocation", checkpoint))
    return with_trigger(w, trigger).start()


def _loose_files(spark: SparkSession, sink: str, ledger: BatchLedger) -> list[str]:
    """The files that the sink has committed and no compaction has taken in."""
    markers = ledger.markers()
    taken = {r.file for r in markers.select(F.explode("files").alias("file")).collect()} if markers else set()
    return sorted(set(spark.read.parquet(sink).inputFiles()) - taken)


def compact_captured(spark: SparkSession, sink: str, archive: str, records_per_file: int = RECORDS_PER_FILE) -> int:
    """Gathers the small files that the stream has left since the last compaction; returns how many.

    A stream that runs every second leaves thousands of files a day.  Their
    records are written to ``archive``, one file for each date and million
    records or so, and a marker names the files taken in.  The stream's own
    files stay, so the stream and its readers may go on meanwhile, and an
    interrupted compaction is simply repeated.
    """
    ledger = BatchLedger(spark, archive)
    files = _loose_files(spark, sink, ledger)
    if files:
        number = max(ledger.committed_ids(), default=-1) + 1
        rows = _by_date(spark.read.option("basePath", sink).parquet(*files), records_per_file)
        rows.write.mode("overwrite").partitionBy("event_date").parquet(f"{archive}/rows/run={number}")
        ledger.commit(number, "files array<string>", (files,))
    return len(files)


def read_captured(spark: SparkSession, sink: str, archive: str | None = None) -> DataFrame:
    """The captured log as committed by the sink (partial writes are never visible).

    With ``archive``, records come from the compacted files as far as these go.
    """
    if archive is None:
        return spark.read.parquet(sink).select(*CAPTURED_COLUMNS)
    ledger = BatchLedger(spark, archive)
    runs, files = ledger.committed_ids(), _loose_files(spark, sink, ledger)
    parts = [(f"{archive}/rows", [f"{archive}/rows/run={n}" for n in runs]), (sink, files)]
    tables = [spark.read.option("basePath", base).parquet(*paths).select(*CAPTURED_COLUMNS) for base, paths in parts if paths]
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])


def capture_security_events(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs the capture over everything in the log now and returns the captured rows."""
    from orderflow.session import new_run_dir
    d = run_dir or new_run_dir(spark, "capture")
    run_to_completion(start_capture(spark, tables_dir, f"{d}/log", f"{d}/checkpoint", trigger=None))
    return read_captured(spark, f"{d}/log")
