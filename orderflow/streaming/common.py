"""Stream sources, commit markers and the runner for finite replays."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderflow.sources.tables import RAW_SCHEMAS

PRODUCTION_TRIGGER = "1 second"


def stream_path(tables_dir: str, name: str) -> str:
    """A path pattern the file stream source accepts for ``<name>.parquet``,
    whether that is one file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(stream_path(tables_dir, name))


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` processes everything available now and stops; otherwise a processing-time interval."""
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BatchLedger:
    """Commit markers of a ``foreachBatch`` job that carries its own state.

    One marker folder per micro-batch, written after all of the batch's
    outputs.  Spark numbers micro-batches consecutively, so the state a
    batch starts from is normally the previous id's, found with one direct
    read instead of a scan of every marker ever written (a one-second
    trigger writes tens of thousands a day); the scan remains as a
    fallback.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.root = spark, f"{state_dir.rstrip('/')}/commits"

    def _read(self, path: str) -> DataFrame | None:
        """The markers in a folder, or None if nothing was written there; other errors stop the job."""
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _marker(self, batch_id: int) -> DataFrame | None:
        return self._read(f"{self.root}/batch_id={batch_id}")

    def is_committed(self, batch_id: int) -> bool:
        return self._marker(batch_id) is not None

    def markers(self) -> DataFrame | None:
        """All markers with their batch_id and values, or None before the first."""
        return self._read(self.root)

    def committed_ids(self) -> list[int]:
        markers = self.markers()
        return sorted(r.batch_id for r in markers.select("batch_id").collect()) if markers else []

    def latest_before(self, batch_id: int) -> tuple[int, dict] | None:
        """(id, extra values) of the newest committed batch before ``batch_id``."""
        prev = self._marker(batch_id - 1) if batch_id > 0 else None
        if prev is not None:
            return batch_id - 1, prev.first().asDict()
        earlier = [b for b in self.committed_ids() if b < batch_id]
        if not earlier:
            return None
        return earlier[-1], self._marker(earlier[-1]).first().asDict()

    def commit(self, batch_id: int, schema: str = "done boolean", values: tuple = (True,)) -> None:
        self.spark.createDataFrame([values], schema).write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
