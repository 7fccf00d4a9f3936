"""Card charges emitted as soon as a status request ships an order.

Each micro-batch looks up the last status request applied to the orders that it
names, finds the requests that ship an order, and prices the lines of just these
orders.  A retried "shipped", or a copy of a request read twice, charges nothing,
and a restart from the checkpoint neither repeats nor loses a charge.

What a micro-batch learns is stored as a small table of changes.  From time to
time these are merged into a snapshot that is partitioned by order, of which a
micro-batch reads only the partitions it needs.  Files older than the last
snapshot are not read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.cleaning import ORDER_STATUSES, id_key, norm_status
from orderflow.operators import order_changes as oc
from orderflow.operators import pricing
from orderflow.plans.order_store import order_bucket, rows_of_orders
from orderflow.session import new_run_dir
from orderflow.sources.tables import read_table
from orderflow.streaming.common import BatchLedger, read_stream, run_to_completion, with_trigger

SNAPSHOT_EVERY = 100
"""Micro-batches between two snapshots."""
SNAPSHOT_BUCKETS = 64
APPLIED_SCHEMA = "order_id string, request_id long, status string"


class AppliedStatuses:
    """The last status request applied to each order, as of any committed micro-batch."""

    def __init__(self, spark: SparkSession, state_dir: str, snapshot_every: int = SNAPSHOT_EVERY):
        self.spark, self.state_dir, self.snapshot_every = spark, state_dir, snapshot_every
        self.ledger = BatchLedger(spark, state_dir)

    def _parts(self, batch_id: int) -> tuple[int | None, list[int]]:
        """The snapshot that a micro-batch starts from, and the changes since."""
        previous = self.ledger.latest_before(batch_id)
        return (previous[1]["snapshot"], previous[1]["changes"]) if previous else (None, [])

    def _latest(self, snapshot: int | None, changes: list[int], orders: DataFrame | None = None) -> DataFrame:
        read = self.spark.read.schema(APPLIED_SCHEMA)
        parts = [read.parquet(*[f"{self.state_dir}/changes/{b}" for b in changes])] if changes else []
        if snapshot is not None:
            stored = self.spark.read.schema(f"{APPLIED_SCHEMA}, bucket int").parquet(f"{self.state_dir}/snapshots/{snapshot}")
            if orders is not None:
                near = orders.select(order_bucket(SNAPSHOT_BUCKETS)).distinct().collect()
                stored = stored.where(F.col("bucket").isin([r.bucket for r in near]))
            parts.append(stored.drop("bucket"))
        rows = reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], APPLIED_SCHEMA)
        if orders is not None:
            rows = rows.join(orders.select("order_id").distinct(), "order_id", "left_semi")
        return rows.groupBy("order_id").agg(F.max_by("status", "request_id").alias("status"), F.max("request_id").alias("request_id"))

    def before(self, batch_id: int, orders: DataFrame) -> DataFrame:
        """order_id, status and request_id of the given orders, where a status request was applied before."""
        return self._latest(*self._parts(batch_id), orders)

    def commit(self, batch_id: int, applied: DataFrame) -> None:
        """Stores the requests that a micro-batch applied (at least the last one of each order) and marks it as done."""
        snapshot, changes = self._parts(batch_id)
        last = applied.groupBy("order_id").agg(F.max("request_id").alias("request_id"), F.max_by("status", "request_id").alias("status"))
        last.write.mode("overwrite").parquet(f"{self.state_dir}/changes/{batch_id}")
        changes = [*changes, batch_id]
        if len(changes) >= self.snapshot_every:
            (self._latest(snapshot, changes).select("*", order_bucket(SNAPSHOT_BUCKETS)).repartition("bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.state_dir}/snapshots/{batch_id}"))
            snapshot, changes = batch_id, []
        self.ledger.commit(batch_id, "snapshot long, changes array<long>", (snapshot, changes))


class ChargeWriter:
    """Writes the charges of each micro-batch to its own folder of ``sink``.

    Orders and lines come from a partitioned order store if there is one, of
    which only the partitions of the orders concerned are read, and from the
    whole tables otherwise.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, sink: str, applied: AppliedStatuses, store_dir: str | None = None):
        self.spark, self.tables_dir, self.sink, self.applied, self.store_dir = spark, tables_dir, sink, applied, store_dir

    def rows_of(self, name: str, orders: DataFrame) -> DataFrame:
        """The rows of the given orders in a table of orders or lines."""
        if self.store_dir:
            return rows_of_orders(self.spark, self.store_dir, name, orders)
        rows, asked = read_table(self.spark, self.tables_dir, name), orders.select("order_id").distinct()
        return rows.join(asked, id_key(rows["order_id"]) == asked["order_id"], "left_semi")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.applied.ledger.is_committed(batch_id):
            return
        asked = (batch.where(F.col("action") == "set_status")
                 .select("request_id", id_key("order_id").alias("order_id"), norm_status("status").alias("new_status"))
                 .where(F.col("new_status").isin(*ORDER_STATUSES)).dropDuplicates(["request_id"]).persist())
        orders = oc.order_state(self.rows_of("shop_orders", asked)).persist()
        before = self.applied.before(batch_id, asked).select("order_id", "status", F.col("request_id").alias("last"))
        new = (asked.join(orders, "order_id").join(before, "order_id", "left").where("last is null or request_id > last")
               .select("request_id", "order_id", "new_status", F.coalesce("status", "cur_status").alias("cur_status")).persist())
        charging = oc.shipping_requests(new).persist()
        try:
            lines = pricing.clean_lines(self.rows_of("order_items", charging))
            totals = oc.totals_of(charging, lines, read_table(self.spark, self.tables_dir, "products"))
            (oc.charge_rows(charging, orders, read_table(self.spark, self.tables_dir, "cards"), totals)
             .write.mode("overwrite").parquet(f"{self.sink}/batch_id={batch_id}"))
            self.applied.commit(batch_id, new.withColumnRenamed("new_status", "status"))
        finally:
            for table in (charging, new, orders, asked):
                table.unpersist()


def start_charges(spark: SparkSession, tables_dir: str, sink: str, checkpoint: str, trigger: str | None = "1 second",
                  max_files_per_trigger: int | None = None, store_dir: str | None = None,
                  snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Follows the order requests and adds their charges to ``sink``.

    Give ``store_dir``, a store made by ``create_order_store``, where the shop's
    history is long: a micro-batch then costs what its own orders cost.
    """
    writer = ChargeWriter(spark, tables_dir, sink, AppliedStatuses(spark, f"{checkpoint}/applied", snapshot_every), store_dir)
    stream = read_stream(spark, tables_dir, "order_requests", max_files_per_trigger)
    w = stream.writeStream.foreachBatch(lambda df, bid: writer.apply(df, bid)).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def stream_shipment_charges(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs the charge stream over every status request; returns the charges emitted."""
    d = run_dir or new_run_dir(spark, "charges")
    run_to_completion(start_charges(spark, tables_dir, f"{d}/charges", f"{d}/checkpoint", trigger=None))
    return spark.read.parquet(f"{d}/charges").select("request_id", "order_id", "card_last4", "amount", "message")
