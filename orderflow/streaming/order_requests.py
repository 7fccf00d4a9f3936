"""Order requests applied continuously as they stream in.

Each micro-batch is one batch of order requests applied with the batch job
to the tables left by the previous committed micro-batch: lines, totals,
stock, statuses and charges stay current.  The tables are written per batch
id with a commit marker written last; a replayed batch that already
committed is skipped, and a half-written one is recomputed and overwritten,
so nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import pricing
from orderflow.plans.access import screen_requests
from orderflow.plans.order_changes import apply_order_batch, with_totals
from orderflow.session import temporary_tables
from orderflow.sources.tables import read_table
from orderflow.streaming.common import BatchLedger, read_stream, run_to_completion, with_trigger


class OrderTables:
    """The shop tables as of the last committed micro-batch."""

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str):
        self.spark, self.tables_dir, self.state_dir = spark, tables_dir, state_dir
        self.cards = read_table(spark, tables_dir, "cards")
        self.ledger = BatchLedger(spark, state_dir)

    def current(self, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        prev = self.ledger.latest_before(batch_id)
        if prev is None:
            lines = pricing.clean_lines(read_table(self.spark, self.tables_dir, "order_items"))
            return (read_table(self.spark, self.tables_dir, "shop_orders"), lines,
                    read_table(self.spark, self.tables_dir, "products"))
        base = f"{self.state_dir}/tables/batch_id={prev[0]}"
        read = self.spark.read.parquet
        return (read(f"{base}/shop_orders"), read(f"{base}/order_items").withColumnRenamed("paid_price", "supplied_paid_price"), read(f"{base}/products"))

    def apply(self, requests: DataFrame, batch_id: int) -> None:
        if not self.ledger.is_committed(batch_id):
            with temporary_tables(self.spark):
                self._apply(requests, batch_id)

    def _apply(self, requests: DataFrame, batch_id: int) -> None:
        orders, lines, products = self.current(batch_id)
        if self.ledger.latest_before(batch_id):  # a request that an earlier micro-batch decided may arrive again
            decided = self.spark.read.parquet(f"{self.state_dir}/outcome").where(F.col("batch_id") < batch_id)
            requests = requests.join(decided.select("request_id"), "request_id", "left_anti")
        allowed, refused = screen_requests(self.spark, self.tables_dir, requests, "order_requests")
        res = apply_order_batch(allowed, orders, lines, products, self.cards)
        base = f"{self.state_dir}/tables/batch_id={batch_id}"
        res["order_items"].write.mode("overwrite").parquet(f"{base}/order_items")
        priced = self.spark.read.parquet(f"{base}/order_items")
        with_totals(res["orders_before_totals"], priced).write.mode("overwrite").parquet(f"{base}/shop_orders")
        res["products"].write.mode("overwrite").parquet(f"{base}/products")
        res["charges"].write.mode("overwrite").parquet(f"{self.state_dir}/charges/batch_id={batch_id}")
        res["outcome"].unionByName(refused).write.mode("overwrite").parquet(f"{self.state_dir}/outcome/batch_id={batch_id}")
        res["stock_movements"].write.mode("overwrite").parquet(f"{self.state_dir}/stock_movements/batch_id={batch_id}")
        self.ledger.commit(batch_id)


def start_order_request_apply(spark: SparkSession, tables_dir: str, state_dir: str, checkpoint: str,
                              trigger: str | None = "1 second",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    tables = OrderTables(spark, tables_dir, state_dir)
    stream = read_stream(spark, tables_dir, "order_requests", max_files_per_trigger)
    w = stream.writeStream.foreachBatch(lambda df, bid: tables.apply(df, bid)).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def outcome_so_far(spark: SparkSession, state_dir: str, what: str = "outcome") -> DataFrame:
    ids = BatchLedger(spark, state_dir).committed_ids()
    if not ids:
        return spark.createDataFrame([], "request_id long, action string, applied boolean, reason string")
    return spark.read.parquet(*[f"{state_dir}/{what}/batch_id={b}" for b in ids])


def stream_order_request_apply(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs the applier over every request now in the stream; returns each request's outcome."""
    from orderflow.session import new_run_dir
    d = run_dir or new_run_dir(spark, "order-apply")
    run_to_completion(start_order_request_apply(spark, tables_dir, f"{d}/state", f"{d}/checkpoint", trigger=None))
    return outcome_so_far(spark, f"{d}/state").select("request_id", "action", "applied", "reason")
