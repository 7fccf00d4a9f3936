"""Continuous all-or-nothing admission of placed orders against stock.

Each micro-batch of status requests is admitted with the batch operator,
starting from the stock left by all earlier micro-batches.  The carried
state (stock per product and the orders that already had their placement
request) is written per batch id next to the decisions, and a batch counts
only once its commit marker exists.  A batch replayed after a failure finds
its marker and is skipped; a batch that failed half-way is recomputed from
the previous committed state and overwrites its partial output.  So no
stock is ever deducted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.cleaning import id_key, norm_status
from orderflow.operators import order_changes as oc
from orderflow.operators import pricing
from orderflow.operators.admission import admit_orders
from orderflow.session import temporary_tables
from orderflow.sources.tables import read_table
from orderflow.streaming.common import BatchLedger, read_stream, run_to_completion, with_trigger


class PlacementState:
    """Stock and placed orders as of the last committed micro-batch."""

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str):
        self.spark, self.tables_dir, self.state_dir = spark, tables_dir, state_dir
        self.ledger = BatchLedger(spark, state_dir)
        self.orders = read_table(spark, tables_dir, "shop_orders")
        self.products = read_table(spark, tables_dir, "products")
        self.lines = pricing.clean_lines(read_table(spark, tables_dir, "order_items"))

    def before(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        prev = self.ledger.latest_before(batch_id)
        if prev is None:
            stock = self.products.select("product_id", "quantity")
            seen = self.spark.createDataFrame([], "order_id string")
        else:
            last = prev[0]
            stock = self.spark.read.parquet(f"{self.state_dir}/stock/batch_id={last}")
            seen = self.spark.read.parquet(f"{self.state_dir}/seen/batch_id={last}")
        return stock, seen

    def apply(self, requests: DataFrame, batch_id: int) -> None:
        if not self.ledger.is_committed(batch_id):
            with temporary_tables(self.spark):
                self._apply(requests, batch_id)

    def _apply(self, requests: DataFrame, batch_id: int) -> None:
        stock, seen = self.before(batch_id)
        st = oc.order_state(self.orders)
        cand = (requests.filter((F.col("action") == "set_status") & (norm_status("status") == "placed"))
                        .dropDuplicates(["request_id"])
                        .select("request_id", id_key("order_id").alias("order_id"))
                        .join(st, "order_id", "inner")
                        .filter(F.coalesce(F.col("cur_status") != "placed", F.lit(True)))
                        .join(seen, "order_id", "left_anti")
                        .groupBy("order_id").agg(F.min("request_id").alias("request_id")))
        current = self.products.drop("quantity").join(stock, "product_id")
        decisions, new_stock = admit_orders(cand, self.lines, current)
        d = self.state_dir
        decisions.write.mode("overwrite").parquet(f"{d}/decisions/batch_id={batch_id}")
        new_stock.select("product_id", F.col("new_quantity").alias("quantity")) \
                 .write.mode("overwrite").parquet(f"{d}/stock/batch_id={batch_id}")
        seen.unionByName(cand.select("order_id")).distinct() \
            .write.mode("overwrite").parquet(f"{d}/seen/batch_id={batch_id}")
        self.ledger.commit(batch_id)


def start_place_orders(spark: SparkSession, tables_dir: str, state_dir: str, checkpoint: str,
                       trigger: str | None = "1 second", max_files_per_trigger: int | None = None) -> StreamingQuery:
    state = PlacementState(spark, tables_dir, state_dir)
    stream = read_stream(spark, tables_dir, "order_requests", max_files_per_trigger)
    w = stream.writeStream.foreachBatch(lambda df, bid: state.apply(df, bid)).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def decisions_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    """All committed decisions: request_id, order_id, admitted, reason."""
    ids = BatchLedger(spark, state_dir).committed_ids()
    if not ids:
        return spark.createDataFrame([], "request_id long, order_id string, admitted boolean, reason string")
    paths = [f"{state_dir}/decisions/batch_id={b}" for b in ids]
    return spark.read.parquet(*paths).select("request_id", "order_id", "admitted", "reason")


def stock_now(spark: SparkSession, state_dir: str) -> DataFrame | None:
    ids = BatchLedger(spark, state_dir).committed_ids()
    return spark.read.parquet(f"{state_dir}/stock/batch_id={ids[-1]}") if ids else None


def stream_place_orders(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs stream admission over every placement request; returns all committed decisions."""
    from orderflow.session import new_run_dir
    d = run_dir or new_run_dir(spark, "placement")
    run_to_completion(start_place_orders(spark, tables_dir, f"{d}/state", f"{d}/checkpoint", trigger=None))
    return decisions_so_far(spark, f"{d}/state")
