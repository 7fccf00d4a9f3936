"""Orders and their lines in a store that a request batch changes in place.

Both tables are partitioned by a hash of the order id.  A batch reads only the
partitions of the orders its requests name and writes back only those that it
changed, so its cost follows the batch and not the shop's history.

A batch is first written in full to a folder of its own and then copied over
the partitions.  Copying again changes nothing, so a batch that was interrupted
is finished by running it again under the same name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.cleaning import id_key
from orderflow.operators import pricing
from orderflow.plans.access import screen_requests
from orderflow.plans.io import check_output_dir, write_table
from orderflow.plans.order_changes import apply_order_batch
from orderflow.session import cut_lineage, new_run_dir
from orderflow.sources.tables import RAW_SCHEMAS, read_table, table_path

PARTITIONED = ("order_items", "shop_orders")
RESULTS = ("charges", "purged_orders", "stock_movements")


def order_bucket(buckets: int):
    """The partition of an order, by a hash of its id."""
    return F.pmod(F.xxhash64(id_key("order_id")), F.lit(buckets)).cast("int").alias("bucket")


def _schema(name: str) -> T.StructType:
    return T.StructType([*RAW_SCHEMAS[name].fields, T.StructField("bucket", T.IntegerType())])


def _write_buckets(rows: DataFrame, path: str, mode: str) -> None:
    """Replaces the partitions that ``rows`` belong to and leaves the others alone.

    Files are sorted by order and have a Bloom filter of their order ids, so
    that a lookup skips the row groups without its order.
    """
    (rows.repartition("bucket").sortWithinPartitions("bucket", "order_id").write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").option("parquet.bloom.filter.enabled#order_id", "true")
     .partitionBy("bucket").parquet(path))


def create_order_store(spark: SparkSession, tables_dir: str, store_dir: str, buckets: int = 1024) -> None:
    """Copies lines, orders and products from a folder of tables into a new store.

    Choose the number of buckets so that one holds 100 MB or so of lines.
    """
    check_output_dir(store_dir, tables_dir)
    for name in PARTITIONED:
        _write_buckets(read_table(spark, tables_dir, name).select("*", order_bucket(buckets)), table_path(store_dir, name), "errorifexists")
    write_table(read_table(spark, tables_dir, "products"), store_dir, "products")
    write_table(spark.range(1).select(F.lit(buckets).alias("buckets")), store_dir, "layout")


def read_store(spark: SparkSession, store_dir: str, name: str, buckets: list[int] | None = None) -> DataFrame:
    """A table of the store with its ``bucket`` column, if it has one; only the given buckets are read."""
    if name not in PARTITIONED:
        return read_table(spark, store_dir, name)
    table = spark.read.schema(_schema(name)).parquet(table_path(store_dir, name))
    return table if buckets is None else table.where(F.col("bucket").isin(buckets))


def count_buckets(spark: SparkSession, store_dir: str) -> int:
    """Into how many partitions the store's orders are split."""
    return spark.read.parquet(table_path(store_dir, "layout")).first().buckets


def rows_of_orders(spark: SparkSession, store_dir: str, name: str, orders: DataFrame) -> DataFrame:
    """The stored rows of the orders in ``orders`` (order_id without trailing spaces), read from their partitions alone."""
    asked = orders.select("order_id").distinct()
    near = [r.bucket for r in asked.select(order_bucket(count_buckets(spark, store_dir))).distinct().collect()]
    rows = read_store(spark, store_dir, name, near)
    return rows.join(asked.hint("merge"), id_key(rows["order_id"]) == asked["order_id"], "left_semi").drop("bucket")


def _stage(spark: SparkSession, store_dir: str, batch_dir: str, requests: DataFrame, cards: DataFrame) -> None:
    """Applies the requests and writes the changed partitions, the new stock and all results to the batch's folder."""
    buckets = count_buckets(spark, store_dir)
    requests = cut_lineage(requests.dropDuplicates(["request_id"]))
    named = requests.select(id_key("order_id").alias("order_id"), order_bucket(buckets)).where("order_id is not null").distinct()
    near = [r.bucket for r in named.select("bucket").distinct().collect()]
    products = read_store(spark, store_dir, "products")
    stored = {name: read_store(spark, store_dir, name, near).withColumn("_order", id_key("order_id")) for name in PARTITIONED}
    asked = {name: rows.join(named.select(F.col("order_id").alias("_order")).hint("merge"), "_order", "left_semi").drop("_order", "bucket")
             for name, rows in stored.items()}
    res = apply_order_batch(requests, asked["shop_orders"], pricing.clean_lines(asked["order_items"]), products, cards)

    outcome = cut_lineage(res["outcome"])
    changed = cut_lineage(requests.join(outcome.where("applied").hint("merge"), "request_id", "left_semi")
                          .select(id_key("order_id").alias("_order"), order_bucket(buckets)).distinct())
    far = [r.bucket for r in changed.select("bucket").distinct().collect()]
    if far:
        lines = res["order_items"].select(*RAW_SCHEMAS["order_items"].names)
        disputed = pricing.disputed_lines(asked["order_items"], lines.select("order_id", "product_id")).select(*lines.columns)
        after = {"order_items": lines.unionByName(disputed), "shop_orders": res["shop_orders"]}
        for name in PARTITIONED:
            rest = stored[name].where(F.col("bucket").isin(far)).join(changed.select("_order").hint("merge"), "_order", "left_anti").drop("_order", "bucket")
            new = after[name].join(changed.select(F.col("_order").alias("order_id")).hint("merge"), "order_id", "left_semi")
            _write_buckets(rest.unionByName(new).select("*", order_bucket(buckets)), f"{batch_dir}/{name}.parquet", "overwrite")
        res["products"].select(*products.columns).write.mode("overwrite").parquet(f"{batch_dir}/products.parquet")
    for name in RESULTS:
        res[name].write.mode("overwrite").parquet(f"{batch_dir}/{name}.parquet")
    outcome.write.mode("overwrite").parquet(f"{batch_dir}/outcome.parquet")
    # written last: the batch is complete
    changed.select("bucket").distinct().coalesce(1).write.mode("overwrite").parquet(f"{batch_dir}/changed.parquet")


def _changed_buckets(spark: SparkSession, batch_dir: str) -> list[int] | None:
    """The partitions that a completely staged batch changed; None if it isn't."""
    try:
        return sorted(r.bucket for r in spark.read.schema("bucket int").parquet(f"{batch_dir}/changed.parquet").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def apply_to_store(spark: SparkSession, store_dir: str, batch: str, requests: DataFrame, cards: DataFrame) -> list[int]:
    """Applies a batch of order requests to a store and returns the partitions it rewrote.

    The rules are those of :func:`apply_order_batch`, except that only orders
    with an applied request change: other orders without lines are not purged.
    Outcome, charges, purged orders and stock movements are in the folder
    ``batches/<batch>`` of the store.  A batch whose name was used before is
    not applied again, only copied again.  Batches of one store must not
    overlap, and a reader may see some partitions before others.
    """
    batch_dir = f"{store_dir.rstrip('/')}/batches/{batch}"
    changed = _changed_buckets(spark, batch_dir)
    if changed is None:
        _stage(spark, store_dir, batch_dir, requests, cards)
        changed = _changed_buckets(spark, batch_dir)
    if not changed:
        return changed
    for name in PARTITIONED:
        rows = spark.read.schema(_schema(name)).parquet(f"{batch_dir}/{name}.parquet")
        _write_buckets(rows, table_path(store_dir, name), "overwrite")
        left = {r.bucket for r in rows.select("bucket").distinct().collect()}
        for bucket in set(changed) - left:  # nothing is left in it
            rows.drop("bucket").limit(0).write.mode("overwrite").parquet(f"{table_path(store_dir, name)}/bucket={bucket}")
    read_table(spark, batch_dir, "products").write.mode("overwrite").parquet(table_path(store_dir, "products"))
    return changed


def run_order_requests_in_store(spark: SparkSession, tables_dir: str, store_dir: str, batch: str) -> list[int]:
    """Applies the order requests of a folder of tables to a store, after checking the callers' rights.

    Refused requests are written beside the outcome of the others.
    """
    allowed, refused = screen_requests(spark, tables_dir, read_table(spark, tables_dir, "order_requests"), "order_requests")
    changed = apply_to_store(spark, store_dir, batch, allowed, read_table(spark, tables_dir, "cards"))
    refused.write.mode("overwrite").parquet(f"{store_dir.rstrip('/')}/batches/{batch}/refused.parquet")
    return changed


def order_requests_in_place(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """The outcome of the order request batch applied to a new store of the tables: one row per request."""
    store = new_run_dir(spark, "order-store")
    create_order_store(spark, tables_dir, store, buckets)
    run_order_requests_in_store(spark, tables_dir, store, "first")
    read = lambda name: spark.read.parquet(f"{store}/batches/first/{name}.parquet")
    return read("outcome").unionByName(read("refused"))
