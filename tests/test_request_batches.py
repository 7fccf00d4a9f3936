"""Whole request batches: streaming and day-by-day application."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderflow.functions.crypto import one_off_key
from orderflow.operators import account_changes as account_ops
from orderflow.plans import  chained
from orderflow.session import cut_lineage, temporary_tables
from orderflow.streaming import order_requests as stream_apply
from orderflow.streaming.common import BatchLedger


def _rows(df):
    return sorted(tuple(r) for r in df.select("request_id", "action", "applied", "reason").collect())


def test_replayed_micro_batch_is_not_applied_twice(spark, odd, scratch):
    tables = stream_apply.OrderTables(spark, odd, f"{scratch}/state")
    reqs = spark.read.parquet(f"{odd}/order_requests.parquet")
    tables.apply(reqs, 0)
    first = _rows(stream_apply.outcome_so_far(spark, f"{scratch}/state"))
    tables.apply(reqs, 0)
    assert _rows(stream_apply.outcome_so_far(spark, f"{scratch}/state")) == first
    assert BatchLedger(spark, f"{scratch}/state").committed_ids() == [0]


def test_request_repeated_in_a_later_micro_batch_is_decided_once(spark, odd, scratch):
    tables = stream_apply.OrderTables(spark, odd, f"{scratch}/state")
    reqs = spark.read.parquet(f"{odd}/order_requests.parquet").where("action = 'set_status'")
    tables.apply(reqs, 0)
    first = _rows(stream_apply.outcome_so_far(spark, f"{scratch}/state"))
    charges = spark.read.parquet(f"{scratch}/state/charges").count()
    tables.apply(reqs, 1)
    assert _rows(stream_apply.outcome_so_far(spark, f"{scratch}/state")) == first
    assert spark.read.parquet(f"{scratch}/state/charges").count() == charges


def test_profile_edit_keeps_every_row_of_the_user(spark):
    rows = [("u", "a@x", "pw", "Ann", "Lee", "old", "1"), ("u", "b@x", "pw", "Ann", "Lee", "old", "2")]
    customers = spark.createDataFrame(rows, "user_id string, email string, password string, first_name string, last_name string, address string, phone string")
    request = customers.limit(1).selectExpr("1L as request_id", "'u' as principal", "'update_profile' as action", "user_id", "email", "password",
                                            "first_name", "last_name", "'new' as address", "phone", "array('address') as assigned")
    after = account_ops.update_own_profile(request, customers, one_off_key())["customers"].collect()
    assert sorted((r.email, r.address, r.phone) for r in after) == [("a@x", "new", "1"), ("b@x", "new", "2")]


def test_chained_days_see_previous_tables(spark, odd, scratch):
    days = chained.request_days(spark, odd)[:2]
    key = one_off_key()
    folders = chained.run_chained_request_batches(spark, odd, f"{scratch}/chain", key, days)
    assert len(folders) == 2
    for day, folder in zip(days, folders):
        outcome = spark.read.parquet(f"{folder}/outcome.parquet")
        expected = 0
        for t in chained.REQUEST_TABLES:
            expected += (spark.read.parquet(f"{odd}/{t}.parquet")
                         .filter(F.to_date("requested_at") == F.lit(day)).select("request_id").distinct().count())
        assert outcome.count() == expected
        products = spark.read.parquet(f"{folder}/products.parquet")
        assert products.filter(F.col("cost_price").isNotNull() & ~F.col("cost_price").startswith("0x")).count() == 0


def _product_request(spark, rows):
    """Requests made up for the test: id, action, product, cost, sales price and the assigned fields."""
    schema = "request_id long, action string, product_id string, cost_price string, sales_price string, assigned array<string>"
    return spark.createDataFrame(rows, schema).withColumns({
        "principal": F.lit("sales"), "requested_at": F.lit("2026-01-01").cast("timestamp"), "name": F.lit("n"), "quantity": F.lit(1),
        "description": F.lit("d"), "discount": F.lit("0.10")})


def test_stored_tables_need_few_tasks(spark):
    many = cut_lineage(spark.range(1000).repartition(64))
    assert many.count() == 1000 and many.rdd.getNumPartitions() <= 16


def test_temporary_tables_are_removed(spark):
    kept = cut_lineage(spark.range(3))
    with temporary_tables(spark):
        gone = cut_lineage(spark.range(5))
        assert gone.count() == 5
        paths = gone.inputFiles()
    assert kept.count() == 3 and paths and not any(Path(p.removeprefix("file://")).exists() for p in paths)
