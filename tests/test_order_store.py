"""Request batches on the partitioned order store, against the job that writes whole tables."""

import os

import pytest
from pyspark.sql import functions as F
from orderflow.plans import order_store
from orderflow.sources.tables import read_table


def _files(store):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for name in order_store.PARTITIONED
            for d, _, files in os.walk(f"{store}/{name}.parquet") for f in files if f.startswith("part-")}


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def store(spark, odd, scratch):
    order_store.create_order_store(spark, odd, f"{scratch}/store", 64)
    return f"{scratch}/store"


def test_batch_rewrites_only_the_partitions_of_its_orders(spark, odd, store):
    before, cards = _files(store), read_table(spark, odd, "cards")
    requests = read_table(spark, odd, "order_requests")
    assert order_store.apply_to_store(spark, store, "none", requests.limit(0), cards) == [] and _files(store) == before
    open_ = read_table(spark, odd, "shop_orders").where("status = 'in preparation'").select("order_id").distinct().orderBy("order_id").limit(3)
    product = read_table(spark, odd, "products").first().product_id
    more = [(10**9 + i, "add_item", r.order_id, product, 2) for i, r in enumerate(open_.collect())] + [(1, "add_item", "unknown", product, 1)]
    more = spark.createDataFrame(more, "request_id long, action string, order_id string, product_id string, quantity int")
    few = requests.limit(0).unionByName(more, allowMissingColumns=True)
    changed = order_store.apply_to_store(spark, store, "few", few, cards)
    after = _files(store)
    touched = {int(path.split("bucket=")[1].split("/")[0]) for path in before.keys() ^ after.keys()}
    assert touched == set(changed) and 0 < len(changed) <= 3
    for name in order_store.PARTITIONED:
        stored, raw = order_store.read_store(spark, store, name).drop("bucket"), read_table(spark, odd, name)
        assert _same(*(rows.join(open_, "order_id", "left_anti") for rows in (stored, raw)))
    lines = order_store.read_store(spark, store, "order_items")
    assert lines.where(F.col("product_id") == product).join(open_, "order_id", "left_semi").count() == 3
    rows = sorted(map(str, lines.collect()))
    assert order_store.apply_to_store(spark, store, "few", few, cards) == changed
    assert sorted(map(str, order_store.read_store(spark, store, "order_items").collect())) == rows


def test_emptied_partition_is_emptied(spark, odd, scratch):
    rows = {"order_items": "select '1' order_id, p product_id, 1.00BD paid_price, 1 quantity", "shop_orders": "select '1' order_id, 'u' user_id, '' order_date, "
            "1.00BD total_amount, 'c' card_id, '' shipping_address, 'in preparation' status", "products": None}
    product = read_table(spark, odd, "products").first().product_id
    for name, sql in rows.items():
        table = spark.sql(sql.replace("p product_id", f"'{product}' product_id")) if sql else read_table(spark, odd, name)
        table.select(*[F.col(f.name).cast(f.dataType) for f in read_table(spark, odd, name).schema]).write.parquet(f"{scratch}/t/{name}.parquet")
    order_store.create_order_store(spark, f"{scratch}/t", f"{scratch}/s", 4)
    request = spark.createDataFrame([(1, "remove_item", "1", product)], "request_id long, action string, order_id string, product_id string")
    request = read_table(spark, odd, "order_requests").limit(0).unionByName(request, allowMissingColumns=True)
    assert len(order_store.apply_to_store(spark, f"{scratch}/s", "b", request, read_table(spark, odd, "cards"))) == 1
    assert all(order_store.read_store(spark, f"{scratch}/s", name).isEmpty() for name in order_store.PARTITIONED)
