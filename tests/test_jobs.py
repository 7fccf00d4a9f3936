"""The writing jobs: outputs exist, add up, and never hold clear secrets."""

import datetime as dt
import io
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderflow.functions.crypto import one_off_key
from orderflow.operators import protection
from orderflow.plans import (access, account_changes, integrity, orders, protection
                             as protection_jobs)


def test_refresh_order_totals_job(spark, sf001, scratch):
    out = orders.run_refresh_order_totals(spark, sf001, f"{scratch}/run")
    written = spark.read.parquet(out["shop_orders"])
    report = spark.read.parquet(out["order_totals"])
    assert written.count() == report.count()
    assert spark.read.parquet(out["order_items"]).filter(F.col("paid_price").isNotNull()).count() > 0


def test_job_refuses_to_overwrite_its_input(spark, sf001):
    with pytest.raises(ValueError):
        orders.run_refresh_order_totals(spark, sf001, sf001)
    with pytest.raises(ValueError):
        orders.run_refresh_order_totals(spark, sf001, f"{sf001}/inside")


def test_ingest_job_counts_add_up(spark, odd, scratch):
    out = integrity.run_ingest_shop_tables(spark, odd, f"{scratch}/run")
    for r in spark.read.parquet(out["report"]).collect():
        assert r.rows_read == r.rows_collapsed + r.rows_quarantined + r.rows_written
        assert spark.read.parquet(out[r.table_name]).count() == r.rows_written
    q = spark.read.parquet(out["quarantine"])
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"missing_value", "duplicate_key"}
    typed = spark.read.parquet(out["shop_orders"]).schema["order_date"].dataType.simpleString()
    assert typed == "date"


def test_encrypt_job_round_trips_and_hides_the_key(spark, odd, scratch):
    key = one_off_key()
    out = protection_jobs.run_encrypt_sensitive_columns(spark, odd, f"{scratch}/run", key)
    enc = spark.read.parquet(out["products"])
    back = protection.decrypt_columns(enc, ["cost_price"], key).select("product_id", "cost_price").collect()
    raw = {r["product_id"]: r["cost_price"] for r in pq.read_table(f"{odd}/products.parquet").to_pylist()}
    assert {r.product_id: r.cost_price for r in back} == raw
    buf = io.StringIO()
    with redirect_stdout(buf):
        protection.decrypt_columns(enc, ["cost_price"], key).explain(True)
    assert key.hex().upper() not in buf.getvalue().upper()


def test_wrong_key_and_bad_hex_give_null(spark):
    k, w = one_off_key(), one_off_key()
    df = spark.createDataFrame([("secret",), ("",), ("héllo ",)], "v string")
    enc = protection.encrypt_columns(df, ["v"], k).withColumn("orig", F.lit(None))
    rows = protection.decrypt_columns(enc.select("v"), ["v"], w).collect()
    assert all(r.v is None for r in rows)
    bad = spark.createDataFrame([("0xZZ",), ("12",)], "v string")
    assert all(r.v is None for r in protection.decrypt_columns(bad, ["v"], k).collect())


def test_apply_account_requests_job(spark, sf001, scratch):
    key = one_off_key()
    out = account_changes.run_apply_account_requests(spark, sf001, f"{scratch}/run", key)
    cust = spark.read.parquet(out["customers"])
    assert cust.filter(F.col("password").isNotNull() & ~F.col("password").startswith("0x")).count() == 0
    cards = spark.read.parquet(out["cards"])
    assert cards.filter(F.col("card_number").isNotNull() & ~F.col("card_number").startswith("0x")).count() == 0


def test_read_as_honours_view_grants_over_table_denies(spark, sf001):
    from orderflow.operators.access import AccessDenied, read_as
    from orderflow.sources.tables import read_table

    tables = {t: read_table(spark, sf001, t) for t in ("customers", "cards", "products", "shop_orders", "order_items")}
    eff = access.effective_permissions(spark, sf001)
    shopper = (spark.read.parquet(f"{sf001}/role_members.parquet")
               .filter(F.lower(F.rtrim("role")) == "shopper").select(F.rtrim("principal").alias("p")).first().p)
    catalog = read_as(tables, eff, shopper, "catalog")
    assert "cost_price" not in catalog.columns
    assert read_as(tables, eff, shopper, "own_customer").count() <= 1
    with pytest.raises(AccessDenied):
        read_as(tables, eff, shopper, "products")


def test_fixed_offset_and_region_zones(spark):
    import datetime as dt
    from orderflow.operators.security_log import localize_event_time
    ev = spark.createDataFrame([(1, dt.datetime(2026, 7, 1, 12, 0)), (2, dt.datetime(2026, 1, 1, 12, 0))],
                               "event_id long, event_time timestamp")
    fixed = {r.event_id: r.actual_time for r in localize_event_time(ev, "+02:00").collect()}
    assert fixed == {1: dt.datetime(2026, 7, 1, 14, 0), 2: dt.datetime(2026, 1, 1, 14, 0)}
    region = {r.event_id: r.actual_time for r in localize_event_time(ev, "Europe/Berlin").collect()}
    assert region == {1: dt.datetime(2026, 7, 1, 14, 0), 2: dt.datetime(2026, 1, 1, 13, 0)}


def test_replaying_the_audit_rebuilds_the_table(spark, odd):
    import datetime as dt
    from orderflow.operators import audit as audit_ops
    from orderflow.sources.tables import read_table

    before = read_table(spark, odd, "products").drop("cost_price").withColumn("cost_price", F.lit("0xAB"))
    pid = F.col("product_id")
    after = (before.filter(~pid.endswith("7"))
                   .withColumn("quantity", F.when(pid.endswith("3"), F.col("quantity") + 1)
                               .otherwise(F.col("quantity")))
                   .unionByName(before.filter(pid.endswith("5")).withColumn("product_id", F.concat(pid, F.lit("-N")))))
    touched = before.select("product_id").unionByName(after.select("product_id")).distinct()
    trail = audit_ops.audit_changes(before, after, touched, dt.datetime(2026, 1, 1), "tester")
    rebuilt = audit_ops.replay(before, trail)
    cols = ["product_id", *audit_ops.AUDITED]
    assert sorted(tuple(r) for r in rebuilt.select(*cols).collect()) == \
        sorted(tuple(r) for r in after.select(*cols).collect())
