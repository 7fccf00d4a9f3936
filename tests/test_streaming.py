"""Streams split into many micro-batches, restarted half-way, must end with the batch result."""

import glob
import os
import shutil
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orderflow.functions.cleaning import id_key
from orderflow.plans import order_store
from orderflow.streaming import admission, charges, common, log_files, log_monitors, security_capture, sessions
from tests import brute
from tests.oracle import assert_same, load_sql

PARTS = 6


def _stage(src: str, dst: str, table: str, order_col: str) -> list[str]:
    """Copies the tables to ``dst`` and cuts ``table`` into ordered parts kept
    aside, so a test can let them arrive in several steps."""
    os.makedirs(dst)
    for f in glob.glob(f"{src}/*.parquet"):
        if not f.endswith(f"/{table}.parquet"):
            shutil.copy(f, dst)
    t = pq.read_table(f"{src}/{table}.parquet").sort_by(order_col)
    os.makedirs(f"{dst}/{table}.parquet")
    step = -(-t.num_rows // PARTS)
    parts = []
    start = time.time() - 3600
    for i in range(PARTS):
        p = f"{dst}/_incoming_{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        # the file source takes the oldest files first: make arrival order explicit
        os.utime(p, (start + i, start + i))
        parts.append(p)
    return parts


def _arrive(parts: list[str], dst: str, table: str) -> None:
    for p in parts:
        shutil.move(p, f"{dst}/{table}.parquet/{os.path.basename(p)[len('_incoming_'):]}")


def _two_runs(parts, tables, table, start):
    half = len(parts) // 2
    _arrive(parts[:half], tables, table)
    common.run_to_completion(start())
    _arrive(parts[half:], tables, table)
    common.run_to_completion(start())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_capture_survives_restart(spark, request, which, scratch):
    src = request.getfixturevalue(which)
    tables = f"{scratch}/tables"
    parts = _stage(src, tables, "audit_events", "event_id")
    _two_runs(parts, tables, "audit_events", lambda: security_capture.start_capture(
        spark, tables, f"{scratch}/log", f"{scratch}/ck", trigger=None, max_files_per_trigger=1))
    assert_same(security_capture.read_captured(spark, f"{scratch}/log"), src,
                load_sql("streaming/captured_events.sql"))


def test_capture_keeps_old_records_that_arrive_last(spark, scratch):
    columns = "event_time timestamp, succeeded boolean, session_id int, server_principal_name string, database_principal_name string, " \
              "target_database_principal_name string, object_name string, statement string, transaction_id long, client_ip string, " \
              "audit_file string, audit_file_offset long"
    nulls = [f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in columns.split(", ")[1:]]
    for first in (10**12, 10**9, 0):  # newest first, then a repeat
        rows = spark.range(first, first + 100).unionAll(spark.range(10**12, 10**12 + 5))
        rows.selectExpr("id as event_id", "timestamp'2025-03-01 23:30:00+00:00' as event_time", "'LGIS' as action_id", *nulls).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/tables/audit_events.parquet")
        common.run_to_completion(security_capture.start_capture(spark, f"{scratch}/tables", f"{scratch}/log", f"{scratch}/ck", trigger=None, records_per_file=30))
    captured = security_capture.read_captured(spark, f"{scratch}/log")
    assert captured.count() == captured.select("event_id").distinct().count() == 300
    assert [str(r.event_date) for r in captured.select("event_date").distinct().collect()] == ["2025-03-01"]
    assert len(captured.inputFiles()) > 3  # a busy day has several writers


def test_compacted_log_has_a_file_per_date_and_all_records(spark, odd, scratch):
    tables, log, archive = (f"{scratch}/{name}" for name in ("tables", "log", "archive"))
    parts = _stage(odd, tables, "audit_events", "event_time")
    capture = lambda: common.run_to_completion(security_capture.start_capture(spark, tables, log, f"{scratch}/ck", trigger=None, max_files_per_trigger=1))
    _arrive(parts[:4], tables, "audit_events")
    capture()
    written = len(spark.read.parquet(log).inputFiles())
    assert security_capture.compact_captured(spark, log, archive) == written
    compacted = security_capture.read_captured(spark, log, archive)
    dates = compacted.select("event_date").distinct().count()
    assert dates == len(compacted.inputFiles()) <= written <= dates + 3
    assert security_capture.compact_captured(spark, log, archive) == 0
    _arrive(parts[4:], tables, "audit_events")
    capture()
    for _ in range(2):  # before and after the new files are taken in
        assert_same(security_capture.read_captured(spark, log, archive), odd, load_sql("streaming/captured_events.sql"))
        security_capture.compact_captured(spark, log, archive)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sessions_survive_restart_and_late_records(spark, request, which, scratch):
    src = request.getfixturevalue(which)
    tables = f"{scratch}/tables"
    parts = _stage(src, tables, "audit_events", "event_id")
    _two_runs(parts, tables, "audit_events", lambda: sessions.start_sessions(
        spark, tables, f"{scratch}/out", f"{scratch}/ck", trigger=None, max_files_per_trigger=1))
    assert_same(sessions.current_sessions(spark, f"{scratch}/out"), src, load_sql("plans/user_sessions.sql"))


MONITORS = [(log_monitors.stream_security_log_counts, "streaming/hourly_log_counts.sql"),
            (log_monitors.stream_failed_login_bursts, "streaming/failed_login_bursts.sql")]


def _with_bursts(src: str, dst: str) -> str:
    """The security log with every tenth failed login tried five times more; these records are made up for the test."""
    log = pq.read_table(f"{src}/audit_events.parquet")
    failed = log.filter(pc.equal(log["action_id"], "LGIF"))
    again = failed.take(list(range(0, len(failed), 10)))
    at = log.schema.get_field_index("event_id")
    parts = [t.set_column(at, log.schema.field(at), pc.add(pc.multiply(t["event_id"], 8), k)) for k, t in enumerate([log, *[again] * 5])]
    os.makedirs(dst)
    pq.write_table(pa.concat_tables(parts), f"{dst}/audit_events.parquet")
    return dst


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("monitor, sql", MONITORS)
def test_monitors_count_records_that_come_after_a_finished_run(spark, request, which, monitor, sql, scratch):
    src = _with_bursts(request.getfixturevalue(which), f"{scratch}/shop")
    tables = f"{scratch}/tables"
    parts = _stage(src, tables, "audit_events", "event_id")
    _arrive(parts[:3], tables, "audit_events")
    first = monitor(spark, tables, f"{scratch}/run").count()
    closed = spark.read.parquet(f"{scratch}/run/out").count()
    _arrive(parts[3:], tables, "audit_events")
    assert_same(monitor(spark, tables, f"{scratch}/run"), src, load_sql(sql))
    assert closed <= first and closed < spark.read.parquet(f"{scratch}/run/out").count()


def test_hourly_counts_hold_no_list_of_logins(spark, odd):
    counts = log_monitors.hourly_counts(common.read_stream(spark, odd, "audit_events"))
    plan = counts._jdf.queryExecution().analyzed().toString()
    assert "count(" in plan and "collect_" not in plan


def test_failed_login_bursts_match_batch(spark, odd, scratch):
    df = log_monitors.stream_failed_login_bursts(spark, odd, f"{scratch}/run")
    assert_same(df, odd, load_sql("streaming/failed_login_bursts.sql"))


@pytest.mark.parametrize("which,stored", [("sf001", False), ("odd", False), ("odd", True)])
def test_stream_charges_survive_restart(spark, request, which, stored, scratch):
    src = request.getfixturevalue(which)
    tables, store = f"{scratch}/tables", f"{scratch}/store" if stored else None
    if stored:
        order_store.create_order_store(spark, src, store, 16)
    parts = _stage(src, tables, "order_requests", "request_id")
    _two_runs(parts, tables, "order_requests", lambda: charges.start_charges(
        spark, tables, f"{scratch}/out", f"{scratch}/ck", trigger=None, max_files_per_trigger=1, store_dir=store, snapshot_every=2))
    out = spark.read.parquet(f"{scratch}/out").select("request_id", "order_id", "card_last4", "amount", "message")
    assert_same(out, src, load_sql("plans/shipment_charges.sql"))


def test_charges_read_only_the_partitions_of_their_orders(spark, odd, scratch):
    order_store.create_order_store(spark, odd, f"{scratch}/store", 16)
    applied = charges.AppliedStatuses(spark, f"{scratch}/applied")
    writer = charges.ChargeWriter(spark, odd, f"{scratch}/out", applied, f"{scratch}/store")
    lines = order_store.read_store(spark, f"{scratch}/store", "order_items")
    order = lines.select(id_key("order_id").alias("order_id")).limit(1)
    found = writer.rows_of("order_items", order)
    assert found.count() > 0
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_admission_equals_sequential_admission(spark, request, which, scratch):
    src = request.getfixturevalue(which)
    tables = f"{scratch}/tables"
    parts = _stage(src, tables, "order_requests", "request_id")
    _two_runs(parts, tables, "order_requests", lambda: admission.start_place_orders(
        spark, tables, f"{scratch}/state", f"{scratch}/ck", trigger=None, max_files_per_trigger=1))
    got = {r.request_id: (r.order_id, r.admitted, r.reason)
           for r in admission.decisions_so_far(spark, f"{scratch}/state").collect()}
    expected, stock = brute.admission(src)
    assert got == expected
    final = {r.product_id: r.quantity for r in admission.stock_now(spark, f"{scratch}/state").collect()}
    assert final == stock


def test_replayed_admission_batch_deducts_nothing_twice(spark, sf001, scratch):
    st = admission.PlacementState(spark, sf001, f"{scratch}/state")
    reqs = spark.read.parquet(f"{sf001}/order_requests.parquet")
    st.apply(reqs, 0)
    first = sorted(tuple(r) for r in admission.stock_now(spark, f"{scratch}/state").collect())
    st.apply(reqs, 0)
    assert sorted(tuple(r) for r in admission.stock_now(spark, f"{scratch}/state").collect()) == first
    assert admission.decisions_so_far(spark, f"{scratch}/state").count() == len(brute.admission(sf001)[0])


def test_log_files_are_read_once_with_their_places(spark, scratch):
    write = lambda name, n: pq.write_table(pa.table({"event_id": list(range(n))}), f"{scratch}/{name}")
    collect = lambda: log_files.collect_log_files(spark, f"{scratch}/sec_*.parquet", "event_id long", f"{scratch}/all", f"{scratch}/ck")
    read = lambda: sorted(map(tuple, spark.read.parquet(f"{scratch}/all").collect()))
    write("sec_1.parquet", 3)
    write("other.parquet", 5)
    collect()
    assert read() == [(i, "sec_1.parquet", i) for i in range(3)]
    os.truncate(f"{scratch}/sec_1.parquet", 0)  # reading it again would fail
    write("sec_2.parquet", 2)
    collect()
    assert read() == sorted([(i, "sec_1.parquet", i) for i in range(3)] + [(i, "sec_2.parquet", i) for i in range(2)])
