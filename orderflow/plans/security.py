"""Reports over the security log table ``audit_events``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import security_log as sl
from orderflow.plans.access import REQUEST_TABLES
from orderflow.plans.io import check_output_dir, write_table
from orderflow.session import ensure_utc
from orderflow.sources.tables import read_table

DEFAULT_ZONE = "America/New_York"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "audit_events")


def scan_security_log(spark: SparkSession, tables_dir: str, pattern: str = "secaudit_*_2026*.log") -> DataFrame:
    """All records read from log files whose name matches ``pattern``."""
    return sl.scan_security_log(_log(spark, tables_dir), pattern)


def localize_event_time(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each record's local wall-clock time in a zone (daylight saving applied per record)."""
    return sl.localize_event_time(_log(spark, tables_dir), zone)


def permission_change_report(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Grants, revokes and denies with actor, target, object and statement, newest first."""
    return sl.permission_change_report(_log(spark, tables_dir), zone)


def login_activity_report(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Logins, logouts and failed logins, newest first, with local times."""
    return sl.login_activity_report(_log(spark, tables_dir), zone)


def failed_logins(spark: SparkSession, tables_dir: str, login: str = "sa") -> DataFrame:
    """Failed logins of one login name, newest first."""
    return sl.failed_logins(_log(spark, tables_dir), login)


def user_sessions(spark: SparkSession, tables_dir: str, login: str | None = None) -> DataFrame:
    """Each login paired with the logout that ends it, per login name."""
    return sl.user_sessions(_log(spark, tables_dir), login)


def late_log_records(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Records written long after records with later event times, with how late they arrived."""
    return sl.late_log_records(_log(spark, tables_dir), threshold_seconds)


def privileged_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and actor: grants, revokes, denies, failed attempts and distinct targets."""
    return sl.privileged_activity_daily(_log(spark, tables_dir))


def dedupe_security_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record; where copies differ, the first written position is kept."""
    return sl.first_copies(_log(spark, tables_dir))


def run_dedupe_security_log(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Writes the de-duplicated log partitioned by UTC event date."""
    check_output_dir(out_dir, tables_dir)
    df = dedupe_security_log(spark, tables_dir).withColumn("event_date", F.to_date("event_time"))
    return write_table(df.repartition("event_date"), out_dir, "audit_events", ["event_date"])


def approx_distinct_logins_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct successful login names per day."""
    return sl.approx_distinct_logins_daily(_log(spark, tables_dir))


def heavy_hitter_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login names writing more than one percent of all records, with their counts."""
    return sl.heavy_hitter_logins(_log(spark, tables_dir))


def suspected_break_ins(spark: SparkSession, tables_dir: str, failures: int = 3) -> DataFrame:
    """Logins that succeeded right after repeated failures, with their address and the session's actions."""
    return sl.suspected_break_ins(_log(spark, tables_dir), failures)


def trace_requests_to_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change request with the login session it was made in, or marked as made in none."""
    requests = reduce(DataFrame.unionByName, [
        read_table(spark, tables_dir, t).select(F.lit(t).alias("source_table"), "request_id", "principal", "requested_at")
        for t in REQUEST_TABLES])
    return sl.requests_in_sessions(requests, _log(spark, tables_dir))


def access_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rights that the log granted, denied or revoked last, where the rules in force say otherwise."""
    return sl.access_drift(_log(spark, tables_dir), read_table(spark, tables_dir, "access_rules"))
