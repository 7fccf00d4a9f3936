"""Reports over the security log (logins, logouts, grants, revokes, denies).

A record may have been read twice into the log; copies share an event_id.
Each report filters on action codes first (pushed into the Parquet scan) and
de-duplicates afterwards, so only the records it needs are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.cleaning import id_key
from orderflow.operators.ordered import last_before, next_in_order, prefix_max_before

LOGIN, LOGOUT, FAILED_LOGIN = "LGIS", "LGO", "LGIF"
PERMISSION_ACTIONS = ("G", "R", "D")
SESSION_ACTIONS = (LOGIN, LOGOUT, FAILED_LOGIN)
LOG_COLUMNS = ("event_id", "event_time", "action_id", "succeeded", "session_id", "server_principal_name",
               "database_principal_name", "target_database_principal_name", "object_name", "statement",
               "transaction_id", "client_ip", "audit_file", "audit_file_offset")


def glob_to_regex(pattern: str) -> str:
    """A file-name pattern where ``*`` matches any run of characters, as an anchored regex."""
    return "^" + ".*".join(re.escape(p) for p in pattern.split("*")) + "$"


def scan_security_log(events: DataFrame, pattern: str) -> DataFrame:
    """Every stored record whose audit_file matches ``pattern`` in full (case matters)."""
    return events.filter(F.col("audit_file").rlike(glob_to_regex(pattern)))


def first_copies(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the smallest (audit_file, audit_file_offset).

    Every column of ``events`` is carried through the aggregation, so callers
    select the columns they need first (the scan is then pruned to them).
    """
    cols = [c for c in events.columns if c not in ("event_id",)]
    order = F.struct("audit_file", "audit_file_offset")
    g = events.groupBy("event_id").agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return g.select("event_id", *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*events.columns)


def with_actions(events: DataFrame, actions: tuple[str, ...]) -> DataFrame:
    return events.filter(F.col("action_id").isin(*actions))


def local_time(ts: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` at instant ``ts`` (timestamp without zone).

    Each instant uses the offset valid at that instant, so daylight saving is
    applied per record.  Expects the session time zone to be UTC.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def localize_event_time(events: DataFrame, zone: str) -> DataFrame:
    e = events.select("event_id", "event_time").dropDuplicates(["event_id"])
    return e.withColumn("actual_time", local_time(F.col("event_time"), zone))


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("event_time"), F.desc("event_id"))


def permission_change_report(events: DataFrame, zone: str) -> DataFrame:
    e = first_copies(with_actions(events, PERMISSION_ACTIONS))
    return newest_first(e.select("event_id", "event_time", local_time(F.col("event_time"), zone).alias("actual_time"),
                                 "action_id", "succeeded", "server_principal_name", "database_principal_name",
                                 "target_database_principal_name", "object_name", "statement", "transaction_id",
                                 "audit_file_offset", "audit_file"))


def login_activity_report(events: DataFrame, zone: str) -> DataFrame:
    e = first_copies(with_actions(events, SESSION_ACTIONS).select(
        "event_id", "event_time", "action_id", "succeeded", "server_principal_name", "statement",
        "audit_file_offset", "audit_file"))
    return newest_first(e.select("event_id", "event_time", local_time(F.col("event_time"), zone).alias("actual_time"),
                                 "action_id", "succeeded", "server_principal_name", "statement",
                                 "audit_file_offset", "audit_file"))


def failed_logins(events: DataFrame, login: str) -> DataFrame:
    e = (events.filter((F.col("action_id") == FAILED_LOGIN) & (F.col("server_principal_name") == F.lit(login)))
               .select("event_id", "event_time", "client_ip", "audit_file", "audit_file_offset"))
    return newest_first(first_copies(e))


def session_events(events: DataFrame, login: str | None = None) -> DataFrame:
    e = with_actions(events, (LOGIN, LOGOUT))
    if login is not None:
        e = e.filter(F.col("server_principal_name") == F.lit(login))
    return (e.select(F.col("server_principal_name").alias("login"), "event_id", "event_time", "action_id")
             .dropDuplicates(["event_id"]))


def pair_sessions(ev: DataFrame) -> DataFrame:
    """Pairs each login record with the login's next record when that is a logout.

    ``ev``: login, event_id, event_time, action_id (one row per event_id).
    Ordered by event_time then event_id within a login; the work is split
    by UTC day so that one very busy login does not land in a single task.
    """
    day = F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000))
    nx = next_in_order(ev, "login", ["event_time", "event_id"], day, ["action_id", "event_id", "event_time"])
    ends = F.col("next_action_id") == LOGOUT
    return (nx.filter(F.col("action_id") == LOGIN)
              .select("login", F.col("event_id").alias("start_event_id"), F.col("event_time").alias("session_start"),
                      F.when(ends, F.col("next_event_id")).alias("end_event_id"),
                      F.when(ends, F.col("next_event_time")).alias("session_end")))


def user_sessions(events: DataFrame, login: str | None = None) -> DataFrame:
    return pair_sessions(session_events(events, login))


def late_log_records(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Records whose event_time lies more than the threshold behind the
    latest event_time written before them (smaller event_id)."""
    e = first_copies(events.select("event_id", "event_time", "audit_file", "audit_file_offset"))
    e = e.select("event_id", "event_time", "audit_file", F.unix_micros("event_time").alias("_t"))
    m = prefix_max_before(e, "event_id", "_t", "_lead")
    lag = F.floor((F.col("_lead") - F.col("_t")) / F.lit(1_000_000)).cast("long")
    return (m.filter((F.col("_lead") - F.col("_t")) > F.lit(threshold_seconds * 1_000_000))
             .select("event_id", "event_time", "audit_file", lag.alias("lag_seconds")))


def privileged_activity_daily(events: DataFrame) -> DataFrame:
    e = with_actions(events, PERMISSION_ACTIONS).select(
        "event_id", "event_time", "action_id", "succeeded", "server_principal_name",
        "target_database_principal_name").dropDuplicates(["event_id"])
    tgt = F.col("target_database_principal_name")
    return (e.groupBy(F.to_date("event_time").alias("event_date"), F.col("server_principal_name").alias("actor"))
             .agg(F.count_if(F.col("action_id") == "G").alias("grants"),
                  F.count_if(F.col("action_id") == "R").alias("revokes"),
                  F.count_if(F.col("action_id") == "D").alias("denies"),
                  F.count_if(~F.col("succeeded")).alias("failed"),
                  F.count_distinct(F.when(tgt != "", tgt)).alias("targets")))


def approx_distinct_logins_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct successful login names per UTC day (HyperLogLog++)."""
    e = events.filter((F.col("action_id") == LOGIN) & F.col("succeeded"))
    return (e.groupBy(F.to_date("event_time").alias("event_date"))
             .agg(F.approx_count_distinct("server_principal_name", rsd).cast("double").alias("logins")))


def heavy_hitter_logins(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Logins writing more than ``share`` of all records, with their counts.

    Counts are exact: a partially aggregated count per login moves one row
    per login and task, which is as cheap as a sketch at any scale.
    """
    e = events.select("event_id", "server_principal_name").dropDuplicates(["event_id"])
    per = e.groupBy(F.col("server_principal_name").alias("login")).agg(F.count(F.lit(1)).alias("records"))
    total = per.agg(F.sum("records")).scalar()
    return (per.filter(F.col("records") > total * F.lit(share))
               .select("login", F.col("records").cast("double").alias("records"),
                       (F.col("records") / total).cast("double").alias("share")))


def suspected_break_ins(events: DataFrame, failures: int = 3) -> DataFrame:
    """Logins that succeeded after at least so many failed ones, and what was done in their sessions.

    Failures count since the login name's previous successful login.  The
    address is new if no earlier login of that name came from it.  Actions run
    up to the next login or logout.  Each record finds its login by running
    values per day, so a login name that writes a third of the log is spread out.
    """
    e = (events.select(F.col("server_principal_name").alias("login"), "event_id", "event_time", "action_id", "client_ip")
               .dropDuplicates(["event_id"])
               .withColumns({"_time": F.unix_micros("event_time"), "_back": -F.unix_micros("event_time"), "_back_id": -F.col("event_id")}))
    day = lambda c: F.floor(F.col(c) / F.lit(86_400_000_000))
    action = F.col("action_id")
    tries = last_before(e.filter(action.isin(LOGIN, FAILED_LOGIN)), "login", ["_back", "_back_id"],
                        F.when(action == LOGIN, F.col("event_id")), "_until", day("_back"))
    failed = (tries.filter((action == FAILED_LOGIN) & F.col("_until").isNotNull()).groupBy(F.col("_until").alias("event_id"))
                   .agg(F.count(F.lit(1)).alias("failures"), F.min("event_time").alias("first_failure"))
                   .filter(F.col("failures") >= failures))
    bounds = F.when(action.isin(LOGIN, LOGOUT), F.struct("event_id", (action == LOGIN).alias("opens")))
    done = (last_before(e.filter(action != FAILED_LOGIN), "login", ["_time", "event_id"], bounds, "_since", day("_time"))
            .filter(F.col("_since.opens") & ~action.isin(LOGIN, LOGOUT)).groupBy(F.col("_since.event_id").alias("event_id"))
            .agg(F.count(F.lit(1)).alias("actions"), F.count_if(action.isin(*PERMISSION_ACTIONS)).alias("permission_changes")))
    logins = e.filter(action == LOGIN)
    first_use = (logins.filter(F.col("client_ip").isNotNull()).groupBy("login", "client_ip")
                       .agg(F.min_by("event_id", F.struct("event_time", "event_id")).alias("event_id"))
                       .select("event_id", F.lit(True).alias("new_address")))
    return (logins.join(failed, "event_id").join(first_use, "event_id", "left").join(done, "event_id", "left")
                  .select("login", F.col("event_id").alias("login_event_id"), F.col("event_time").alias("login_time"), "client_ip",
                          "failures", "first_failure", F.coalesce("new_address", F.lit(False)).alias("new_address"),
                          F.coalesce("actions", F.lit(0)).alias("actions"),
                          F.coalesce("permission_changes", F.lit(0)).alias("permission_changes")))


def requests_in_sessions(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Finds for each request the login session that was open when it was made.

    A session is open if the login's last login or logout record up to that
    time is a login.  Requests and records are laid out together in time, one
    hour of one login at a time, so no request is compared with the whole log.

    ``requests`` has source_table, request_id, principal and requested_at.
    """
    r = (requests.dropDuplicates(["source_table", "request_id"])
         .select(id_key("principal").alias("principal"), F.col("requested_at").alias("_at"), F.lit(1).alias("_kind"),
                 F.lit(None).cast("long").alias("event_id"), "source_table", "request_id", F.lit(None).alias("_record")))
    record = F.struct("event_id", "action_id", "event_time", "client_ip")
    e = (with_actions(events, (LOGIN, LOGOUT))
         .select(F.col("server_principal_name").alias("principal"), F.col("event_time").alias("_at"), F.lit(0).alias("_kind"),
                 "event_id", F.lit(None).alias("source_table"), F.lit(None).alias("request_id"), record.alias("_record")))
    found = last_before(e.unionByName(r), "principal", ["_at", "_kind", "event_id"], F.col("_record"), "_last",
                        F.date_trunc("hour", "_at")).where("_kind = 1")
    inside = F.coalesce(F.col("_last.action_id") == LOGIN, F.lit(False))
    return found.select("source_table", "request_id", "principal", F.col("_at").alias("requested_at"), inside.alias("in_session"),
                        F.when(inside, F.col("_last.event_id")).alias("login_event_id"),
                        F.when(inside, F.col("_last.event_time")).alias("login_time"),
                        F.when(inside, F.col("_last.client_ip")).alias("client_ip"))


def access_drift(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Rights whose last grant, denial or revocation in the log differs from the access rules in force."""
    name = lambda c: F.lower(F.rtrim(c))
    e = (with_actions(events, PERMISSION_ACTIONS)
         .where("succeeded and target_database_principal_name != '' and object_name != '' and statement != ''")
         .select(name("target_database_principal_name").alias("target"), name("object_name").alias("object_name"),
                 F.upper(F.regexp_extract("statement", "^ *[^ ]+ +([^ ]+)", 1)).alias("permission"),
                 "event_time", "event_id", "action_id", F.col("server_principal_name").alias("actor"))
         .where("permission != ''"))
    key = ["target", "object_name", "permission"]
    last = e.groupBy(*key).agg(F.max_by(F.struct("action_id", "event_id", "actor"), F.struct("event_time", "event_id")).alias("last"))
    logged = F.when(F.col("last.action_id") == "G", "GRANT").when(F.col("last.action_id") == "D", "DENY").otherwise("NONE")
    effect = F.upper(F.trim("effect"))
    in_force = (rules.groupBy(name("role").alias("target"), name("object_name").alias("object_name"), F.upper(F.rtrim("action")).alias("permission"))
                .agg(F.when(F.bool_or(effect == "DENY"), "DENY").when(F.bool_or(effect == "GRANT"), "GRANT").alias("rule")))
    return (last.join(in_force, key, "left")
            .select(*key, logged.alias("logged"), F.coalesce("rule", F.lit("NONE")).alias("in_force"),
                    F.col("last.event_id").alias("event_id"), F.col("last.actor").alias("actor"))
            .where("logged != in_force"))
