"""Jobs that apply customers' self-service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.crypto import check_key, hide_keys_in_plans, one_off_key
from orderflow.operators import account_changes as ac
from orderflow.operators.protection import decrypt_columns, encrypt_columns
from orderflow.plans.io import check_output_dir, write_table
from orderflow.session import cut_lineage
from orderflow.sources.tables import read_table


def _key(spark: SparkSession, key: bytes | None) -> bytes:
    hide_keys_in_plans(spark)
    return check_key(key) if key is not None else one_off_key()


def update_own_profile(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Customers' edits of the six non-key fields of their own profile."""
    return ac.update_own_profile(read_table(spark, tables_dir, "account_requests"),
                                 read_table(spark, tables_dir, "customers"), _key(spark, key))["results"]


def insert_own_cards(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Cards added by customers, always owned by the caller."""
    return ac.insert_own_cards(read_table(spark, tables_dir, "account_requests"),
                               read_table(spark, tables_dir, "customers"),
                               read_table(spark, tables_dir, "cards"), _key(spark, key))["results"]


def update_own_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder name and billing address changed on the caller's own cards; other fields ignored."""
    return ac.update_own_cards(read_table(spark, tables_dir, "account_requests"),
                               read_table(spark, tables_dir, "cards"))["results"]


def delete_own_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller's cards deleted unless an order was paid with them."""
    return ac.delete_own_cards(read_table(spark, tables_dir, "account_requests"),
                               read_table(spark, tables_dir, "cards"),
                               read_table(spark, tables_dir, "shop_orders"))["results"]


def apply_account_batch(requests: DataFrame, customers: DataFrame, cards: DataFrame, orders: DataFrame,
                        key: bytes) -> dict[str, DataFrame]:
    """Applies profile edits, then card additions, edits and deletions, each
    step seeing the tables left by the previous one.  ``customers`` and
    ``cards`` hold ciphertext in their protected columns; newly supplied
    passwords and numbers are encrypted under ``key``.  Returns customers,
    cards and the outcome (request_id, action, applied, reason)."""
    k = check_key(key)
    secrets = ["password", "card_number"]  # stored as ciphertext only
    req = decrypt_columns(cut_lineage(encrypt_columns(requests.dropDuplicates(["request_id"]), secrets, k)), secrets, k)
    prof = ac.update_own_profile(req, customers, k)
    new_customers = cut_lineage(prof["customers"])
    added = ac.insert_own_cards(req, new_customers, cards, k)
    c1 = cut_lineage(added["cards"])
    edited = ac.update_own_cards(req, c1)
    c2 = cut_lineage(edited["cards"])
    deleted = ac.delete_own_cards(req, c2, orders)
    outcome = None
    for res, kind in [(prof, "update_profile"), (added, "add_card"), (edited, "update_card"),
                      (deleted, "delete_card")]:
        o = res["results"].select("request_id", F.lit(kind).alias("action"), "applied", "reason")
        outcome = o if outcome is None else outcome.unionByName(o)
    unknown_kind = (req.join(outcome.select("request_id"), "request_id", "left_anti")
                       .select("request_id", "action", F.lit(False).alias("applied"),
                               F.lit("unknown_action").alias("reason")))
    return {"customers": new_customers, "cards": deleted["cards"], "outcome": outcome.unionByName(unknown_kind)}


def _stored(spark: SparkSession, tables_dir: str, k: bytes) -> tuple[DataFrame, DataFrame]:
    """The raw customers and cards tables as they are stored: protected columns encrypted."""
    customers = encrypt_columns(read_table(spark, tables_dir, "customers"), ["password"], k)
    cards = encrypt_columns(read_table(spark, tables_dir, "cards"), ["card_number"], k)
    return cut_lineage(customers), cut_lineage(cards)


def apply_account_requests(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The outcome of applying the whole self-service request batch: one row per request."""
    k = _key(spark, key)
    customers, cards = _stored(spark, tables_dir, k)
    res = apply_account_batch(read_table(spark, tables_dir, "account_requests"), customers, cards,
                              read_table(spark, tables_dir, "shop_orders"), k)
    return res["outcome"]


def run_apply_account_requests(spark: SparkSession, tables_dir: str, out_dir: str, key: bytes,
                               kinds: tuple[str, ...] | None = None) -> dict[str, str]:
    """Applies the self-service batch and writes customers and cards (protected
    columns encrypted, nothing in clear), the outcome and the rejected requests.
    ``kinds`` restricts the batch to some actions (``("add_card",)``, ...)."""
    check_output_dir(out_dir, tables_dir)
    k = _key(spark, key)
    customers, cards = _stored(spark, tables_dir, k)
    req = read_table(spark, tables_dir, "account_requests")
    if kinds is not None:
        req = req.filter(F.col("action").isin(*kinds))
    res = apply_account_batch(req, customers, cards, read_table(spark, tables_dir, "shop_orders"), k)
    rejected = req.dropDuplicates(["request_id"]).drop("password", "card_number").join(
        res["outcome"].filter(~F.col("applied")).select("request_id", "reason"), "request_id")
    return {"customers": write_table(res["customers"], out_dir, "customers"),
            "cards": write_table(res["cards"], out_dir, "cards"),
            "outcome": write_table(res["outcome"], out_dir, "request_outcome"),
            "rejected": write_table(rejected, out_dir, "rejected_requests")}
