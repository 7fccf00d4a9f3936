"""Access review jobs: effective rights, request screening, read access."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import access
from orderflow.plans.io import check_output_dir, write_table
from orderflow.sources.tables import read_table

REQUEST_TABLES = ("order_requests", "product_requests", "account_requests")


def effective_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each principal's effective right per object and action, where any deny beats any grant."""
    return access.effective_permissions(read_table(spark, tables_dir, "role_members"),
                                        read_table(spark, tables_dir, "access_rules"))


def run_effective_permissions(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Writes the access review table."""
    check_output_dir(out_dir, tables_dir)
    return write_table(effective_permissions(spark, tables_dir), out_dir, "effective_permissions")


def authorize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change request marked allowed or refused by its caller's rights on the object it uses."""
    reqs = reduce(DataFrame.unionByName,
                  [access.needed_rights(read_table(spark, tables_dir, t), t) for t in REQUEST_TABLES])
    return access.authorize(reqs, read_table(spark, tables_dir, "role_members"),
                            read_table(spark, tables_dir, "access_rules"))


def screen_requests(spark: SparkSession, tables_dir: str, requests: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Splits a batch by its callers' rights: the requests to apply, and an outcome row for each refused one.

    Requests of an unknown kind need no right here; the batch rejects them.
    """
    needed = access.needed_rights(requests, table).where("object_name is not null")
    refused = (access.authorize(needed, read_table(spark, tables_dir, "role_members"), read_table(spark, tables_dir, "access_rules"))
               .where("not allowed").select("request_id").distinct())
    outcome = (requests.dropDuplicates(["request_id"]).join(refused.hint("merge"), "request_id", "left_semi")
               .select("request_id", "action", F.lit(False).alias("applied"), F.lit("not_allowed").alias("reason")))
    return requests.join(refused.hint("merge"), "request_id", "left_anti"), outcome


def read_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every principal and readable object: may it read it, and how many rows it would see."""
    tables = {t: read_table(spark, tables_dir, t)
              for t in ("customers", "cards", "products", "shop_orders", "order_items")}
    return access.read_access(read_table(spark, tables_dir, "role_members"),
                              effective_permissions(spark, tables_dir), tables)
