"""Schemas of the shop's raw tables and a reader that applies them.

Every table is read with an explicit schema: no inference pass over the
files, and a file whose columns drifted fails loudly instead of silently
changing types.  Tables live as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()
MONEY = T.DecimalType(10, 2)
FRACTION = T.DecimalType(4, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(("user_id", S), ("email", S), ("password", S), ("first_name", S),
                         ("last_name", S), ("address", S), ("phone", S)),
    "cards": _schema(("card_id", S), ("card_number", S), ("holder_name", S), ("expire_date", S),
                     ("cvc_code", I), ("billing_address", S), ("owner_id", S)),
    "products": _schema(("product_id", S), ("name", S), ("quantity", I), ("description", S),
                        ("cost_price", S), ("sales_price", MONEY), ("discount", FRACTION)),
    "shop_orders": _schema(("order_id", S), ("user_id", S), ("order_date", S), ("total_amount", MONEY),
                           ("card_id", S), ("shipping_address", S), ("status", S)),
    "order_items": _schema(("order_id", S), ("product_id", S), ("paid_price", MONEY), ("quantity", I)),
    "order_requests": _schema(("request_id", L), ("principal", S), ("requested_at", TS), ("action", S),
                              ("order_id", S), ("product_id", S), ("quantity", I), ("status", S)),
    "product_requests": _schema(("request_id", L), ("principal", S), ("requested_at", TS), ("action", S),
                                ("product_id", S), ("name", S), ("quantity", I), ("description", S),
                                ("cost_price", S), ("sales_price", S), ("discount", S),
                                ("assigned", T.ArrayType(S))),
    "account_requests": _schema(("request_id", L), ("principal", S), ("requested_at", TS), ("action", S),
                                ("user_id", S), ("card_id", S), ("email", S), ("password", S),
                                ("first_name", S), ("last_name", S), ("address", S), ("phone", S),
                                ("card_number", S), ("holder_name", S), ("expire_date", S),
                                ("cvc_code", I), ("billing_address", S), ("owner_id", S),
                                ("assigned", T.ArrayType(S))),
    "audit_events": _schema(("event_id", L), ("event_time", TS), ("action_id", S), ("succeeded", B),
                            ("session_id", I), ("server_principal_name", S),
                            ("database_principal_name", S), ("target_database_principal_name", S),
                            ("object_name", S), ("statement", S), ("transaction_id", L),
                            ("client_ip", S), ("audit_file", S), ("audit_file_offset", L)),
    "role_members": _schema(("principal", S), ("role", S)),
    "access_rules": _schema(("role", S), ("object_name", S), ("object_type", S), ("action", S),
                            ("effect", S)),
    "product_audit": _schema(("audit_id", L), ("event_time", TS), ("login_name", S), ("instruction_type", S),
                             ("product_id", S), ("old_name", S), ("new_name", S), ("old_quantity", I),
                             ("new_quantity", I), ("old_description", S), ("new_description", S),
                             ("old_sales_price", MONEY), ("new_sales_price", MONEY),
                             ("old_discount", FRACTION), ("new_discount", FRACTION)),
    "stored_rows": _schema(("row_key", S), ("table_name", S), ("email", S), ("password", S), ("first_name", S),
                           ("last_name", S), ("address", S), ("phone", S), ("card_number", S), ("holder_name", S),
                           ("expire_date", S), ("cvc_code", I), ("billing_address", S), ("owner_id", S), ("name", S),
                           ("quantity", I), ("description", S), ("cost_price", S), ("sales_price", MONEY),
                           ("discount", FRACTION)),
}
# batches of new rows have the columns of the table they are meant for
RAW_SCHEMAS |= {"new_customers": RAW_SCHEMAS["customers"], "new_orders": RAW_SCHEMAS["shop_orders"],
                "new_order_items": RAW_SCHEMAS["order_items"]}

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one shop table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
