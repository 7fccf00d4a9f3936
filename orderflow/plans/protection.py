"""Encryption jobs for passwords, card numbers and product costs.

Jobs take the 32-byte key from the caller.  When the ciphertext report is
asked for without a key, a one-off random key is drawn for the run; nothing
it produces can be decrypted afterwards, which suits audits of what would be
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.crypto import check_key, hide_keys_in_plans, one_off_key
from orderflow.operators import protection
from orderflow.plans.io import check_output_dir, write_table
from orderflow.sources.tables import read_table


def _key(spark: SparkSession, key: bytes | None) -> bytes:
    hide_keys_in_plans(spark)
    return check_key(key) if key is not None else one_off_key()


def _protected_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in protection.PROTECTED}


def encrypt_sensitive_columns(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """One ciphertext row per protected non-null value of the three tables."""
    return protection.ciphertext_rows(_protected_tables(spark, tables_dir), _key(spark, key))


def run_encrypt_sensitive_columns(spark: SparkSession, tables_dir: str, out_dir: str, key: bytes) -> dict[str, str]:
    """Writes customers, cards and products with their protected column encrypted."""
    check_output_dir(out_dir, tables_dir)
    k = _key(spark, key)
    return {t: write_table(protection.encrypt_columns(df, [protection.PROTECTED[t]], k), out_dir, t)
            for t, df in _protected_tables(spark, tables_dir).items()}


def decrypt_ciphertext_rows(cipher: DataFrame, key: bytes, wrong_key: bytes) -> DataFrame:
    """Decrypts ciphertext rows (as written by :func:`encrypt_sensitive_columns`)
    with ``key`` and with ``wrong_key``: the first gives back the exact text,
    the second nothing."""
    k, w = check_key(key), check_key(wrong_key)
    if w == k:
        raise ValueError("the wrong key must differ from the key")
    hide_keys_in_plans(cipher.sparkSession)
    return protection.decrypt_report(cipher, k, w)


def products_with_clear_cost(encrypted_products: DataFrame, key: bytes) -> DataFrame:
    """Products whose cost_price is ciphertext under ``key``, with ``clear_cost``
    decrypted back to the text first supplied."""
    hide_keys_in_plans(encrypted_products.sparkSession)
    return protection.with_clear_cost(encrypted_products, check_key(key))


def margin_violations_encrypted(products: DataFrame, key: bytes) -> DataFrame:
    """Margin check on a products table whose cost is stored encrypted."""
    return protection.margin_violations(protection.with_clear_cost(products, check_key(key)), "clear_cost")


RETIRED_KEY = b"retired-shop-key-for-stored-data"
"""The key that stored rows were encrypted with before keys were drawn for each shop."""


def rotate_encryption_key(spark: SparkSession, tables_dir: str, new_key: bytes | None = None,
                          retired_key: bytes = RETIRED_KEY) -> DataFrame:
    """Every protected value of the stored rows under a new key, or marked unreadable by the retired one."""
    return protection.rotated_values(read_table(spark, tables_dir, "stored_rows"), check_key(retired_key), _key(spark, new_key))


def run_rotate_encryption_key(spark: SparkSession, tables_dir: str, out_dir: str, new_key: bytes,
                              retired_key: bytes = RETIRED_KEY) -> dict[str, str]:
    """Writes the stored rows under the new key, and the list of values that the retired key can't read."""
    check_output_dir(out_dir, tables_dir)
    rows, key = read_table(spark, tables_dir, "stored_rows"), _key(spark, new_key)
    unreadable = protection.rotated_values(rows, check_key(retired_key), key).where("outcome = 'unreadable'")
    return {"stored_rows": write_table(protection.with_rotated_columns(rows, retired_key, key), out_dir, "stored_rows"),
            "unreadable_values": write_table(unreadable.select("table_name", "row_key", "column_name"), out_dir, "unreadable_values")}
