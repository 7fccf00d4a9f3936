"""Protected columns: encryption of whole columns, decryption, margin checks.

Passwords, card numbers and product costs are stored as AES-256 ciphertext.
The per-value cipher routine of a database becomes a column expression over
the whole table, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.crypto import decrypt_text, encrypt_text, remove_layers
from orderflow.functions.money import net_price

PROTECTED = {"customers": "password", "cards": "card_number", "products": "cost_price"}
COST_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def encrypt_columns(df: DataFrame, columns: list[str], key: bytes) -> DataFrame:
    """Replace each column in ``columns`` by its ciphertext; nulls stay null."""
    return df.withColumns({c: encrypt_text(F.col(c), key) for c in columns})


def decrypt_columns(df: DataFrame, columns: list[str], key: bytes) -> DataFrame:
    """Replace each ciphertext column by its plaintext; a wrong key gives null."""
    return df.withColumns({c: decrypt_text(F.col(c), key) for c in columns})


def ciphertext_rows(tables: dict[str, DataFrame], key: bytes) -> DataFrame:
    """One row per protected non-null value: table_name, row_key (first column
    as given), column_name, ciphertext."""
    parts = []
    for table, col in PROTECTED.items():
        df = tables[table]
        first = df.columns[0]
        parts.append(df.filter(F.col(col).isNotNull())
                       .select(F.lit(table).alias("table_name"), F.col(first).alias("row_key"),
                               F.lit(col).alias("column_name"), encrypt_text(F.col(col), key).alias("ciphertext")))
    return reduce(DataFrame.unionByName, parts)


def decrypt_report(cipher: DataFrame, key: bytes, wrong_key: bytes) -> DataFrame:
    """Ciphertext rows decrypted with the right and with a wrong key."""
    return cipher.select("table_name", "row_key", "column_name",
                         decrypt_text(F.col("ciphertext"), key).alias("clear_value"),
                         decrypt_text(F.col("ciphertext"), wrong_key).alias("wrong_key_value"))


def with_clear_cost(products: DataFrame, key: bytes) -> DataFrame:
    """All product columns plus ``clear_cost``, the decrypted cost text."""
    return products.withColumn("clear_cost", decrypt_text(F.col("cost_price"), key))


def readable_cost(cost_text: F.Column) -> F.Column:
    s = F.trim(cost_text)
    return F.when(s.rlike(COST_NUMBER), s.try_cast("decimal(38,10)"))


def margin_violations(products: DataFrame, clear_cost: str = "cost_price") -> DataFrame:
    """Products whose cost cannot be read as a number, or exceeds the unrounded net price.

    ``clear_cost`` names the column holding the clear cost text.  Equality
    passes; a null cost, price or discount passes.
    """
    raw = F.col(clear_cost)
    cost = readable_cost(raw)
    net = net_price(F.col("sales_price"), F.col("discount"))
    reason = (F.when(raw.isNotNull() & cost.isNull(), F.lit("unreadable_cost"))
               .when(cost > net, F.lit("cost_above_net")))
    return products.select("product_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _renewed(column: str, old_key: bytes, new_key: bytes) -> F.Column:
    """What becomes of a stored value: layers taken off and the ciphertext under the new key, null if unreadable."""
    return F.aggregate(F.array(remove_layers(F.col(column), old_key)), F.struct(F.lit(0).alias("layers"), F.lit(None).cast("string").alias("ciphertext")),
                       lambda _, o: F.struct(o["layers"].alias("layers"), F.when(o["layers"] > 0, encrypt_text(o["text"], new_key)).alias("ciphertext")))


def rotated_values(rows: DataFrame, old_key: bytes, new_key: bytes) -> DataFrame:
    """One row per protected non-null value of ``rows`` with its ciphertext under the new key."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PROTECTED.values()]))
    found = (rows.select("table_name", "row_key", values.alias("v")).select("table_name", "row_key", "v.*").where("value is not null")
             .withColumn("new", _renewed("value", old_key, new_key)))
    return found.select("table_name", "row_key", "column_name", F.when(F.col("new.layers") > 0, "rotated").otherwise("unreadable").alias("outcome"),
                        F.col("new.layers").alias("layers"), F.col("new.ciphertext").alias("ciphertext"))


def with_rotated_columns(rows: DataFrame, old_key: bytes, new_key: bytes) -> DataFrame:
    """The rows with every readable protected value under the new key; all others stay as they are."""
    return rows.withColumns({c: F.coalesce(_renewed(c, old_key, new_key)["ciphertext"], F.col(c)) for c in PROTECTED.values()})
