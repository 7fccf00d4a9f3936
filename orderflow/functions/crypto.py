"""Column encryption with AES-256 (GCM), stored as ``0x`` + hex text.

Spark's ``aes_encrypt`` draws a fresh random IV for every value, so the same
plaintext gives different ciphertexts.  Never join, compare or hash on
ciphertext; decrypt first.  The key is a caller-supplied 32-byte value.  It
enters plans as a binary literal, so :func:`hide_keys_in_plans` installs a
redaction pattern that masks 32-byte binary literals in plan text.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEY_BYTES = 32
_KEY_LITERAL_PATTERN = "0x[0-9A-Fa-f]{64}"


def check_key(key: bytes) -> bytes:
    if not isinstance(key, (bytes, bytearray)) or len(key) != KEY_BYTES:
        raise ValueError("the key must be exactly 32 bytes (AES-256)")
    return bytes(key)


def one_off_key() -> bytes:
    """A random key for a single run, used when a job is given none."""
    return secrets.token_bytes(KEY_BYTES)


def hide_keys_in_plans(spark: SparkSession) -> None:
    """Redact 32-byte binary literals (keys) from explain and plan strings."""
    cur = spark.conf.get("spark.sql.redaction.string.regex", None)
    if cur and _KEY_LITERAL_PATTERN in cur:
        return
    pattern = _KEY_LITERAL_PATTERN if not cur else f"(?:{cur})|{_KEY_LITERAL_PATTERN}"
    spark.conf.set("spark.sql.redaction.string.regex", pattern)


def encrypt_text(x: Column, key: bytes) -> Column:
    """Ciphertext of the UTF-8 text of ``x`` as ``0x`` + hex; null stays null."""
    return F.concat(F.lit("0x"), F.hex(F.aes_encrypt(x.cast("binary"), F.lit(check_key(key)), F.lit("GCM"))))


def decrypt_text(x: Column, key: bytes) -> Column:
    """Plaintext of ``0x`` + hex ciphertext; null on a wrong key or bad hex."""
    body = F.when(F.startswith(x, F.lit("0x")), F.substring(x, 3, 1 << 30))
    return F.try_aes_decrypt(F.unhex(body), F.lit(check_key(key)), F.lit("GCM")).cast("string")


def remove_layers(x: Column, key: bytes) -> Column:
    """Takes off every layer of encryption under ``key``: a struct of the innermost ``text`` (binary) and ``layers``.

    A layer more than doubles a text's length, so the logarithm of the length
    bounds the number of layers.  Unreadable text has no layers.
    """
    def opened(text: Column) -> Column:
        t = text.cast("string")
        body = F.when(F.startswith(t, F.lit("0x")) & (F.octet_length(t) % 2 == 0), F.substring(t, 3, 1 << 30))
        return F.try_aes_decrypt(F.unhex(body), F.lit(check_key(key)), F.lit("GCM"))

    def step(state: Column, _: Column) -> Column:
        return F.aggregate(F.array(opened(state["text"])), state, lambda s, inner: F.when(inner.isNull(), s).otherwise(
            F.struct(inner.alias("text"), (s["layers"] + 1).alias("layers"))))

    most = F.greatest(F.lit(1), F.ceil(F.log2(F.octet_length(x) + 1))).cast("int")
    return F.aggregate(F.sequence(F.lit(1), most), F.struct(x.cast("binary").alias("text"), F.lit(0).alias("layers")), step)
