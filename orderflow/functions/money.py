"""Exact money arithmetic on decimals; nothing here goes through doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
WIDE_MONEY = "decimal(20,2)"


def net_price(sales_price: Column, discount: Column) -> Column:
    """Discounted price, unrounded: ``(1 - discount) * sales_price``.

    ``lit(1)`` keeps the arithmetic in decimals (a Python float would not).
    """
    return (F.lit(1) - discount) * sales_price


def unit_price(sales_price: Column, discount: Column) -> Column:
    """The price charged for one unit: the net price rounded half up to cents.

    Null when either input is null or the result does not fit decimal(10,2).
    """
    return net_price(sales_price, discount).try_cast(MONEY)


def line_amount(paid_price: Column, quantity: Column) -> Column:
    """A line's amount; null unless both price and quantity are present."""
    return paid_price * quantity


def to_money(x: Column) -> Column:
    """A sum as decimal(10,2); null when it does not fit."""
    return x.try_cast(MONEY)


def format_amount(x: Column) -> Column:
    """A decimal(10,2) amount as text with exactly two decimals."""
    return x.cast(MONEY).cast("string")
