"""Normalising raw text: ids, statuses, dates and decimal numbers.

Raw ids can carry trailing spaces; the shop compares them with those removed
but with case intact.  Statuses are compared trimmed and lower-cased.  Dates
arrive as ``yyyy-MM-dd`` or ``M/d/yyyy`` text, years of three or four digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_STATUSES = ("placed", "in preparation", "ready to ship", "shipped")

ISO_DATE = r"^[0-9]{3,4}-[0-9]{1,2}-[0-9]{1,2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{3,4}$"
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]*)?$"
SIGNED_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def id_key(x: str | Column) -> Column:
    """An id as the shop compares it: trailing spaces removed, case kept."""
    return F.rtrim(c(x))


def norm_status(x: str | Column) -> Column:
    """Status trimmed of spaces on both ends and lower-cased."""
    return F.lower(F.trim(c(x)))


def parse_shop_date(x: str | Column) -> Column:
    """Text in ``yyyy-MM-dd`` or ``M/d/yyyy`` form as a date, else null.

    Years of three digits (such as 777) are valid.  Impossible dates such as
    February 30th become null instead of failing the job.
    """
    s = c(x)
    return (F.when(s.rlike(ISO_DATE), F.try_to_date(s, "y-M-d"))
             .when(s.rlike(US_DATE), F.try_to_date(s, "M/d/y")))
