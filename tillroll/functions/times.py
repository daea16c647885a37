"""Parsing of the text and integer date encodings used by the raw tables.

* basket ``date``: filing day as an integer ``yyyyMMdd``
* basket ``datetime``: purchase moment as text ``yyyyMMddHHmmss``
* purchase ``purchase_datetime``: purchase day as text ``yyyy-MM-dd``

Validation does not depend on the session time zone: the calendar day is parsed on
its own and the clock fields are range-checked as integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filing_day(date) -> Column:
    """The integer ``yyyyMMdd`` filing date as a ``date``."""
    return F.try_to_date(_col(date).cast("string"), "yyyyMMdd")


def valid_datetime(text) -> Column:
    """True when the text is exactly 14 digits forming a real calendar date and time."""
    t = _col(text)
    day = F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd")
    hh = F.substring(t, 9, 2).try_cast("int")
    mm = F.substring(t, 11, 2).try_cast("int")
    ss = F.substring(t, 13, 2).try_cast("int")
    return F.coalesce(
        t.rlike(r"^[0-9]{14}\z")
        & (F.substring(t, 1, 4) != F.lit("0000"))
        & day.isNotNull()
        & (hh <= 23)
        & (mm <= 59)
        & (ss <= 59),
        F.lit(False),
    )


def purchase_day(text) -> Column:
    """Calendar day of a valid 14-digit datetime text; null otherwise."""
    t = _col(text)
    return F.when(valid_datetime(t), F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd"))


def purchase_hour(text) -> Column:
    """Hour of day (0 to 23) of a valid 14-digit datetime text; null otherwise."""
    t = _col(text)
    return F.when(valid_datetime(t), F.substring(t, 9, 2).cast("int"))


def iso_day(text) -> Column:
    """The date a ``yyyy-MM-dd`` text spells; other forms and null give null."""
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.substring(t, 1, 4) != F.lit("0000")),
        F.try_to_date(t, "yyyy-MM-dd"),
    )
