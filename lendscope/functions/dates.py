"""Date keys: `yyyyMMdd` day keys, `yyyy-MM` month keys and `Mon-yyyy` loan months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(c) -> Column:
    """A date as its `yyyyMMdd` key."""
    return F.date_format(_col(c), "yyyyMMdd")


def month_key(c) -> Column:
    """A date as its `yyyy-MM` month key."""
    return F.date_format(_col(c), "yyyy-MM")


def parse_day_key(c) -> Column:
    """Eight-digit `yyyyMMdd` text as a date, NULL when it is not a real day."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))


def parse_month_text(c) -> Column:
    """`Mon-yyyy` (e.g. `Dec-2011`) as the first day of that month, else NULL.

    Only an English three-letter month and a four-digit year are read, so a
    two-digit year can never be taken for another century.
    """
    t = _col(c)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    idx = F.array_position(months, F.substring(t, 1, 3))
    return F.when(
        t.rlike(r"^[A-Z][a-z]{2}-[0-9]{4}\z") & (idx > 0)
        & (F.substring(t, 5, 4).try_cast("int") > 0),
        F.try_to_date(
            F.concat(F.substring(t, 5, 4), F.lit("-"), F.lpad(idx.cast("string"), 2, "0"),
                     F.lit("-01")),
            "yyyy-MM-dd",
        ),
    )
