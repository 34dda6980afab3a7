"""Expressions over daily news knowledge-graph records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.config import LOCATION_STRIDE, NEWS_LOCATIONS_READ
from lendscope.functions.numbers import parse_numeric


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c) -> Column:
    """The line without one trailing carriage return (a byte check, no regex)."""
    t = _col(c)
    return F.when(t.endswith("\r"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)


def tab_field(c, i: int) -> Column:
    """Field i (0-based) of tab-separated text, found by byte-level scans.

    `substring_index` walks the UTF-8 bytes up to the i-th tab; unlike a regex
    split it neither decodes the whole line nor copies the long fields after it.
    Only meaningful when the text has more than i tabs.
    """
    t = _col(c)
    return F.substring_index(F.substring_index(t, "\t", i + 1), "\t", -1)


def has_fields(c, n: int) -> Column:
    """True when tab-separated text has at least n fields (n - 1 tabs)."""
    t = _col(c)
    return F.substring_index(t, "\t", n - 1) != t


def tone_score(c) -> Column:
    """The tone score: the TONE text before its first comma as a finite double."""
    return parse_numeric(F.substring_index(_col(c), ",", 1))


def _token(locations, k: int) -> Column:
    """`#`-separated token k (0-based) of LOCATIONS, NULL when absent."""
    t = _col(locations)
    present = F.substring_index(t, "#", k) != t
    return F.when(present, F.substring_index(F.substring_index(t, "#", k + 1), "#", -1))


def location_countries(locations, n: int = NEWS_LOCATIONS_READ) -> Column:
    """Country tokens of the first n locations (tokens 2, 8, 14, ...), NULL when absent.

    LOCATIONS is a `;`-joined list of `#`-separated blocks; the study splits only
    on `#`, so block i starts at token 6*i.
    """
    return F.array(*[_token(locations, 2 + LOCATION_STRIDE * i) for i in range(n)])


def location_states(locations, n: int = NEWS_LOCATIONS_READ) -> Column:
    """Last two characters of the ADM1 tokens (3, 9, 15, ...), NULL when absent."""
    return F.array(*[F.right(_token(locations, 3 + LOCATION_STRIDE * i), F.lit(2))
                     for i in range(n)])
