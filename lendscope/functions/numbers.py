"""Number parsing from raw text, with bad values becoming NULL instead of errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A number as floating-point text: decimal with an optional exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii_digits(c) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def parse_decimal(c) -> Column:
    """The trimmed text as a double when it is a decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_numeric(c) -> Column:
    """Floating-point text (exponent allowed) as a finite double, else NULL.

    Empty text, words, `NaN` and infinities all give NULL, so a mean never sees them.
    """
    t = F.trim(_col(c))
    v = F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_percent(c) -> Column:
    """The number before the first `%`, not divided by 100 (` 10.65%` gives 10.65)."""
    return parse_decimal(F.substring_index(_col(c), "%", 1))


def parse_int_strict(c) -> Column:
    """An optional minus sign and digits within int range as an int, else NULL."""
    t = _col(c)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("int"))


def safe_divide(num, den) -> Column:
    """num / den, NULL when either is NULL or the denominator is zero."""
    d = _col(den)
    return F.when(d != 0, _col(num) / d)


# Float aggregates are reported on a grid of 2**-32 (about 2.3e-10).
GRID_BITS = 32


def stable_round(c, bits: int = GRID_BITS) -> Column:
    """Round to the nearest multiple of 2**-bits.

    Sums and means of the same values can differ in their last bits depending on
    the order rows were added (partitions, engines). Scaling by a power of two is
    exact, so rounding on a binary grid makes such results identical unless they
    straddle a grid point, while changing them by at most 2**-(bits+1).
    """
    scale = float(2 ** bits)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale)
