"""Column expressions (JVM-side, code-generated) used by the jobs."""

from lendscope.functions.dates import day_key, month_key, parse_day_key, parse_month_text
from lendscope.functions.news import (
    location_countries,
    location_states,
    strip_one_cr,
    tone_score,
)
from lendscope.functions.numbers import (
    is_ascii_digits,
    parse_decimal,
    parse_int_strict,
    parse_numeric,
    parse_percent,
    safe_divide,
)

__all__ = [
    "day_key", "month_key", "parse_day_key", "parse_month_text",
    "location_countries", "location_states", "strip_one_cr", "tone_score",
    "is_ascii_digits", "parse_decimal", "parse_int_strict", "parse_numeric",
    "parse_percent", "safe_divide",
]
