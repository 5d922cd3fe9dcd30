"""Scalar column expressions for parsing, text clean-up and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every text timestamp in the raw extracts.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Zone-less timestamp from text in ``fmt``; anything else becomes null.

    ``try_to_timestamp`` decides validity without raising under ANSI mode,
    and only valid text reaches ``to_timestamp_ntz``, which keeps the wall
    clock exactly whatever the session time zone.
    """
    c = _col(c)
    fmt_lit = F.lit(fmt)
    return F.when(F.try_to_timestamp(c, fmt_lit).isNotNull(), F.to_timestamp_ntz(c, fmt_lit))


def is_blank(c) -> Column:
    """Text that is empty once leading and trailing whitespace is removed."""
    return F.regexp_like(_col(c), F.lit(r"(?U)^\s*$"))


def is_missing(c, text: bool = True) -> Column:
    """Null, or (for text) blank."""
    c = _col(c)
    if not text:
        return c.isNull()
    return c.isNull() | is_blank(c)


def decimal_from_text(c, precision: int, scale: int) -> Column:
    """Exact decimal from text whose decimal mark is a comma or a point.

    Blank or non-numeric text gives null rather than an error.
    """
    cleaned = F.translate(F.trim(_col(c)), ",", ".")
    return F.when(cleaned != "", cleaned).try_cast(f"decimal({precision},{scale})")


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def flatten_line_breaks(c) -> Column:
    """Each run of carriage returns and line feeds becomes one space, then the
    text is stripped of surrounding Unicode whitespace."""
    return strip_unicode(F.regexp_replace(_col(c), r"[\r\n]+", " "))


def collapse_whitespace(c) -> Column:
    """Every run of Unicode whitespace becomes one space; ends are stripped."""
    return strip_unicode(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def weekday_monday1(c) -> Column:
    """Day of week with Monday 1 to Sunday 7."""
    return F.weekday(_col(c)) + 1


def sunday_week(c) -> Column:
    """Week of the year counted in Sundays: the number of Sundays from
    January 1 up to and including the date (0 to 53)."""
    c = _col(c)
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    seconds = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.floor(seconds / F.lit(86400)).cast("bigint")


def month_key(c) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")
