"""Scalar column transforms: years, hours, parts of the day, titles, numbers.

Every function returns a built-in Spark expression, so it stays inside
whole-stage code generation and can be pushed through the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mlworks.functions.util import as_col

# Names of the parts of the day, in clock order from the morning.
DAY_PARTS = ("morning", "lunch", "afternoon", "evening", "night")

# Plain decimal notation: optional sign, digits with an optional fraction,
# optional exponent. Java-only forms such as "1d" or "0x1p3" and the words
# NaN and Infinity do not count as numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def extract_year(date_text, default=None) -> Column:
    """Year from the last four characters of a trimmed date text.

    A NULL, empty or non-numeric text gives NULL, or ``default`` when given.
    """
    tail = F.substring(F.trim(as_col(date_text)), -4, 4)
    year = F.when(tail.rlike("^[0-9]{4}$"), tail.cast("int"))
    if default is not None:
        year = F.coalesce(year, F.lit(default))
    return year


def hour_of_day(epoch_seconds, tz: str = "UTC") -> Column:
    """Hour 0-23 of an epoch-seconds value in zone ``tz``.

    For UTC this is plain arithmetic and independent of the session zone;
    other zones go through ``from_utc_timestamp`` and assume a UTC session.
    """
    seconds = as_col(epoch_seconds)
    if tz.upper() in ("UTC", "GMT", "Z", "+00:00"):
        return F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int")
    return F.hour(F.from_utc_timestamp(F.timestamp_seconds(seconds), tz))


def time_of_day(hour) -> Column:
    """Part of the day of an hour 0-23: morning [7,12), lunch [12,14),
    afternoon [14,18), evening [18,23), night 23 and [0,7)."""
    h = as_col(hour)
    return (F.when(h.isNull(), F.lit(None).cast("string"))
            .when((h >= 7) & (h < 12), "morning")
            .when((h >= 12) & (h < 14), "lunch")
            .when((h >= 14) & (h < 18), "afternoon")
            .when((h >= 18) & (h < 23), "evening")
            .otherwise("night"))


def clean_title(title, any_paren: bool = False) -> Column:
    """Text before the first parenthesised single word such as "(1994)", trimmed.

    A parenthesis holding several words (an alternate title) is kept. With
    ``any_paren`` the title is cut at the first "(" of any kind instead.
    """
    pattern = r"(?s)\(.*$" if any_paren else r"(?s)\([^()\s]+\).*$"
    return F.trim(F.regexp_replace(as_col(title), pattern, ""))


def trim_space(text: Column) -> Column:
    """Remove white space of any kind, not only spaces, from both ends."""
    return F.trim(text, F.lit(" \t\n\r\v\f"))


def strip_quotes(text) -> Column:
    """Trim white space and remove one pair of surrounding double quotes."""
    return trim_space(F.regexp_replace(trim_space(as_col(text)), r'(?s)^"(.*)"$', "$1"))


def parse_double(text) -> Column:
    """Finite double from text, or NULL for "?", empty, non-numeric or non-finite text.

    White space and one pair of surrounding double quotes are removed first.
    """
    t = strip_quotes(text)
    number = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def transform_target(value, kind: str = "log") -> Column:
    """Natural log (NULL at or below 0) or square root (NULL below 0) of a target."""
    v = as_col(value).cast("double")
    if kind == "log":
        return F.when(v > 0, F.ln(v))
    if kind == "sqrt":
        return F.when(v >= 0, F.sqrt(v))
    raise ValueError(f"unknown transform {kind!r}")


def inverse_target(value, kind: str = "log") -> Column:
    """Inverse of :func:`transform_target`: ``exp`` or the square."""
    v = as_col(value)
    if kind == "log":
        return F.exp(v)
    if kind == "sqrt":
        return v * v
    raise ValueError(f"unknown transform {kind!r}")


def age_in_years(date_text, as_of: int) -> Column:
    """``as_of`` minus the year of a date text; NULL when the text gives no year."""
    return (F.lit(as_of) - extract_year(date_text)).cast("int")
