"""Text cells of the raw export: missing tokens, numbers and day-month-year dates.

The export is read as text and converted explicitly, so junk never fails a
job: it becomes NULL. NaN never enters a numeric column, because Spark would
treat it as a real number that passes range checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in the export (the default missing-value
# markers of the pandas CSV reader), compared exactly: case-sensitive, untrimmed.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number with optional surrounding white space: optional sign,
# digits with an optional fraction, optional exponent. Rejects words,
# NaN/Infinity and type suffixes such as 1d. No missing-value token matches, so
# numbers can be read straight from raw text.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Day-month-year with one- or two-digit day and month and a four-digit year.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or exactly one of ``MISSING_TOKENS``."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def normalize_missing(c: Column | str) -> Column:
    """The cell's text, or NULL when it is missing."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def to_number(c: Column | str) -> Column:
    """Text to DOUBLE, ignoring surrounding white space; anything else to NULL.

    Validating the shape first keeps Spark's lenient cast from accepting
    ``1d``, ``NaN`` or ``Infinity``; the cast itself trims the white space, and
    ``try_cast`` keeps ANSI mode from failing. One regular expression and one
    cast keep the generated code small, which matters when a plan coerces many
    columns.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_day_month_year(c: Column | str) -> Column:
    """``5-3-2023`` or ``05-03-2023`` to a DATE; impossible or other text to NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(c, "d-M-yyyy"))


# Clock time of day: hour 0-23, two-digit minutes, optional seconds.
CLOCK_PATTERN = r"^\s*([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9](\.[0-9]+)?)?\s*$"


def clock_hour(c: Column | str) -> Column:
    """Hour of day (0-23) of a clock-time text, NULL for anything else.

    ``9:05``, ``21:55`` and ``21:55:30`` read as clock times. A plain number
    in [0, 1) is a time stored as a fraction of a day, as spreadsheets export
    it; it is rounded to the minute before the hour is taken, so
    ``0.458333333`` is 11:00. Other text, numbers outside [0, 1) and NULL give
    NULL.
    """
    c = _col(c)
    from_clock = F.regexp_extract(c, CLOCK_PATTERN, 1).try_cast("int")
    fraction = to_number(c)
    minutes = F.round(fraction * F.lit(1440)).cast("int")
    from_fraction = F.when((fraction >= 0) & (fraction < 1) & (minutes < 1440), F.floor(minutes / 60).cast("int"))
    return F.when(c.rlike(CLOCK_PATTERN), from_clock).otherwise(from_fraction)


def clock_minutes(c: str) -> Column:
    """Minutes since midnight of a clock time such as ``9:05``; NULL for any other text."""
    readable = F.col(c).rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z")
    part = F.split(c, ":")
    return F.when(readable, F.get(part, F.lit(0)).try_cast("int") * 60 + F.get(part, F.lit(1)).try_cast("int"))
