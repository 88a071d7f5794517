"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure is an integer only when its whole text is an optional sign and
# digits.  ``\z`` (not ``$``) so that a trailing newline is not accepted.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Cancellation reasons, by code: A carrier, B weather, C NAS, D security;
# every other code (blank and unknown ones included) has no stated reason.
REASON_CARRIER = "carrier"
REASON_WEATHER = "weather"
REASON_NAS = "NAS"
REASON_SECURITY = "security"
REASON_NONE = "no reason given"
REASON_BY_CODE = {"A": REASON_CARRIER, "B": REASON_WEATHER, "C": REASON_NAS, "D": REASON_SECURITY}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_or_null(c: str | Column) -> Column:
    """The text as a 32-bit signed integer, or NULL.

    Accepted: an optional ``+``/``-`` then digits, with nothing around them
    and a value inside the 32-bit range (``+12``, ``007``, ``-0``).  Rejected
    as NULL: ``NA``, blanks, padded text, decimals, exponents and overflow.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def is_bad_measure(c: str | Column) -> Column:
    """True for a present measure that is neither ``NA`` nor a valid integer."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("NA")) & int32_or_null(c).isNull()


def blank_to_null(c: str | Column) -> Column:
    """Keys keep their exact text; only the empty string becomes NULL."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def cancelled_flag(c: str | Column) -> Column:
    """A flight is cancelled only when the field is exactly ``1``."""
    return _col(c).eqNullSafe(F.lit("1"))


def cancellation_code_text(c: str | Column) -> Column:
    """``NA`` becomes NULL (no code), a missing field becomes ``''``."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("")).when(c == F.lit("NA"), F.lit(None)).otherwise(c)


def reason_label(code: str | Column) -> Column:
    """Reason of a cancelled flight from its cleaned code.

    Codes are compared exactly (``a`` and `` B`` have no stated reason).
    A NULL code (raw ``NA``) is not counted and stays NULL.
    """
    code = _col(code)
    expr = F.when(code.isNull(), F.lit(None).cast("string"))
    for k, v in REASON_BY_CODE.items():
        expr = expr.when(code == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(REASON_NONE))


def is_header_year(c: str | Column) -> Column:
    """Header lines repeat the column names; their year field is ``Year``."""
    return _col(c).eqNullSafe(F.lit("Year"))


def date_or_null(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The calendar date of three integers, or NULL where there is none."""
    year, month, day = _col(year), _col(month), _col(day)
    first = F.make_date(year, month, F.lit(1))
    dated = F.when(day.between(1, F.day(F.last_day(first))), F.date_add(first, day - 1))
    return F.when(year.between(1, 9999) & month.between(1, 12), dated)


def clock_minute(c: str | Column) -> Column:
    """Minutes after midnight of an integer ``hhmm``, or NULL if it is no time."""
    c = _col(c)
    return F.when(c.between(0, 2359) & (c % 100 < 60), (c / 100).cast("int") * 60 + c % 100)
