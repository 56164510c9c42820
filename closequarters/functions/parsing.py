"""Strict text-to-value parsing of report fields.

Report files carry every value as text and are dirty. Each parser accepts exactly
one written form and gives NULL for anything else, so bad values fall out through
the validity filters instead of failing the job (Spark's ANSI casts would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted written forms: a plain decimal number, an unsigned integer id, and the
# report time as day/month/year hour:minute:second.
# White space around a number is allowed; casts skip it.
DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
DIGITS_PATTERN = r"^\s*[0-9]+\s*$"
REPORT_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
REPORT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column) -> Column:
    """Text without white space of any kind around it: files also carry tabs and carriage returns."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_decimal(c) -> Column:
    """Plain decimal text (digits, optional sign, optional fraction) as a double, else NULL."""
    return F.when(_col(c).rlike(DECIMAL_PATTERN), _col(c).cast("double"))


def parse_id(c) -> Column:
    """Text of decimal digits (leading zeros allowed) as a bigint, else NULL."""
    return F.when(_col(c).rlike(DIGITS_PATTERN), _col(c).try_cast("bigint"))


def parse_report_time(c) -> Column:
    """'dd/MM/yyyy HH:mm:ss' read as UTC, whatever the session time zone; else NULL.

    Impossible dates and times (31/11, 25:61) give NULL as well.
    """
    t = strip(_col(c))
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(REPORT_TIME_FORMAT + " Z"))
    return F.when(t.rlike(REPORT_TIME_PATTERN), parsed)
