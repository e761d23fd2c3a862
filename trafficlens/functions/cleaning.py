"""Parsing and cleanup of report cells.

Report metrics arrive as text. A row is usable when its sessions text is a
64-bit integer and its revenue text a floating-point number, and at least
one of them is positive. The grammars are spelled out as regular
expressions instead of relying on ``CAST``, whose accepted syntax is wider
(``CAST('1d' AS DOUBLE)`` succeeds, for instance).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_SET = "(not set)"

# Optional sign and decimal digits, surrounding white space allowed.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Decimal or exponent notation with optional sign, or NaN / inf / infinity
# in any case, surrounding white space allowed.
FLOAT_PATTERN = r"^\s*([+-]?)((?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int64(c: str | Column) -> Column:
    """Integer value of the text, or null when it does not parse or overflows."""
    c = _col(c)
    token = F.regexp_extract(c, INTEGER_PATTERN, 1)
    return F.when(c.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def parse_float(c: str | Column) -> Column:
    """Floating-point value of the text, or null when it does not parse."""
    c = _col(c)
    sign = F.regexp_extract(c, FLOAT_PATTERN, 1)
    body = F.lower(F.regexp_extract(c, FLOAT_PATTERN, 2))
    special = (
        F.when(body == "nan", F.lit(float("nan")))
        .when(body.isin("inf", "infinity"), F.when(sign == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    numeric = F.concat(sign, body).try_cast("double")
    return F.when(c.rlike(FLOAT_PATTERN), F.coalesce(special, numeric))


def parse_metrics(df, sessions: str = "sessions", revenue: str = "revenue"):
    """Add ``sess`` (64-bit integer) and ``rev`` (double) parsed from the metric text, null when unparsable."""
    return df.withColumn("sess", parse_int64(sessions)).withColumn("rev", parse_float(revenue))


def is_positive(x: Column) -> Column:
    """``x > 0`` with NaN treated as not positive (Spark orders NaN above all numbers)."""
    return (x > 0) & ~F.isnan(x)


def valid_row_condition(
    sessions: str | Column = "sessions",
    revenue: str | Column = "revenue",
    n_metrics: str | Column | None = "n_metrics",
) -> Column:
    """True when sessions and revenue both parse and either is positive.

    Rows with fewer than three metric values are never valid. The
    transactions value plays no part.
    """
    sess = parse_int64(sessions)
    rev = parse_float(revenue)
    cond = sess.isNotNull() & rev.isNotNull() & (is_positive(rev) | (sess > 0))
    if n_metrics is not None:
        cond = cond & (F.coalesce(_col(n_metrics), F.lit(0)) >= 3)
    return F.coalesce(cond, F.lit(False))


def rejection_reason(
    sessions: str | Column = "sessions",
    revenue: str | Column = "revenue",
    n_metrics: str | Column = "n_metrics",
) -> Column:
    """Why a row fails :func:`valid_row_condition`; null for a valid row."""
    sess = parse_int64(sessions)
    rev = parse_float(revenue)
    return (
        F.when(F.coalesce(_col(n_metrics), F.lit(0)) < 3, F.lit("missing_metric"))
        .when(sess.isNull(), F.lit("bad_sessions"))
        .when(rev.isNull(), F.lit("bad_revenue"))
        .when(~(is_positive(rev) | (sess > 0)), F.lit("inactive"))
    )


def format_report_date(c: str | Column) -> Column:
    """Characters 1-4, 5-6 and 7-8 joined by '-'; no calendar check.

    '20251340' gives '2025-13-40', '' gives '--'.
    """
    c = _col(c)
    return F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))


def fill_not_set(c: str | Column) -> Column:
    """Null or empty becomes '(not set)'; anything else is kept as is (no trim, case kept)."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(NOT_SET)).otherwise(c)


def is_calendar_date(c: str | Column) -> Column:
    """True when the text is yyyy-MM-dd naming an existing proleptic Gregorian date."""
    c = _col(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.coalesce(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == c), F.lit(False))
