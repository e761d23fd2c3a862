"""URL helpers for landing pages and tracking parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_query(url: str | Column) -> Column:
    """The URL cut before the first '?' or '#', case kept."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(url, r"^([^?#]*)", 1)


def query_param(url: str | Column, name: str) -> Column:
    """First occurrence of a query parameter, '+' read as space and percent-escapes decoded.

    Null when the parameter is absent. Only the query part (between '?' and
    '#') is searched. A malformed escape leaves the raw text.
    """
    url = F.col(url) if isinstance(url, str) else url
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    pattern = r"(?:^|&)" + name + r"=([^&]*)"
    raw = F.regexp_extract(query, pattern, 1)
    present = query.rlike(r"(?:^|&)" + name + r"(?:=|&|$)")
    plus = F.regexp_replace(raw, r"\+", " ")
    decoded = F.coalesce(F.try_url_decode(plus), plus)
    return F.when(present, decoded)
