"""Ticker normalization and export formatting, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from the ends of tickers and parameters: ASCII space and
# controls, Unicode separators (no-break, ideographic and the other spaces),
# next-line and the file/group/record/unit separators.
_SPACE_CLASS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"
EDGE_SPACE_PATTERN = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def normalize_ticker(text: Column) -> Column:
    """Ticker key: trimmed of white space and upper-cased; other characters stay."""
    return F.upper(strip_space(text))


def parse_ticker_list(items: Column) -> Column:
    """Distinct normalized tickers, in order of first appearance, of an array of raw strings.

    Each element may hold several comma-separated tickers; empty items are
    dropped and null elements ignored.
    """
    parts = F.flatten(
        F.transform(F.filter(items, lambda s: s.isNotNull()), lambda s: F.split(s, ",", -1))
    )
    cleaned = F.filter(F.transform(parts, normalize_ticker), lambda t: F.length(t) > 0)
    return F.array_distinct(cleaned)


def two_decimals(value: Column) -> Column:
    """Exactly two decimals, half-even rounding of the binary value, no grouping; '-' for negatives."""
    return F.call_function("format_number", value, F.lit("0.00"))


def signed_two_decimals(value: Column) -> Column:
    """As :func:`two_decimals`, with a '+' in front of values that are not negative."""
    return F.call_function("format_number", value, F.lit("+0.00;-0.00"))
