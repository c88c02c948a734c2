"""Column expressions shared by the operators: calendar rules, ticker and text handling."""

from cyclelens.functions.calendar import (
    MONTH_LABELS,
    month_label,
    serving_month,
    third_friday,
)
from cyclelens.functions.text import (
    normalize_ticker,
    parse_ticker_list,
    signed_two_decimals,
    strip_space,
    two_decimals,
)

__all__ = [
    "MONTH_LABELS",
    "month_label",
    "serving_month",
    "third_friday",
    "normalize_ticker",
    "parse_ticker_list",
    "signed_two_decimals",
    "strip_space",
    "two_decimals",
]
