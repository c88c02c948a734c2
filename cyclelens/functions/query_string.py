"""Dashboard request parameters parsed from raw query strings, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclelens.functions.text import normalize_ticker

DEFAULT_TICKER = "ZMKT"
DEFAULT_LOOKBACK = 10
MIN_LOOKBACK, MAX_LOOKBACK = 3, 30

# Accepted spellings of a boolean switch, compared in lower case.
TRUE_WORDS = ("true", "1", "yes", "on", "t", "y")
FALSE_WORDS = ("false", "0", "no", "off", "f", "n")


def query_pairs(query: Column) -> Column:
    """``name=value`` pairs of a query string as an array of structs; no '=' means an empty value."""
    def pair(p: Column) -> Column:
        cut = F.instr(p, "=")
        name = F.when(cut > 0, F.substring_index(p, "=", 1)).otherwise(p)
        value = F.when(cut > 0, F.substr(p, cut + 1)).otherwise(F.lit(""))
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(F.split(query, "&", -1), pair)


def raw_param(pairs: Column, name: str) -> Column:
    """Raw value of the last pair named exactly ``name``; null when the name is absent."""
    return F.try_element_at(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(-1))["value"]


def percent_decode(value: Column) -> Column:
    """Form decoding: '%XX' escapes and '+' as a space; a malformed escape keeps its text, the others are decoded."""
    return F.try_url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))


def small_int(value: Column, low: int, high: int) -> Column:
    """Integer of an all-ASCII-digit text (leading zeros allowed) when in [low, high]; else null."""
    digits = F.regexp_replace(value, "^0+", "")
    ok = value.rlike(r"\A[0-9]+\z") & (F.length(digits).between(1, 2))
    number = F.when(ok, digits.cast("int"))
    return F.when(number.between(low, high), number)


def switch(value: Column) -> Column:
    """True or false for an accepted spelling, any case; null otherwise."""
    low = F.lower(value)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
