"""Instrument code formats.

Exchange codes: a bare six-digit ``symbol`` (``600017``) maps to an
exchange-prefixed ``instrument`` (``SH600017``) by its first digit, and to a
dotted vendor form (``600017.SS``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange by the first digit of a six-digit code.
SHANGHAI_DIGITS = ("6",)
SHENZHEN_DIGITS = ("0", "3")
BEIJING_DIGITS = ("4", "8")

# Dotted suffix of each exchange prefix.
DOTTED_SUFFIX = {"SH": "SS", "SZ": "SZ", "BJ": "BJ"}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_six_digits(symbol) -> Column:
    """True for exactly six ASCII digits (no white space, no letters)."""
    s = _c(symbol)
    return F.coalesce((F.length(s) == 6) & s.rlike("^[0-9]{6}$"), F.lit(False))


def exchange_of(symbol) -> Column:
    """SH, SZ or BJ from the first digit of a six-digit code, else NULL."""
    s = _c(symbol)
    first = F.substring(s, 1, 1)
    return F.when(
        is_six_digits(s),
        F.when(first.isin(*SHANGHAI_DIGITS), F.lit("SH"))
        .when(first.isin(*SHENZHEN_DIGITS), F.lit("SZ"))
        .when(first.isin(*BEIJING_DIGITS), F.lit("BJ")),
    )


def instrument_of(symbol) -> Column:
    """Exchange-prefixed code (``SH600017``) of a six-digit symbol, else NULL."""
    s = _c(symbol)
    return F.concat(exchange_of(s), s)


def to_dotted(symbol) -> Column:
    """Dotted vendor form (``600017.SS``) of a six-digit symbol, else NULL."""
    s = _c(symbol)
    ex = exchange_of(s)
    suffix = F.when(ex == "SH", F.lit(DOTTED_SUFFIX["SH"])).when(ex == "SZ", F.lit(DOTTED_SUFFIX["SZ"])).when(
        ex == "BJ", F.lit(DOTTED_SUFFIX["BJ"])
    )
    return F.concat(s, F.lit("."), suffix)


def from_dotted(dotted) -> Column:
    """Inverse of :func:`to_dotted`: ``600017.SS`` -> ``SH600017``."""
    d = _c(dotted)
    parts = F.split(d, r"\.", 2)
    code, suffix = parts.getItem(0), parts.getItem(1)
    prefix = F.when(suffix == "SS", F.lit("SH")).when(suffix == "SZ", F.lit("SZ")).when(suffix == "BJ", F.lit("BJ"))
    return F.when(d.isNotNull() & (F.size(parts) == 2), F.concat(prefix, code))


def symbol_of(instrument) -> Column:
    """Bare code of an exchange-prefixed instrument (``SH600017`` -> ``600017``)."""
    return F.substring(_c(instrument), 3, 100)
