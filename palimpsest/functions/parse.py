"""Parsing of action payload text under ANSI mode, without raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from palimpsest.functions.text import strip_ws

# A finite decimal number in ASCII digits: optional sign, digits with an
# optional point (or a point and digits), optional exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONEY_MAX = "9999999999.99"


def money_text_ok(raw: Column) -> Column:
    """True when ``raw`` reads as a number from 0 to 9,999,999,999.99."""
    t = strip_ws(raw)
    wide = t.try_cast("decimal(38,28)")
    # A leading minus on a non-zero mantissa is negative even below the
    # parse scale, so check the sign on the text itself.
    negative = t.startswith("-") & t.rlike(r"^-[0-9.]*[1-9]")
    return (
        t.rlike(NUMBER_RE)
        & wide.isNotNull()
        & ~negative
        & (wide >= F.lit(0))
        & (wide <= F.lit(MONEY_MAX).cast("decimal(12,2)"))
    )


def parse_money(raw: Column) -> Column:
    """The value of money text rounded half-up to cents, as decimal(12,2)."""
    t = strip_ws(raw)
    return F.round(t.try_cast("decimal(38,28)"), 2).cast("decimal(12,2)")


def iso_date_ok(raw: Column) -> Column:
    """True when ``raw`` is exactly YYYY-MM-DD and names a real date."""
    return raw.rlike(ISO_DATE_RE) & F.try_to_date(raw, "yyyy-MM-dd").isNotNull()


def parse_iso_date(raw: Column) -> Column:
    """The date named by YYYY-MM-DD text, null when it names no real day."""
    return F.try_to_date(raw, "yyyy-MM-dd")
