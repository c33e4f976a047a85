"""Reading action payload text by the declared type and limits of a property."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from palimpsest.functions.parse import MONEY_MAX, NUMBER_RE, iso_date_ok, money_text_ok, parse_iso_date, parse_money
from palimpsest.functions.text import strip_ws
from palimpsest.spec import Property


class Reading(NamedTuple):
    """Whether payload text is acceptable, its value, and what to say when it is not."""

    ok: Column
    value: Column
    rule: str


def read_payload(prop: Property, raw: Column) -> Reading:
    """How ``raw`` reads as a value of ``prop``; a null is not acceptable here.

    Choices match exactly. Other text is trimmed. Dates are YYYY-MM-DD and
    name a real day. Money is rounded half-up to cents. Whole and decimal
    numbers, true/false and timestamps read as Spark casts them.
    """
    if prop.choices:
        *most, last = prop.choices
        return Reading(raw.isin(*prop.choices), raw, "must be " + (", ".join(most) + " or " if most else "") + last)
    text = strip_ws(raw)
    if prop.dtype == "string":
        if prop.max_length is None:
            return Reading(F.length(text) >= 1, text, "must not be blank")
        return Reading(F.length(text).between(1, prop.max_length), text, f"must be 1-{prop.max_length} characters")
    if prop.dtype == "date":
        return Reading(iso_date_ok(raw), parse_iso_date(raw), "must be a YYYY-MM-DD date")
    if prop.dtype == "decimal(12,2)":
        return Reading(money_text_ok(raw), parse_money(raw), f"must be a number from 0 to {MONEY_MAX}")
    value = text.try_cast(prop.dtype)
    number = prop.dtype in ("int", "bigint", "double")
    return Reading(value.isNotNull() & (text.rlike(NUMBER_RE) if number else F.lit(True)), value, f"must be a value of type {prop.dtype}")
