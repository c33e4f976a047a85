"""Text normalisation, search patterns and value rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Surrounding white space: space, tab, line feed, carriage return, vertical tab, form feed.
_EDGE_WS = r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$"


def strip_ws(c: Column) -> Column:
    """Trim surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(c, _EDGE_WS, "")


def strip_term(term: str | None) -> str:
    """``strip_ws`` for a search term."""
    return re.sub(_EDGE_WS, "", term or "")


def like_pattern(term: str) -> str:
    """A LIKE pattern matching ``term`` anywhere in a value (use with ``ilike``).

    ``%`` and ``_`` keep their wildcard meaning; every other character,
    backslash included, is literal. The term is trimmed first; Spark's
    ``trim`` semantics are not used because they leave tabs.
    """
    return "%" + strip_term(term).replace("\\", "\\\\") + "%"


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a value as text: decimals with their scale, dates as YYYY-MM-DD,
    booleans as true/false; null stays null."""
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNull(), F.lit(None).cast("string")).when(c, F.lit("true")).otherwise(F.lit("false"))
    return c.cast("string")
