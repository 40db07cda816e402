"""Text helpers built on Spark's Java regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .nulls import col

# (?U) makes \s the Unicode White_Space class: tabs, CR/LF, NBSP, ideographic space ...
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_EXCHANGE_PREFIX = r"^(?i)(sh|sz)"
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_INFINITY = r"(?i)^\s*[+-]?inf(inity)?\s*$"


def trim_unicode(c) -> Column:
    """Strip Unicode white space at both ends."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def normalize_symbol(c) -> Column:
    """Trim white space, then drop a leading exchange prefix 'sh' or 'sz' in any case."""
    return F.regexp_replace(trim_unicode(c), _EXCHANGE_PREFIX, "")


def parse_number(c, infinite: bool = False) -> Column:
    """A double from text; empty, dashes or other non-numeric text give NULL, as do infinities unless allowed."""
    c = col(c)
    number = c.rlike(_NUMBER) | c.rlike(_INFINITY) if infinite else c.rlike(_NUMBER)
    return F.when(number, c.try_cast("double"))


def blank_to_null(c) -> Column:
    c = col(c)
    return F.when(F.length(c) == 0, F.lit(None).cast("string")).otherwise(c)
