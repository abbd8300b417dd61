"""Lenient number parsing of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierkit.operators.raw_tier import null_if_missing

# A plain decimal number: optional sign, digits, optional point and digits,
# with blanks around it allowed.
PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def parse_plain_decimal(text: Column) -> Column:
    """The double value of text that is a plain decimal number, else NULL.

    Spark would also read ``nan``, ``1e3`` or ``1d`` as doubles; the pattern
    guard rejects them.
    """
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(PLAIN_DECIMAL), stripped.try_cast("double"))


def parse_decimal_comma(text: Column) -> Column:
    """A number written with a decimal comma: ``0,023`` gives 0.023.

    Each comma becomes a point first, so thousands separators are not read:
    ``1.234,5`` gives NULL.
    """
    return parse_plain_decimal(F.translate(text, ",", "."))


def zero_filled_integer(number: Column) -> Column:
    """NULL as 0, truncated toward zero to a 64-bit integer."""
    return F.coalesce(number, F.lit(0.0)).try_cast("long")


def parse_measure(text: Column) -> Column:
    """A raw-tier measure: missing-value spellings are NULL, other text a plain decimal or NULL."""
    return parse_plain_decimal(null_if_missing(text))
