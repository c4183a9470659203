"""Text-to-number coercion and missing-value tokens, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a tabular reader treats as missing in a typed metadata load.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL",
                  "None", "#N/A", "<NA>"]

# The shorter token list used when a CSV file is scanned with default options.
CSV_MISSING_TOKENS = ["", "NA", "N/A", "NaN", "null", "None"]

# A plain decimal: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
INFINITY_PATTERN = r"^[+-]?(?i)(inf|infinity)$"


def _trim_spaces(c: Column) -> Column:
    return F.trim(c)


def parse_decimal(c, allow_infinity: bool = True) -> Column:
    """Coerce text to double; anything that is not a plain decimal becomes NULL.

    Unlike a bare ``try_cast`` this rejects ``1d``, ``2f``, hexadecimal and
    ``NaN``. Surrounding spaces are ignored.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = _trim_spaces(c)
    number = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    if not allow_infinity:
        return number
    inf = F.when(F.startswith(t, F.lit("-")), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return F.when(t.rlike(INFINITY_PATTERN), inf).otherwise(number)


def null_tokens(c, tokens=None) -> Column:
    """NULL when the text is one of the missing-value tokens, else unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    tokens = MISSING_TOKENS if tokens is None else tokens
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c) -> Column:
    """Replace NaN by NULL so that aggregates skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
