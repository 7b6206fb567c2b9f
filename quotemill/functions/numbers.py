"""Numeric parsing and price arithmetic. Undefined results are returned as null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_extract, try_divide, when

from quotemill.functions import ColumnOrName, as_column

# A decimal number with optional sign, exponent and surrounding whitespace. Spark's cast alone would also
# accept "NaN", "Infinity", "12d" and hexadecimal.
_DECIMAL_NUMBER = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_SAFE_LONG_DIGITS = r"\A[0-9]{1,18}\z"
_NONZERO_MANTISSA = r"\A[^eE]*[1-9]"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def _extract_decimal_text(text: ColumnOrName) -> Column:
    return regexp_extract(text, _DECIMAL_NUMBER, 1)


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a finite double, returning null for anything other than a plain decimal number."""
    return finite_or_null(_extract_decimal_text(text).try_cast("double"))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse text as a bigint without precision loss. ``1200.0`` and ``1.2e3`` are accepted; ``0.5`` returns null."""
    text = as_column(text)
    double_value = parse_number(text)
    # Check the magnitude first, because rounding a decimal with an extreme exponent is very slow.
    decimal_value = when(
        F.abs(double_value).between(1, 2.0**63),
        _extract_decimal_text(text).try_cast("decimal(38, 18)"),
    )
    return (
        when(text.rlike(_SAFE_LONG_DIGITS), text.try_cast("bigint"))
        .when(
            (decimal_value % 1 == 0) & (double_value % 1 == 0),
            decimal_value.try_cast("bigint"),
        )
        .when((double_value == 0) & ~text.rlike(_NONZERO_MANTISSA), 0)
    )


def effective_price(
    adj_close: ColumnOrName = "adj_close", close: ColumnOrName = "close_price"
) -> Column:
    """Return the price used to compute returns: the adjusted close, falling back to the close."""
    return coalesce(adj_close, close)


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value / base - 1``, or null if either input is null or the base is zero."""
    return try_divide(value, base) - 1
