"""String normalization for tickers, codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    octet_length,
    replace,
    upper,
    when,
    xxhash64,
)

from quotemill.functions import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
_ASCII_WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE = _ASCII_WHITE_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces.

    Trimming cost grows with the number of trim characters, so ASCII text uses the smaller ASCII set.
    """
    is_ascii = octet_length(text) == length(text)
    return btrim(text, when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def normalize_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a symbol or indicator code to match the warehouse format. Dots are preserved."""
    return upper(strip(code))


def normalize_ticker(ticker: ColumnOrName) -> Column:
    """Normalize a ticker for the roster, using the providers' share class notation: ``brk.b`` becomes ``BRK-B``."""
    return replace(normalize_code(ticker), lit("."), lit("-"))


def surrogate_key(natural_key: ColumnOrName) -> Column:
    """Hash a non-null natural key into a 64-bit surrogate key that is stable across runs."""
    return xxhash64(natural_key)
