"""Parse matrix gene headers such as ``VORQ1 (17)`` and normalize user-entered symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    upper,
)

# Gene header syntax: the delimiter after the symbol, and the strict and lenient id patterns.
SYMBOL_DELIMITER = " ("
NUMERIC_ID_PATTERN = r"\(([0-9]+)\)"
ANY_ID_PATTERN = r"(?s)\((.*)\)"

_SPACE = r"\p{IsWhite_Space}"
_SURROUNDING_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def header_symbol(header: Column | str) -> Column:
    """Extract the text before the first `` (``, or the whole header if there is none."""
    return substring_index(header, SYMBOL_DELIMITER, 1)


def header_digit_id(header: Column | str) -> Column:
    """Extract the first numeric id in parentheses, or ``''`` if there is none."""
    return regexp_extract(header, NUMERIC_ID_PATTERN, 1)


def header_any_id(header: Column | str) -> Column:
    """Extract the text between the first ``(`` and the last ``)``, or ``''`` if there is none."""
    return regexp_extract(header, ANY_ID_PATTERN, 1)


def search_term(user_input: Column | str) -> Column:
    """Trim Unicode whitespace from user input and uppercase it. Return null if it is blank."""
    return nullif(upper(regexp_replace(user_input, _SURROUNDING_SPACE, "")), lit(""))


def normalize_symbol(symbol: Column | str) -> Column:
    """Trim and uppercase a symbol for comparison across sources. Return null if it is blank."""
    return nullif(upper(trim(symbol)), lit(""))
