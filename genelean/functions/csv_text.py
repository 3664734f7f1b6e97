"""Column expressions for parsing and formatting CSV records.

Spark's CSV reader turns every field into a column, and planning a query over 17,000 columns is very
slow. Parsing each record into a single array keeps the plan size independent of the column count,
and allows files with different headers to be read together.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    expr,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers on repeated groups avoid backtracking and stack overflows on long lines.
QUOTED_TEXT_PATTERN = r'(?:[^"]+|"")*+'
UNQUOTED_TEXT_PATTERN = r'[^,"]*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|{UNQUOTED_TEXT_PATTERN})'
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = rf"(?>{INTEGER_PATTERN}\.?\d*|[+-]?\.\d+)(?:[eE]{INTEGER_PATTERN})?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def record(line_col: str) -> Column:
    """Strip the trailing carriage return from a line, if present."""
    return expr(
        rf"if(endswith({line_col}, '\r'), left({line_col}, length({line_col}) - 1), {line_col})"
    )


def has_valid_quoting(text: Column) -> Column:
    """Return whether every field has no quotes or is fully quoted with inner quotes doubled."""
    return ~text.contains('"') | matches(
        text, rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
    )


def field_count(text: Column) -> Column:
    """Count the fields in a record with valid quoting."""
    unquoted = when(
        text.contains('"'), regexp_replace(text, r'"[^"]*+"', "")
    ).otherwise(text)
    return array_size(split(unquoted, ","))


def split_fields(text: Column) -> Column:
    """Split a validly quoted record into fields. Inner quotes stay escaped; see ``unescape``."""
    field_pattern = lit(
        rf'"?+((?<="){QUOTED_TEXT_PATTERN}|{UNQUOTED_TEXT_PATTERN})"?+,'
    )
    extracted_fields = regexp_extract_all(concat(text, lit(",")), field_pattern, 1)
    return when(text.contains('"'), extracted_fields).otherwise(split(text, ","))


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def field_value(fields: Column | str, column_no: Column | int) -> Column:
    """Return the unescaped field at a 1-based position, or null if it is empty or out of range."""
    return nullif(unescape(get(fields, column_no - 1)), lit(""))


def quote(text: Column) -> Column:
    """Format text as a quoted CSV field, escaping inner quotes."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def quote_if_needed(header: str) -> str:
    """Format a header as a CSV field, quoting it if a reader might otherwise alter it."""
    return (
        header
        if re.fullmatch(r'[^,"\s]+', header)
        else '"' + header.replace('"', '""') + '"'
    )
