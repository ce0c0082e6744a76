"""Column expressions that parse single lines in the raw layer's CSV dialect.

Fields are comma-delimited, and a field fully enclosed in double quotes may contain commas.
Whitespace is not trimmed and multiline fields are not supported. These helpers cover what Spark's
CSV reader does not provide: per-line field counts, line positions and per-file column order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailylake.functions.text import empty_as_null
from dailylake.schemas import EVENT_SCHEMA

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
# Group 1 is the opening quote of a fully quoted field, or empty; group 2 is the field's text.
_CELL_PATTERN = rf'("(?={_QUOTED_TEXT}",)|)((?<="){_QUOTED_TEXT}|[^,]*+)\1,'
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def split_cells(line: Column) -> Column:
    """Split a line into an array of fields, stripping the enclosing quotes."""
    parsed_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 2
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def cell_at(fields: Column, index: Column | int) -> Column:
    """Return the unescaped field at a zero-based index, or null if it is missing or empty."""
    return empty_as_null(F.replace(F.get(fields, index), F.lit('""'), F.lit('"')))


def parse_number(field: Column) -> Column:
    """Parse a field in decimal or scientific notation as a double; return null otherwise.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal numbers.
    """
    return F.when(field.rlike(_NUMBER_PATTERN), field.try_cast("double"))


def parse_header_names(header: Column) -> Column:
    """Parse a header line into lowercase column names."""
    return split_cells(F.lower(header))


def is_expected_header(names: Column) -> Column:
    """Check whether the header names match the event schema's columns exactly and in order."""
    return names == F.lit(EVENT_SCHEMA.names)
