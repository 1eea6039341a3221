"""Strict parsing of CSV fields.

Spark's CSV reader supports only one null marker and parses ``1d`` or ``Infinity`` as numbers.
Input files use several null markers, and lines with ambiguous values must be rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from bandcast.functions.numeric import finite_or_null

# Strings that are parsed as null.
NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Possessive quantifiers avoid backtracking: long malformed input takes linear time and no stack.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_TYPE_PATTERNS = {
    IntegerType(): r"[+-]?[0-9]++",
    LongType(): r"[+-]?[0-9]++",
    DoubleType(): r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    StringType(): r"[^\n]++",
}
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """Unquote and then trim a field, returning null if it is one of ``NULL_VALUES``."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.trim(F.when(is_quoted, unquoted).otherwise(field))
    return F.when(~text.isin(*NULL_VALUES), text)


def parse_fields(line: Column) -> Column:
    return F.transform(split_fields(line), field_text)


def parse_date(text: Column) -> Column:
    """Parse a date string with an optional time of day, returning null if it is invalid."""
    is_well_formed = text.rlike(
        rf"\A{_TYPE_PATTERNS[DateType()]}(?:[ T]{_TIME_PATTERN})?\z"
    )
    return F.when(
        is_well_formed, parse_value(F.left(text, F.lit(len("yyyy-MM-dd"))), DateType())
    )


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def matches_type_patterns(fields: Column, data_types: Sequence[DataType]) -> Column:
    """Check that there is one field per type and each is null or matches its type's pattern."""
    pattern = r"\n".join(
        f"(?:{_TYPE_PATTERNS[data_type]})?" for data_type in data_types
    )
    return F.array_join(fields, "\n", "").rlike(rf"\A{pattern}\z")


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast a well-formed string, returning null for out-of-range values and invalid dates."""
    value = text.try_cast(data_type.simpleString())
    return finite_or_null(value) if data_type == DoubleType() else value


def is_valid_for_type(text: Column, data_type: DataType) -> Column:
    """Check whether a string is a valid value of ``data_type``."""
    return (
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
        & parse_value(text, data_type).isNotNull()
    )
