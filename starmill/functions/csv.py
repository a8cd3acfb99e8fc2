"""Strict parsing of a single RFC 4180 CSV record.

Spark's built-in CSV parser is permissive: it closes unterminated quotes, keeps stray ones and
accepts ``1e3`` or ``+7`` as numbers. Such lines must be detected for quarantine, not repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its trailing comma. Possessive quantifiers keep matching in linear time.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Candidate types for schema inference, narrowest first.
TYPE_NAMES = ("int", "bigint", "double", "string")


def extract_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes and stopping at the first malformed field."""
    matches = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), matches).otherwise(F.split(line, ","))


def is_well_formed(line: Column, fields: Column) -> Column:
    """Check whether ``extract_raw_fields`` consumed the entire line."""
    return F.octet_length(F.array_join(fields, ",")) == F.octet_length(line)


def unquoted(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_integer(value: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer; null if invalid."""
    return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast("long"))


def parse_decimal(value: Column) -> Column:
    """Parse ``[-]digits[.digits]`` (ASCII, any length) as a double; null if invalid."""
    return F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))


def narrowest_type_index(value: Column) -> Column:
    """Return the index in ``TYPE_NAMES`` of the narrowest type that can represent the value."""
    index = F.when(value.try_cast("int").isNotNull(), 0).when(
        value.try_cast("long").isNotNull(), 1
    )
    return (
        F.when(value.rlike(_INTEGER_PATTERN), index.otherwise(2))
        .when(value.rlike(_DECIMAL_PATTERN) | (value == "NaN"), 2)
        .otherwise(3)
    )
