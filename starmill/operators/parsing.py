"""Parse raw CSV lines (``file_name``, ``raw_line``) into typed rows, one line at a time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from starmill.functions import csv
from starmill.functions.aggregates import alias_columns
from starmill.functions.ratings import is_in_rating_range
from starmill.operators.joins import Lookup
from starmill.sources.schemas import TableSchema

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def with_parsed_values(lines: DataFrame) -> DataFrame:
    """Add a ``values`` array of unquoted fields, which is null if the line is malformed."""
    line, fields = F.col("raw_line"), F.col("values")
    unquoted_fields = F.when(
        csv.is_well_formed(line, fields), F.transform(fields, csv.unquoted)
    )
    return lines.withColumn("values", csv.extract_raw_fields(line)).withColumn(
        "values", F.when(line.contains('"'), unquoted_fields).otherwise(fields)
    )


def _parse_field(text: Column, field: StructField) -> Column:
    """Parse a field as its declared type, returning null if it is empty or invalid."""
    if isinstance(field.dataType, StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(field.dataType, LongType):
        return csv.parse_integer(text)
    rating = csv.parse_decimal(text)
    return F.when(is_in_rating_range(rating), rating.cast(field.dataType))


def parse_lines(lines: DataFrame, table_schema: TableSchema) -> DataFrame:
    """Add a ``status`` and the schema's typed columns, which are null unless the line is accepted.

    Empty lines and headers are skipped anywhere in the file. Other lines are rejected unless they
    are well formed and every declared field holds a valid value of its type.
    """
    names = table_schema.schema.names
    values = F.col("values")
    typed_cols = {
        field.name: _parse_field(F.get(values, i), field)
        for i, field in enumerate(table_schema.schema)
    }
    is_complete = reduce(
        and_, map(F.isnotnull, names), F.array_size(values) == len(names)
    )
    status = (
        F.when(F.col("raw_line").isin("", ",".join(table_schema.header)), SKIPPED)
        .when(is_complete, ACCEPTED)
        .otherwise(REJECTED)
    )
    output_cols = [
        F.when(F.col("status") == ACCEPTED, F.col(name)).alias(name) for name in names
    ]
    validated = (
        with_parsed_values(lines).withColumns(typed_cols).withColumn("status", status)
    )
    return validated.select(*lines.columns, "status", *output_cols)


def parse_table(
    lines: DataFrame, header: list[str], fields: dict[int, StructField]
) -> DataFrame:
    """Parse ``fields``, keyed by header position, from every non-empty, non-header line.

    Validation follows ``parse_lines``, except that empty fields become null and out-of-range
    ratings are allowed, as in any stored table. Any other violation produces an all-null row.
    """
    values, typed_cols = F.col("values"), {}
    is_valid = F.array_size(values) == len(header)
    for position, field in fields.items():
        text = F.get(values, position)
        typed_cols[field.name] = _parse_field(text, field)
        if not isinstance(field.dataType, StringType | LongType):
            rating = csv.parse_decimal(text).cast(field.dataType)
            typed_cols[field.name] = F.ifnull(
                typed_cols[field.name], F.when(~is_in_rating_range(rating), rating)
            )
        is_valid &= F.isnotnull(field.name) | (text == "")
    parsed = with_parsed_values(lines.where(F.col("raw_line") != ""))
    row = F.struct(*(F.when(is_valid, F.col(name)).alias(name) for name in typed_cols))
    # Drop headers with a generator, since a filter would make Spark split every line twice.
    data_rows = F.when(~values.eqNullSafe(F.lit(header)), F.array(row))
    return parsed.withColumns(typed_cols).select(F.inline(data_rows))


def filter_by_status(parsed: DataFrame, status: str) -> DataFrame:
    return parsed.where(F.col("status") == status).drop("status")


def infer_column_types(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    A file's header is the line with the lowest ``line_id``. Empty or malformed lines, repeated
    headers and lines with a different field count are ignored.
    """
    line = F.col("raw_line")
    first_lines = lines.groupBy(*file_keys).agg(
        F.min_by(line, "line_id").alias("raw_line")
    )
    valid_headers = with_parsed_values(first_lines).where(
        (line != "") & F.isnotnull("values")
    )
    headers = Lookup.staged(
        valid_headers.toDF(*file_keys, "header", "names"), *file_keys
    )

    is_data_row = ~line.isin("", F.col("header")) & (
        F.array_size("values") == F.array_size("names")
    )
    column_stats = (
        with_parsed_values(headers.join(lines))
        .select(
            *file_keys,
            F.posexplode(F.when(is_data_row, F.col("values"))).alias("pos", "value"),
        )
        .where(F.col("value") != "")
        .groupBy(*file_keys, "pos")
        .agg(
            *alias_columns(
                n_values=F.count("*"),
                widest=F.max(csv.narrowest_type_index(F.col("value"))),
            )
        )
    )
    fields = headers.frame.select(
        *file_keys, F.posexplode("names").alias("pos", "column_name")
    )
    inferred_type = F.ifnull(
        F.get(F.lit(list(csv.TYPE_NAMES)), "widest"), F.lit("string")
    )
    return fields.join(column_stats, [*file_keys, "pos"], "left").select(
        *file_keys,
        (F.col("pos") + 1).alias("field_position"),
        "column_name",
        F.ifnull("n_values", F.lit(0)).alias("n_values"),
        inferred_type.alias("inferred_type"),
    )
