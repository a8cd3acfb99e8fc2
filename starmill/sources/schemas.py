"""The declared schemas of the tables, and the headers under which they are delivered as CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in columns.items()])


@dataclass(frozen=True)
class TableSchema:
    """A table's typed columns, and the names of the same columns in a CSV header."""

    name: str
    schema: StructType
    header: tuple[str, ...]


RATINGS = TableSchema(
    "ratings",
    _struct(
        user_id=LongType(), movie_id=LongType(), rating=FloatType(), rated_at=LongType()
    ),
    ("userId", "movieId", "rating", "timestamp"),
)
MOVIES = TableSchema(
    "movies",
    _struct(movie_id=LongType(), title=StringType(), genres=StringType()),
    ("movieId", "title", "genres"),
)
TAGS = TableSchema(
    "tags",
    _struct(
        user_id=LongType(), movie_id=LongType(), tag=StringType(), tagged_at=LongType()
    ),
    ("userId", "movieId", "tag", "timestamp"),
)

FEED = _struct(
    event_id=LongType(),
    user_id=LongType(),
    movie_id=LongType(),
    rating=FloatType(),
    rated_at=LongType(),
    received_at=TimestampType(),
)
LINES = _struct(line_id=LongType(), file_name=StringType(), raw_line=StringType())
