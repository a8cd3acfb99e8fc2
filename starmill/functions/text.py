"""Column expressions for parsing and normalizing movie genres, titles and user tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_genres(genres: Column | str) -> Column:
    """Parse a ``|``-delimited list into sorted, distinct, lowercase names; empty for null input."""
    tokens = F.split(F.lower(F.ifnull(genres, F.lit(""))), r"\|")
    names = F.array_remove(F.transform(tokens, lambda token: F.trim(token)), "")
    return F.sort_array(F.array_distinct(names))


def extract_release_year(title: Column | str) -> Column:
    """Extract the year from a title's trailing ``(YYYY)``, or return null if there is none."""
    return F.regexp_extract(F.rtrim(title), r"\(([0-9]{4})\)\z", 1).try_cast("int")


def normalize_tag(tag: Column | str) -> Column:
    """Lowercase a tag and trim leading and trailing spaces, tabs and line breaks."""
    return F.lower(F.btrim(tag, F.lit(" \t\r\n")))
