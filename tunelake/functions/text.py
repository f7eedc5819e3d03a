"""Text helpers for nested list items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: Unicode
# white space plus the four ASCII information separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def join_names(values: Column) -> Column:
    """Join an array of strings with ", ", skipping NULL elements.

    A NULL or empty array gives "" rather than NULL.
    """
    return F.concat_ws(", ", values)


def first_or_null(values: Column) -> Column:
    """First element of an array, NULL when the array is NULL or empty."""
    return F.get(values, 0)


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spaces."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def genre_pieces(genres_text: Column) -> Column:
    """Split a comma-joined genres text into stripped pieces (an array).

    NULL or "" gives an empty array; an empty piece inside a longer text is
    kept as the genre "". Case and inner spacing are kept, and a genre that
    itself holds a comma becomes two pieces.
    """
    pieces = F.split(F.nullif(genres_text, F.lit("")), ",", -1)
    return F.coalesce(F.transform(pieces, strip_edges), F.array().cast("array<string>"))
