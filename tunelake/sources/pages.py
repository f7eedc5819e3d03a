"""Landed response pages: classify each page and parse its items.

A page body is usable when it is a JSON object with an array under ``items``.
Bodies are parsed once into a Variant; the items are then cast to the typed
item struct the caller asks for, so a query that needs only ids extracts only
ids. Fields of the wrong type become NULL instead of failing the page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.schemas import PAGES

NULL_BODY = "null_body"
MALFORMED = "malformed"
NO_ITEMS = "no_items"

PAGE_KEYS = ("fetch_id", "user_id", "time_range", "page_no", "requested_at", "fetched_at")

BAD_PAGES = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        *[PAGES[name] for name in ("fetch_id", "user_id", "time_range", "page_no", "fetched_at")],
        T.StructField("reason", T.StringType()),
    ]
)


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def one_json_value(text: Column) -> Column:
    """``text`` as a Variant, or NULL unless it is exactly one JSON value.

    The parser stops after the first value and ignores what follows. So the text is
    put into an array with a mark behind it, a hash that the text can't hold itself:
    the mark is second only if the text is one whole value.
    """
    mark = F.xxhash64(text)
    inside = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return _computed_once(
        inside, lambda both: F.when(F.try_variant_get(both, "$[1]", "bigint") == mark, F.try_variant_get(both, "$[0]", "variant"))
    )


def _accept_repeated_keys(pages: DataFrame) -> None:
    """A repeated key is valid JSON: its last value counts, and the page is not lost."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def page_problem(body: Column) -> Column:
    """Why a page body cannot be read, or NULL when it is usable."""

    def problem(parsed: Column) -> Column:
        items = F.try_variant_get(parsed, "$.items", "array<variant>")
        return F.when(parsed.isNull(), F.lit(MALFORMED)).when(items.isNull(), F.lit(NO_ITEMS))

    return F.when(body.isNull(), F.lit(NULL_BODY)).otherwise(_computed_once(one_json_value(body), problem))


def parse_pages(pages: DataFrame, item_schema: T.StructType) -> DataFrame:
    """Page rows with typed ``items``: NULL exactly when the page is unusable.

    ``items`` keeps NULL elements and array order. Callers filter on it only
    after their first window, so the body is parsed once (a filter placed
    before the projection would be pushed below it and parse a second time).
    """
    _accept_repeated_keys(pages)
    items_type = T.ArrayType(item_schema).simpleString()
    return pages.select(
        *PAGE_KEYS, F.try_variant_get(one_json_value(F.col("body")), "$.items", items_type).alias("items")
    )


def one_per_copy(bad: DataFrame) -> DataFrame:
    """Unreadable page copies that landed twice with the same key as one row."""
    return bad.dropDuplicates(["dataset", "fetch_id", "time_range", "page_no", "fetched_at"])


def bad_pages(pages: DataFrame, dataset: str) -> DataFrame:
    """One row per distinct unreadable page copy with the reason."""
    _accept_repeated_keys(pages)
    problems = pages.select(F.lit(dataset).alias("dataset"), *BAD_PAGES.names[1:-1], page_problem(F.col("body")).alias("reason"))
    return one_per_copy(problems.where(F.col("reason").isNotNull()))
