"""Fetched JSON feed pages: validation, parsing and landing as raw rows.

A fetched page is one row of ``feed_batches`` whose ``body`` should be a
JSON array of product objects.  Bodies are parsed JVM-side into VARIANT
values, which keep what kind of JSON value each member was: a number sent as
a JSON string (``"14.01"``) is read as that number, and any other mismatch,
such as a number for a title, becomes NULL instead of failing the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from strata.catalog import FEED_FIELDS, RATING_TYPE
from strata.sources.layer import member_name

OK_STATUS = 200
# Excludes what a cast would take too, such as "NaN" and "1d".
_JSON_NUMBER = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

_MEMBERS = "map<string,variant>"


def _typed(member: Column, data_type: T.DataType) -> Column:
    text = member.try_cast("string")
    if isinstance(data_type, T.StringType):
        return F.when(F.schema_of_variant(member) == "STRING", text)
    return F.when(text.rlike(_JSON_NUMBER), text.try_cast(data_type))


def _typed_rating(member: Column) -> Column:
    obj = member.try_cast(_MEMBERS)  # NULL unless it is a JSON object
    rating = F.struct(*[_typed(obj[f.name], f.dataType).alias(f.name) for f in RATING_TYPE.fields])
    return F.when(obj.isNotNull(), rating)


def with_parsed_body(batches: DataFrame) -> DataFrame:
    """Adds ``elements`` (each object's members by name) and ``parses`` (bool).

    A body parses when it is one JSON array whose elements are all objects.
    It is read inside a further pair of brackets: whatever follows the array
    is then a syntax error or a second element, and not ignored.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    parts = F.size(F.try_variant_get("_whole", "$", "array<variant>"))
    elements = F.when(parts == 1, F.try_variant_get("_whole", "$[0]", f"array<{_MEMBERS}>"))
    parses = F.col("elements").isNotNull() & ~F.exists("elements", lambda element: element.isNull())
    return (batches.withColumn("_whole", whole).withColumn("elements", elements)
            .withColumn("parses", F.coalesce(parses, F.lit(False))).drop("_whole"))


def explode_products(parsed: DataFrame, carry: Sequence[str],
                     extras: Sequence[T.StructField] = ()) -> DataFrame:
    """One typed product row per array element of each parsing body.

    ``carry`` columns of the page row are repeated on each of its rows.
    ``extras`` are the columns that keep further members as text; numbers and
    objects are kept as their JSON text.  Elements are never merged: a product
    repeated in a body gives a row each time.
    """
    rows = parsed.where(F.col("parses")).select(*carry, F.explode("elements").alias("e"))
    fields = [(_typed_rating(F.col("e")[name]) if name == "rating" else _typed(F.col("e")[name], data_type)).alias(name)
              for name, data_type in FEED_FIELDS]
    kept = [F.col("e")[member_name(field)].try_cast("string").alias(field.name) for field in extras]
    return rows.select(*carry, *fields, *kept)


def parse_feed_payloads(batches: DataFrame) -> DataFrame:
    """Product rows of every successful fetch, with batch_id, ds and page.

    Repeated fetches of a page are all kept; bodies that are not JSON
    arrays of objects yield no rows (see :func:`unparseable_pages`).
    """
    ok = with_parsed_body(batches.where(F.col("status") == OK_STATUS))
    return explode_products(ok, ["batch_id", "ds", "page"])


def unparseable_pages(batches: DataFrame) -> DataFrame:
    """Successful fetches whose body is not a JSON array of objects: the quarantine."""
    ok = with_parsed_body(batches.where(F.col("status") == OK_STATUS))
    return ok.where(~F.col("parses")).select("batch_id", "ds", "page", "fetched_at",
                                             F.length("body").alias("body_length"))


def latest_fetch_per_page(batches: DataFrame) -> DataFrame:
    """Of the successful fetches of each (ds, page), the latest one.

    Latest by fetched_at, ties broken by the highest batch_id.  Pages per
    day are few, so the window partitions stay small.
    """
    w = Window.partitionBy("ds", "page").orderBy(F.col("fetched_at").desc(),
                                                 F.col("batch_id").desc())
    return (batches.where(F.col("status") == OK_STATUS)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def earliest_parsing_fetch_per_page(parsed: DataFrame) -> DataFrame:
    """Of the parsing successful fetches of each (ds, page), the earliest one."""
    w = Window.partitionBy("ds", "page").orderBy(F.col("fetched_at").asc(),
                                                 F.col("batch_id").asc())
    return (parsed.where(F.col("parses"))
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


class MalformedFeedError(RuntimeError):
    """A landed feed payload is not a JSON array of objects."""


def read_json_feed(spark, paths, extras: Sequence[T.StructField] = (), fail_fast: bool = True,
                   extra_members: Sequence[str] = ()) -> DataFrame:
    """Product rows of landed JSON payload files (one JSON array per file).

    Each file is read whole as one text value and parsed like a fetched
    page, so files are spread over tasks and no payload passes through the
    driver.  With ``fail_fast`` a payload that does not parse fails the
    read, like a failed fetch; otherwise it yields no rows.  ``extra_members``
    are kept as text columns of their own names, beside those of ``extras``.
    """
    texts = spark.read.option("wholetext", True).text(list(paths) if not isinstance(paths, str)
                                                      else paths)
    parsed = with_parsed_body(texts.select(F.col("value").alias("body"),
                                           F.input_file_name().alias("source_file")))
    if fail_fast:
        parsed = parsed.withColumn("parses", F.when(
            F.col("parses"), F.lit(True)).otherwise(F.raise_error(F.concat(
                F.lit("malformed feed payload: "), F.col("source_file")))))
    named = [T.StructField(name, T.StringType()) for name in extra_members]
    return explode_products(parsed, ["source_file"], [*extras, *named])


def extra_members(parsed: DataFrame) -> list[str]:
    """Top-level member names of the product objects beyond the fixed schema.

    Only the distinct names, a set bounded by the feed's vocabulary, reach
    the driver.
    """
    fixed = {name for name, _ in FEED_FIELDS}
    keys = (parsed.where(F.col("parses")).select(F.explode("elements").alias("e"))
            .select(F.explode(F.map_keys("e")).alias("k")).distinct())
    return sorted(r.k for r in keys.collect() if r.k not in fixed)
