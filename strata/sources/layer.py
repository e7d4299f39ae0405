"""Tables that gain columns while they are being filled: their schema is stored beside the data.

A Parquet table of many files has no schema of its own, so a reader would take that of
some file and miss columns that only others have.  Such a table keeps its schema in
``<table>/_schema/<number>.json``; the highest number counts.  Writers extend it before
they write, and every reader of the table uses it: rows written without a column have
NULL there, and no stored file changes.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable

from pyspark.sql import SparkSession, types as T

from strata.session import create_text, list_names, read_text


#: Columns that a landing adds to the data; a member of that name is another column.
OWN_COLUMNS = ("ingested_at", "dt")


def quoted(column: str) -> str:
    """A column name as Spark reads it, whatever characters it has."""
    return "`" + column.replace("`", "``") + "`"


def member_name(field: T.StructField) -> str:
    """The name that the data's source uses for a column."""
    return field.metadata.get("member", field.name) if field.metadata else field.name


def with_members(schema: T.StructType, members: Iterable[str]) -> T.StructType:
    """The schema with a text column for each member that it doesn't have yet.

    Column names don't tell upper from lower case, member names do.  A member whose name
    is taken in that sense, or is empty, gets a column with a checksum of its name behind it.
    """
    fields = list(schema.fields)
    known, taken = {member_name(f) for f in fields if f.name not in OWN_COLUMNS}, {f.name.lower() for f in fields}
    for member in sorted(set(members) - known):
        free = member and member.lower() not in taken
        column = member if free else f"{member}_{zlib.crc32(member.encode()):08x}"
        fields.append(T.StructField(column, T.StringType(), True, {"member": member}))
        taken.add(column.lower())
    return T.StructType(fields)


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name[:-len(".json")]) for name in list_names(spark, f"{path}/_schema")
                  if name.endswith(".json") and not name.startswith((".", "_")))


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema kept beside a table's data, or None."""
    versions = _versions(spark, path)
    return T.StructType.fromJson(json.loads(read_text(spark, f"{path}/_schema/{versions[-1]}.json"))) if versions else None


def extend_schema(spark: SparkSession, path: str, start: T.StructType, members: Iterable[str]) -> T.StructType:
    """Adds members to a table's stored schema, which begins as ``start``, and returns it.

    Two writers can extend it at the same time: a version is only created if its number is
    free, and the later writer starts again from the earlier one's.
    """
    members = list(members)
    while True:
        versions = _versions(spark, path)
        known = stored_schema(spark, path)
        schema = with_members(known or start, members)
        if schema == known:
            return schema
        number = versions[-1] + 1 if versions else 1
        if create_text(spark, f"{path}/_schema/{number}.json", schema.json()):
            return schema
