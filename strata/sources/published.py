"""Serving tables that change together: readers see all new ones or none.

    <folder>/runs/<run>/<table>        rows written by one publication
    <folder>/published/<number>.json   where each table is; the highest number counts

A publication first writes all its tables to a new folder and then switches to them by
creating the next marker.  If it stops before that, readers keep the old tables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.session import create_text, list_names, read_text
from strata.sources.sinks import write_sorted


def definition(df: DataFrame) -> list[tuple]:
    return [(f.name, f.dataType) for f in df.schema.fields]


class PublishedTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _state(self) -> tuple[int, dict[str, str]]:
        numbers = [int(n[:-5]) for n in list_names(self.spark, f"{self.folder}/published") if n[:-5].isdigit()]
        if not numbers:
            return 0, {}
        return max(numbers), json.loads(read_text(self.spark, f"{self.folder}/published/{max(numbers)}.json"))

    def names(self) -> list[str]:
        return sorted(self._state()[1])

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._state()[1][name])

    def publish(self, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> dict[str, int]:
        """Replace tables whole by (rows, sort columns) and return how many rows each has.

        A table that exists keeps its definition: rows with other columns or types are
        refused before anything is switched.  Tables that are not named stay as they are.
        Fails if another publication was faster, as its rows could be missing in these.
        """
        number, places = self._state()
        for name, (df, _) in tables.items():
            if name in places and definition(self.read(name)) != definition(df):
                raise ValueError(f"rows do not fit the definition of {name}")
        run = f"{self.folder}/runs/{uuid.uuid4().hex}"
        counts = {name: write_sorted(df, f"{run}/{name}", keys, mode="errorifexists") for name, (df, keys) in tables.items()}
        places = {**places, **{name: f"{run}/{name}" for name in tables}}
        if not create_text(self.spark, f"{self.folder}/published/{number + 1}.json", json.dumps(places)):
            raise RuntimeError(f"{self.folder} was published to by another job meanwhile")
        return counts
