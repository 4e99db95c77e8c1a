"""A durable commit log of completed steps, stored as numbered JSON files in one folder."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.literals import create_empty_df
from tallyhouse.storage import files


class Ledger:
    """An append-only commit log with atomic writes. Supports one writer at a time.

    Opening a ledger reads only the ``latest`` entry, so it stays cheap as the log grows. That entry
    must therefore contain all the state that the next step needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.length = self._count_entries()
        entry_json = (
            files.read_text(spark, self._path(self.length)) if self.length else "{}"
        )
        self.latest: dict[str, Any] = json.loads(entry_json)

    def add(self, **entry: Any) -> None:
        """Append an entry with the next sequence ``number``, starting at 1."""
        entry_json = json.dumps({**entry, "number": self.length + 1})
        files.publish_text(self._spark, self._path(self.length + 1), entry_json)
        self.length, self.latest = self.length + 1, json.loads(entry_json)

    def entries(self, schema: str) -> DataFrame:
        """Return each entry's ``number`` and the fields declared in ``schema``."""
        entry_schema = f"number bigint, {schema}"
        if not self.length:
            return create_empty_df(self._spark, entry_schema)
        return self._spark.read.json(self._folder, entry_schema)

    def _count_entries(self) -> int:
        def is_missing(number: int) -> bool:
            return not files.exists(self._spark, self._path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
