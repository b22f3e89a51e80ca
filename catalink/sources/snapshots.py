"""Catalog state on shared storage, published atomically.

A version is a small pointer file ``_published/{n}.json`` that lists, per table, the
folders that hold its rows; the highest version counts, and no pointer is ever
replaced. A load or a micro-batch first writes its rows to folders of its own, then
adds the pointer of the next version, in which it extends tables or replaces them.
Readers therefore see a unit of work whole or not at all. When two writers start from
the same version, only one of them can add the next pointer; the other fails and
leaves no trace in the catalog.
"""

from __future__ import annotations

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catalink.operators.rounds import side_by_side
from catalink.sources.tables import last_file, read_text, write_text


class CatalogStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> dict | None:
        """The latest version: its number, ``tables``, last applied ``batch`` and ``through``, or None.

        ``through`` is the last message that a stream has applied.
        """
        last = last_file(self.spark, f"{self.root}/_published", ".json")
        return None if last is None else json.loads(read_text(self.spark, last))

    def applied(self, batch: int) -> bool:
        cur = self.current()
        return cur is not None and cur["batch"] is not None and cur["batch"] >= batch

    def read(self, table: str) -> DataFrame | None:
        """A table of the latest version, or None when there is none."""
        cur = self.current()
        if cur is None or table not in cur["tables"]:
            return None
        return self.spark.read.parquet(*[f"{self.root}/{part}" for part in cur["tables"][table]])

    def publish(self, added: dict[str, DataFrame], replaced: dict[str, DataFrame] | None = None,
                batch: int | None = None, through: int | None = None) -> int:
        """Add rows to tables and replace other tables whole, as the next version."""
        cur = self.current() or {"version": 0, "tables": {}, "batch": None, "through": None}
        version, attempt = cur["version"] + 1, uuid.uuid4().hex[:8]
        tables = dict(cur["tables"])
        writes = []
        for rows, whole in ((added, False), (replaced or {}, True)):
            for name, df in rows.items():
                part = f"{name}/v={version}-{attempt}"
                writes.append(partial(df.write.parquet, f"{self.root}/{part}"))
                tables[name] = [part] if whole else tables.get(name, []) + [part]
        side_by_side(self.spark, *writes)
        state = {"version": version, "tables": tables, "batch": cur["batch"] if batch is None else batch,
                 "through": cur["through"] if through is None else through}
        write_text(self.spark, f"{self.root}/_published/{version:012d}.json", json.dumps(state))
        return version
