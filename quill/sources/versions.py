"""Stored tables that change partition by partition.

Every write goes to a folder of its own.  A version lists which write holds
each partition, so versions share what did not change, readers keep the version
they started with, and several tables can move to their next version in one
step.  Nothing is ever replaced or deleted here; what no version in use lists can
be removed by the storage's own retention rules.  One job writes at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.sources.tables import newest_version, version_path

ENTRY = "name string, part string, write string"


@dataclass(frozen=True)
class Table:
    """Columns as DDL, the partition columns last and also in ``by``."""

    name: str
    columns: str
    by: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [column.split()[0] for column in self.columns.split(", ")]

    def part(self) -> Column:
        """Names a row's partition."""
        return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in self.by])


def distinct_values(rows: DataFrame, value: Column) -> set:
    """The distinct values of a column that takes few, such as partitions."""
    return {r.v for r in rows.select(value.alias("v")).distinct().collect()}


class VersionedTables:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _entries(self, table: Table) -> dict[str, str]:
        version = newest_version(self.spark, self.path)
        if not version:
            return {}
        listed = self.spark.read.schema(ENTRY).parquet(version_path(self.path, version))
        return {r.part: r.write for r in listed.where(F.col("name") == table.name).collect()}

    def parts(self, table: Table) -> set[str]:
        """The partitions that the newest version of a table has."""
        return set(self._entries(table))

    def _read(self, table: Table, parts: dict[str, str]) -> DataFrame:
        root = os.path.join(self.path, table.name)
        reader = self.spark.read.schema(f"{table.columns}, write string").option("basePath", root)
        rows = reader.parquet(*[os.path.join(root, f"write={w}") for w in sorted(set(parts.values()))])
        # Only names partition columns, so other partitions are never opened.
        listed = F.concat_ws("/", F.col("write"), table.part())
        return rows.where(listed.isin([f"{w}/{p}" for p, w in parts.items()])).drop("write")

    def read(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        """The newest version of a table, or of some of its partitions."""
        entries = self._entries(table)
        wanted = entries if parts is None else {p: entries[p] for p in parts if p in entries}
        return self._read(table, wanted) if wanted else self.spark.createDataFrame([], table.columns)

    def write(self, table: Table, rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Writes rows that no version lists yet.  Gives them back as stored,
        with the partitions they are in."""
        write = uuid.uuid4().hex
        folder = os.path.join(self.path, table.name, f"write={write}")
        rows.write.partitionBy(*table.by).parquet(folder)
        parts = distinct_values(self.spark.read.schema(table.columns).parquet(folder), table.part())
        written = {part: write for part in parts}
        return (self._read(table, written) if written else self.spark.createDataFrame([], table.columns)), written

    def commit(self, changes: dict[Table, tuple[set[str], dict[str, str]]]) -> None:
        """Makes the next version.  For each changed table: the partitions that
        are replaced, and the written ones that take their place."""
        version = newest_version(self.spark, self.path)
        entries = []
        if version:
            entries = [tuple(r) for r in self.spark.read.schema(ENTRY).parquet(version_path(self.path, version)).collect()]
        for table, (replaced, written) in changes.items():
            entries = [e for e in entries if e[0] != table.name or e[1] not in replaced | written.keys()]
            entries += [(table.name, part, write) for part, write in written.items()]
        after = newest_version(self.spark, self.path, complete=False) + 1
        self.spark.createDataFrame(entries, ENTRY).coalesce(1).write.parquet(version_path(self.path, after))

    def merge(self, table: Table, rows: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Merges rows into a table whose partitions follow from the key, so a
        row never moves.  ``merged`` gets the stored rows of the partitions that
        ``rows`` falls in, and returns their new content."""
        touched = distinct_values(rows, table.part())
        if touched:
            _, written = self.write(table, merged(self.read(table, touched)))
            self.commit({table: (touched, written)})
