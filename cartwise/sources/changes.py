"""Tables stored as committed changes, so that an update writes only what it alters.

An update writes its changes to folders of its own and, last, a numbered manifest that names
the folders making up every table. Readers take the newest committed manifest: they never see
half an update, and one that stopped half-way left nothing behind that counts.

A table either adds up (the amounts of a key are summed, and a sum of zero means the key is gone)
or is replaced by key (the newest value counts, and a null value means the key is gone). Once a
table consists of FOLD_AFTER folders, the next update folds them into one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.sources import fs

MANIFEST_SCHEMA = "name string, folder string, label long"
FOLD_AFTER = 16


@dataclass(frozen=True)
class Table:
    """Key columns and the one value column, as DDL; `summed` tables add their values up."""

    keys: str
    value: str
    summed: bool = False

    @property
    def key_names(self) -> list[str]:
        return [column.split()[0] for column in self.keys.split(", ")]

    @property
    def value_name(self) -> str:
        return self.value.split()[0]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    names = [n for n in fs.list_names(spark, f"{root}/manifest") if n.startswith("v=")]
    return sorted(int(n[2:]) for n in names if fs.exists(spark, f"{root}/manifest/{n}/_SUCCESS"))


def latest_version(spark: SparkSession, root: str) -> int | None:
    return max(committed_versions(spark, root), default=None)


def next_version(spark: SparkSession, root: str) -> int:
    """A number above every version begun so far, committed or not."""
    names = fs.list_names(spark, f"{root}/manifest") + fs.list_names(spark, f"{root}/data")
    return max([int(n[2:]) for n in names if n.startswith("v=")], default=0) + 1


class Snapshot:
    """The tables as of one committed version (the newest by default)."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table], version: int | None = None):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables
        self.version = version or latest_version(spark, self.root)
        self.folders: dict[str, list[str]] = {name: [] for name in tables}
        self.label: int | None = None
        if self.version is not None:
            manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest/v={self.version:08d}")
            for row in manifest.collect():
                self.folders[row["name"]].append(row["folder"])
                self.label = row["label"]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        table = self.tables[name]
        schema = f"{table.keys}, {table.value}, version int"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/data/{folder}" for folder in folders])

    def current(self, name: str, only: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Keys and values of a table. `only` narrows the stored changes by key before they
        are folded, so that a lookup of few keys shuffles no more than their changes."""
        table, value = self.tables[name], self.tables[name].value_name
        rows = only(self._read(name, self.folders[name]))
        if table.summed:
            return rows.groupBy(*table.key_names).agg(F.sum(value).alias(value)).filter(F.col(value) != 0)
        if len(self.folders[name]) > 1:
            newest = F.max_by(F.struct(value), "version").alias("newest")
            rows = rows.groupBy(*table.key_names).agg(newest).select(*table.key_names, f"newest.{value}")
        return rows.select(*table.key_names, value).filter(F.col(value).isNotNull())


class Update(Snapshot):
    """A pending update. Its `current` includes the changes written so far; nobody else sees
    them before `commit`. With `replace`, it starts from empty tables."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table], replace: bool = False):
        super().__init__(spark, root, tables)
        if replace:
            self.folders = {name: [] for name in tables}
        self.version = next_version(spark, self.root)

    def _store(self, rows: DataFrame, name: str, folder: str) -> None:
        table = self.tables[name]
        rows = rows.select(*table.key_names, table.value_name, F.lit(self.version).alias("version"))
        rows.write.parquet(f"{self.root}/data/{folder}")

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store the changes of one table, at most one row per key if it is replaced by key;
        returns them as stored."""
        folder = f"v={self.version:08d}/{name}"
        self._store(rows, name, folder)
        self.folders[name].append(folder)
        return self._read(name, [folder]).drop("version")

    def commit(self, label: int | None = None) -> int:
        """Make the update visible; `label` is kept with it."""
        for name, folders in self.folders.items():
            if len(folders) > FOLD_AFTER:
                folded = f"v={self.version:08d}/{name}-folded"
                self._store(self.current(name), name, folded)
                self.folders[name] = [folded]
        entries = [(name, folder, label) for name, folders in self.folders.items() for folder in folders]
        manifest = self.spark.createDataFrame(entries, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.parquet(f"{self.root}/manifest/v={self.version:08d}")
        return self.version
