"""A versioned Parquet store with atomic multi-table commits.

Spark cannot update a Parquet table in place, and an overwrite loses the data if the job fails
midway. Every write therefore goes to a new folder and becomes visible only once a small numbered
manifest that references it is created::

    <root>/<table>/<unique name>/part-*.parquet
    <root>/_versions/<number>/record.json

Nothing is ever deleted: earlier versions stay readable, and uncommitted files from failed jobs are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowmart.sources.files import Folder, escape_glob
from flowmart.sources.tables import Tables
from flowmart.sources.workspace import make_unique_name

_CONCURRENT_WRITES = 8


@dataclass(frozen=True)
class Snapshot:
    """One published version of the tables under a root folder. Version 0 has no tables."""

    spark: SparkSession
    root: str
    version: int = 0
    label: str | None = None
    tables: dict[str, dict] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return the data folders that make up a table."""
        if name not in self:
            raise KeyError(f"version {self.version} of {self.root} has no table {name}")
        parts = [f"{self.root}/{name}/{part}" for part in self.tables[name]["parts"]]
        return [base, *parts] if (base := self.base(name)) else parts

    def base(self, name: str) -> str | None:
        """Return the external folder that contains the table's initial data, if any."""
        return self.tables[name].get("base")

    def with_base(self, name: str, folder: str, schema: StructType) -> Snapshot:
        """Return a copy with `folder` as the table's base, so the next version can append without copying data."""
        entry = {
            "schema": schema.jsonValue(),
            "base": Folder(self.spark, folder).uri,
            "parts": [],
        }
        return Snapshot(
            self.spark, self.root, self.version, self.label, self.tables | {name: entry}
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version, unaffected by later commits."""
        paths = [escape_glob(folder) for folder in self.folders(name)]
        reader = self.spark.read.schema(self._schema(name))
        if not self.base(name):
            return reader.parquet(*paths)
        # Read the base folder separately because it may be partitioned.
        return reader.parquet(*paths[1:]).unionByName(reader.parquet(paths[0]))

    def read_last_part(self, name: str) -> DataFrame:
        """Read only the rows from the table's most recent write."""
        return self.spark.read.schema(self._schema(name)).parquet(
            escape_glob(self.folders(name)[-1])
        )

    def before_last_write(self, name: str) -> Snapshot:
        """Return the snapshot immediately preceding the table's most recent write."""
        return open_store(self.spark, self.root, self.tables[name]["written_in"] - 1)

    def publish(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        label: str | None = None,
    ) -> Snapshot:
        """Commit the next version. Tables not in `replace` or `append` are unchanged.

        Raises `FileExistsError` if another writer has already committed on top of this version.
        """
        replace, append = replace or {}, append or {}
        for name, df in append.items():
            if name in replace:
                raise ValueError(f"cannot both replace {name} and append to it")
            if (
                name in self
                and df.schema.simpleString() != self._schema(name).simpleString()
            ):
                raise ValueError(
                    f"rows for {name} must have the schema {self._schema(name).simpleString()}"
                )

        version = self.version + 1
        part = make_unique_name(f"v{version}")
        writes = {**replace, **append}
        _write_concurrently(
            self.spark,
            {f"{self.root}/{name}/{part}": df for name, df in writes.items()},
        )

        tables = dict(self.tables)
        for name, df in writes.items():
            inherited_entry = (
                self.tables[name] if name in append and name in self else {"parts": []}
            )
            parts = [*inherited_entry["parts"], part]
            tables[name] = inherited_entry | {
                "schema": df.schema.jsonValue(),
                "parts": parts,
                "written_in": version,
            }
        _get_manifest_folder(self.spark, self.root).create_record(
            str(version), {"label": label, "tables": tables}
        )
        return Snapshot(self.spark, self.root, version, label, tables)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])


def open_store(spark: SparkSession, root: str, version: int | None = None) -> Snapshot:
    """Load a snapshot of the tables under `root` at `version`, defaulting to the latest."""
    manifests = _get_manifest_folder(spark, root)
    version = _find_latest_version(manifests) if version is None else version
    if version == 0:
        return Snapshot(spark, root)
    return Snapshot(spark, root, version, **manifests.read_record(str(version)))


def _get_manifest_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/_versions")


def _find_latest_version(manifests: Folder) -> int:
    """Find the latest version. Versions are contiguous, so a binary search avoids a large directory listing."""
    upper_bound = 1
    while manifests.has(str(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda version: not manifests.has(str(version))
    )


def _write_concurrently(spark: SparkSession, dfs_by_path: Tables) -> None:
    """Run the writes concurrently so that a small write does not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(df.write.parquet), path)
            for path, df in dfs_by_path.items()
        ]
        for future in futures:
            future.result()
