"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowmart.sources.files import Folder, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: dict[str, str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="flowmart-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder


def make_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for folders and catalog namespaces."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder, for outputs with no explicit location."""
    return f"{get_shared_folder(spark)}/flowmart/{make_unique_name(prefix)}"


def materialize(
    df: DataFrame, read_as: StructType | None = None, rows_per_task: int | None = None
) -> DataFrame:
    """Write `df` to a scratch table in the shared folder and read it back, so it is computed only once.

    This truncates the lineage and keeps generated values stable even after executor loss. Unlike
    a checkpoint, the result supports column pruning and gives the planner accurate size statistics.
    The table exists until it is passed to `drop_scratch_tables` or the application exits. `read_as`
    overrides the read schema and must have the same physical Parquet layout.

    Spark sizes scan tasks by bytes on disk. For rows that are much larger in memory, `rows_per_task`
    limits tasks by row count instead. The result is then bound to a copy of the session.
    """
    spark = df.sparkSession
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_folders:
        _scratch_folders[shared_folder] = Folder(spark, shared_folder).create_temporary(
            "flowmart-scratch"
        )
    path = f"{_scratch_folders[shared_folder]}/{uuid.uuid4().hex}"
    if rows_per_task:
        df.write.option("maxRecordsPerFile", rows_per_task).parquet(path)
        spark = _session_without_file_packing(spark)
    else:
        df.write.parquet(path)
    table = spark.read.schema(read_as or df.schema).parquet(escape_glob(path))
    _scratch_tables[table] = path
    if scope := _scope.get():
        scope.tables.append(table)
    return table


def _session_without_file_packing(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings, except that scans never pack multiple files into one task."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by `materialize` are ignored."""
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            Folder(table.sparkSession, path).remove()


def materialize_next_state(
    previous_state: DataFrame, next_state: DataFrame
) -> DataFrame:
    """Materialize the next iteration's state, then drop the scratch table of the state it was computed from."""
    table = materialize(next_state)
    drop_scratch_tables(previous_state)
    return table


class ScratchScope:
    """Tracks the scratch tables created within a `scratch_scope`."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.tables: list[DataFrame] = []
        self._outer = outer

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from this scope's cleanup, transferring it to the outer scope if there is one."""
        self.tables.remove(table)
        if self._outer:
            self._outer.tables.append(table)
        return table


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """On exit, drop the scratch tables this thread created in the block, except those passed to `keep`."""
    scope = ScratchScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        drop_scratch_tables(*scope.tables)
