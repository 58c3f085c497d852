"""Lightweight metadata operations on any file system accessible to Spark."""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession

_RECORD_FILE = "record.json"
_SETTINGS_RECORD = "_settings"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def depth(self) -> int:
        """The number of path segments below the root of the file system."""
        return self._fs.makeQualified(self._path).depth()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether the folder contains a regular file with this name."""
        return self._fs.isFile(self._child(name))

    def read_record(self, name: str) -> dict:
        """Read the JSON record that `create_record` wrote under `name`."""
        stream = self._fs.open(self._child(f"{name}/{_RECORD_FILE}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_record(self, name: str, values: dict) -> None:
        """Atomically write a small JSON record. Raises `FileExistsError` if `name` already exists.

        The file is written to a staging folder, which is then renamed. On some file systems, renaming
        a bare file would silently overwrite a concurrent writer's record. A folder is instead moved
        inside the existing one, which makes the conflict detectable.
        """
        staging_dir = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(f"{staging_dir}/{_RECORD_FILE}"), False)
        try:
            stream.write(json.dumps(values).encode())
        finally:
            stream.close()
        if (
            self.has(name)
            or not self._fs.rename(self._child(staging_dir), self._child(name))
            or self.has(f"{name}/{staging_dir}")
        ):
            raise FileExistsError(f"{self.uri}/{name} was created by another writer")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    def remove(self) -> None:
        """Delete the folder recursively. Intended for scratch tables only."""
        self._fs.delete(self._path, True)


def read_pinned_settings(spark: SparkSession, target: str) -> dict[str, str]:
    """Return the settings that `pin_settings` saved for `target` as strings, or an empty dict if there are none."""
    folder = Folder(spark, target)
    return folder.read_record(_SETTINGS_RECORD) if folder.has(_SETTINGS_RECORD) else {}


def pin_settings(spark: SparkSession, target: str, **settings: object) -> None:
    """Persist the settings that a job's data in `target` depends on. Raises `ValueError` if they have changed.

    Spark cannot detect that existing rows were bucketed, keyed or expired differently, and would silently miss them.
    """
    folder = Folder(spark, target)
    requested = {name: str(value) for name, value in settings.items()}
    if not folder.has(_SETTINGS_RECORD):
        folder.create_record(_SETTINGS_RECORD, requested)
    elif (pinned := folder.read_record(_SETTINGS_RECORD)) != requested:
        raise ValueError(
            f"{target} was started with {pinned}; use a new target for {requested}"
        )
