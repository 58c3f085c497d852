import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from flowmart.sources.catalog import append_rows, create_table, register_snapshot_view
from flowmart.sources.files import Folder
from flowmart.sources.store import open_store
from flowmart.sources.workspace import (
    make_unique_name,
    materialize,
    scratch_scope,
    get_shared_folder,
    materialize_next_state,
)
from tests.support import sorted_rows


def ids(df):
    return [value for (value,) in sorted_rows(df)]


def test_publish_supports_overwrite_append_and_time_travel(spark, tmp_path):
    root = str(tmp_path / "a [store]")
    store = open_store(spark, root).publish(
        {"kept": spark.range(1), "swapped": spark.range(2)}
    )
    for i in range(5):
        store = store.publish(
            {"swapped": spark.range(7, 8)}, {"grown": spark.range(i, i + 1)}
        )
        assert open_store(spark, root).version == i + 2

    latest_snapshot = open_store(spark, root)
    assert [
        ids(latest_snapshot.read(name)) for name in ("kept", "swapped", "grown")
    ] == [[0], [7], [0, 1, 2, 3, 4]]
    first_snapshot = open_store(spark, root, version=1)
    assert (
        ids(first_snapshot.read("swapped")) == [0, 1] and "grown" not in first_snapshot
    )


def test_failed_write_publishes_nothing(spark, tmp_path):
    store = open_store(spark, str(tmp_path)).publish({"good": spark.range(1)})
    with pytest.raises(PySparkException):
        store.publish(
            {
                "good": spark.range(5),
                "bad": spark.range(1).filter(raise_error("stop").isNull()),
            }
        )
    store = open_store(spark, str(tmp_path))
    assert (store.version, ids(store.read("good"))) == (1, [0])
    assert ids(store.publish(append={"good": spark.range(1, 2)}).read("good")) == [0, 1]


def test_publish_from_stale_snapshot_is_rejected(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    store.publish({"rows": spark.range(1)})
    with pytest.raises(FileExistsError):
        store.publish({"rows": spark.range(2)})
    assert ids(open_store(spark, str(tmp_path)).read("rows")) == [0]


def test_concurrent_write_is_rejected_after_stale_existence_check(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    original_has = Folder.has
    folder.create_record("contested", {"writer": 1})
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: name != "contested" and original_has(self, name),
    )
    with pytest.raises(FileExistsError):
        folder.create_record("contested", {"writer": 2})
    assert folder.read_record("contested") == {"writer": 1}


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = open_store(spark, str(tmp_path)).publish({"rows": spark.range(1)})
    with pytest.raises(ValueError, match="schema"):
        store.publish(append={"rows": spark.range(1).toDF("other")})


def test_catalog_view_reads_last_registered_snapshot(spark, tmp_path):
    view_name = f"{make_unique_name('test')}.rows"
    store = open_store(spark, str(tmp_path / "it's here")).publish(
        {"rows": spark.range(1)}
    )
    assert ids(register_snapshot_view(store, "rows", view_name)) == [0]
    register_snapshot_view(store.publish({"rows": spark.range(2)}), "rows", view_name)
    assert ids(spark.table(view_name)) == [0, 1]
    assert ids(store.read("rows")) == [0]


def test_append_reuses_base_files_and_view_includes_all_parts(spark, tmp_path):
    spark.range(2).withColumn("day", lit(1)).select("day", "id").write.parquet(
        base_path := str(tmp_path / "a base")
    )
    store = open_store(spark, str(tmp_path / "store"))
    view_name = f"{make_unique_name('test')}.rows"
    store = store.with_base("rows", base_path, spark.read.parquet(base_path).schema)
    for row_id in (2, 3):
        store = store.publish(
            append={"rows": spark.sql(f"SELECT 2 AS day, {row_id}L AS id")}
        )
        assert (
            ids(register_snapshot_view(store, "rows", view_name).drop("day"))
            == ids(store.read("rows").drop("day"))
            == [*range(row_id + 1)]
        )
    assert ids(store.read_last_part("rows").drop("day")) == [3]
    assert store.before_last_write("rows").version == 1


def test_create_table_is_idempotent_and_append_resolves_columns_by_name(
    spark, tmp_path
):
    table_name = f"{make_unique_name('test')}.rows"
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    for columns in (["a", "b"], ["b", "a"]):
        create_table(
            spark, table_name, df.schema, str(tmp_path / "rows"), str(tmp_path)
        )
        append_rows(table_name, df.select(columns))
    assert sorted_rows(spark.table(table_name)) == [(1, 2), (1, 2)]
    with pytest.raises(ValueError, match="schema"):
        create_table(
            spark,
            table_name,
            df.drop("b").schema,
            str(tmp_path / "rows"),
            str(tmp_path),
        )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(Path(get_shared_folder(spark)).name in path for path in files)


def test_cleanup_removes_only_scratch_tables(spark, tmp_path):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    with scratch_scope():
        with scratch_scope() as inner_scope:
            first_state_df = materialize_next_state(input_df, input_df)
            retained_df = inner_scope.keep(
                materialize_next_state(first_state_df, first_state_df)
            )
            temp_df = materialize(input_df)
            assert not exists(first_state_df)
        assert exists(retained_df) and not exists(temp_df)
    assert exists(input_df) and not exists(retained_df)


def test_local_session_creates_shared_folder_once(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    settings = {}
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf=SimpleNamespace(get=settings.get, set=settings.__setitem__),
        sparkContext=context,
    )
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )


def test_cluster_session_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
