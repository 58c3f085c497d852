"""Test the streaming jobs with out-of-order input, incremental batches, and restarts."""

import os
import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from flowmart.sources.captures import stream_lines
from flowmart.sources.store import open_store
from flowmart.sources.tables import (
    FLOW_COLUMNS,
    literal_table,
    read_flows,
    stream_table,
)
from flowmart.sql import read_query_sql
from flowmart.streaming import flows, queries, shop
from flowmart.streaming.runtime import UpsertTable, latest, read_appended
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    make_capture_line,
    make_flow,
    rows,
    sorted_rows,
    write_capture,
    write_tables,
)

APPEND_QUERIES = [queries.stream_flow_dedup, queries.stream_attack_replies]
UPSERT_QUERIES = [
    queries.stream_attack_timeline,
    queries.stream_source_totals,
    queries.stream_flood_alerts,
    queries.stream_stock_levels,
    queries.stream_order_demand,
]
STREAMED_TABLES = (
    "network_traffic",
    "change_requests",
    "new_orders",
    "new_order_items",
)


def write_input_batches(data_dir, num_batches):
    """Randomly split the edge-case tables into batches, yielding the data directory after writing each batch."""
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(0)
    write_tables(data_dir, {"product_catalog": tables["product_catalog"]})
    shuffled = {
        name: rng.sample(tables[name], len(tables[name])) for name in STREAMED_TABLES
    }
    for batch_index in range(num_batches):
        yield write_tables(
            data_dir,
            {
                name: records[batch_index::num_batches]
                for name, records in shuffled.items()
            },
        )


@pytest.mark.parametrize("query", APPEND_QUERIES)
def test_append_jobs_preserve_state_across_restarts(spark, tmp_path, query):
    for data_dir in write_input_batches(tmp_path / "in", 3):
        result_df = query(spark, data_dir, str(tmp_path / "out"))
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, data_dir, read_query_sql(query))


@pytest.mark.parametrize("query", UPSERT_QUERIES)
def test_upsert_jobs_recover_from_crash_between_merge_and_checkpoint(
    spark, tmp_path, monkeypatch, query
):
    # With max_parts=2, the third batch also triggers compaction.
    for module in (flows, shop):
        for name, table in vars(module).items():
            if isinstance(table, UpsertTable):
                monkeypatch.setattr(module, name, replace(table, max_parts=2))
    target = str(tmp_path / "out")
    batches = write_input_batches(tmp_path / "in", 4)
    query(spark, next(batches), target)

    def merge_then_crash(*args, original_merge=UpsertTable.merge_batch):
        original_merge(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "merge_batch", merge_then_crash)
        query(spark, next(batches), target)

    for data_dir in batches:
        result_df = query(spark, data_dir, target)
    assert open_store(spark, target).version == 4 and not result_df.isEmpty()
    assert_matches_sql(result_df, data_dir, read_query_sql(query))


@pytest.mark.parametrize(
    "start, read, query",
    [
        (flows.start_flow_dedup, read_appended, queries.stream_flow_dedup),
        (flows.start_attack_replies, read_appended, queries.stream_attack_replies),
        (
            flows.start_attack_timeline,
            flows.ATTACK_TIMELINE.read,
            queries.stream_attack_timeline,
        ),
        (
            flows.start_flood_alerts,
            flows.FLOOD_ALERTS.read,
            queries.stream_flood_alerts,
        ),
    ],
)
def test_watermark_evicts_state_and_keeps_flows_within_max_lateness(
    spark, tmp_path, start, read, query
):
    rng = random.Random(0)
    stime_index = list(FLOW_COLUMNS).index("stime")
    max_lateness = timedelta(days=2)
    records = generate_edge_case_tables(seed=2)["network_traffic"]
    records.sort(
        key=lambda record: (record[stime_index] or 0)
        + rng.choice([0, max_lateness.total_seconds()])
    )
    target = str(tmp_path / "out")
    midpoint = len(records) // 2
    for batch in (records[:midpoint], records[midpoint:]):
        data_dir = write_tables(tmp_path / "in", {"network_traffic": batch})
        streaming_query = start(
            stream_table(spark, data_dir, "network_traffic"),
            target,
            max_lateness=max_lateness,
        )
        streaming_query.awaitTermination()

    assert all(
        operator.numRowsRemoved > 0
        for operator in streaming_query.lastProgress.stateOperators
    )
    assert_matches_sql(read(spark, target), data_dir, read_query_sql(query))
    with pytest.raises(ValueError, match="use a new target"):
        start(stream_table(spark, data_dir, "network_traffic"), target)


def test_lane_count_does_not_affect_replies_but_cannot_change_on_restart(
    spark, awkward_dir, tmp_path
):
    stream_df = stream_table(spark, awkward_dir, "network_traffic")
    flows.start_attack_replies(stream_df, str(tmp_path), lanes=3).awaitTermination()
    assert_matches_sql(
        read_appended(spark, str(tmp_path)),
        awkward_dir,
        read_query_sql(queries.stream_attack_replies),
    )
    with pytest.raises(ValueError, match="use a new target"):
        flows.start_attack_replies(stream_df, str(tmp_path), lanes=4)


def test_reply_join_distributes_skewed_host_pair_across_tasks(spark, tmp_path):
    attacks = [
        make_flow(srcip="a", dstip="b", stime=i / 4, label=1) for i in range(300)
    ]
    replies = [
        make_flow(srcip="b", dstip="a", stime=100 + i / 4, label=0) for i in range(300)
    ]
    alerts_df = queries.stream_attack_replies(
        spark, write_tables(tmp_path, {"network_traffic": attacks + replies})
    )
    # Each task writes its own file.
    rows_per_task = [
        count for _, count in alerts_df.groupBy(input_file_name()).count().collect()
    ]
    assert alerts_df.distinct().count() == sum(rows_per_task) == 300 * 300
    assert max(rows_per_task) < sum(rows_per_task) / 2


@pytest.mark.parametrize("query", APPEND_QUERIES + UPSERT_QUERIES)
def test_output_is_empty_without_input_files(spark, empty_dir, tmp_path, query):
    for name in STREAMED_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
    result_df = query(spark, write_tables(tmp_path, {"product_catalog": []}))
    assert result_df.isEmpty() and result_df.dtypes == query(spark, empty_dir).dtypes


def test_streams_partitioned_table_and_raises_on_missing_table(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.stream_source_totals(spark, str(tmp_path))
    writer = (
        read_flows(spark, awkward_dir)
        .withColumn("site", lit("a"))
        .write.partitionBy("site", "label")
    )
    writer.parquet(str(tmp_path / "network_traffic.parquet"))
    totals_df = queries.stream_source_totals(spark, str(tmp_path))
    assert_matches_sql(
        totals_df, awkward_dir, read_query_sql(queries.stream_source_totals)
    )


def test_backlog_is_processed_in_micro_batches(spark, tmp_path):
    *_, data_dir = write_input_batches(tmp_path / "in", 4)
    target = str(tmp_path / "out")
    streaming_query = flows.start_source_totals(
        stream_table(spark, data_dir, "network_traffic", 1), target, every="0 seconds"
    )
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert open_store(spark, target).version == 4
    assert_matches_sql(
        flows.read_source_totals(spark, target),
        data_dir,
        read_query_sql(queries.stream_source_totals),
    )


def test_upsert_table_compaction_preserves_data(spark, tmp_path):
    upsert_table = UpsertTable(
        ("key",), {"added": F.sum, "newest": latest}, max_parts=2
    )
    store, expected_counts = open_store(spark, str(tmp_path)), Counter()
    for batch_id, key in enumerate(["a", None, "a", None, "a"]):
        batch_df = literal_table(
            spark, [(key, 1, -batch_id)], "key string, added bigint, newest int"
        )
        store = upsert_table.merge_batch(store, batch_df, batch_id)
        expected_counts[key] += 1
        assert (key, expected_counts[key], -batch_id) in rows(
            upsert_table.read(spark, str(tmp_path))
        )
        assert all(len(store.folders(name)) <= 2 for name in store.tables)
    assert sorted_rows(upsert_table.read(spark, str(tmp_path))) == [
        ("a", 3, -4),
        (None, 2, -3),
    ]
    with pytest.raises(RuntimeError, match="back at 0"):
        upsert_table.merge_batch(store, batch_df, 0)


def test_flow_deduplication_compares_all_columns(spark, tmp_path):
    distinct_flows = [
        make_flow(),
        make_flow(srcip=""),
        make_flow(srcip="null"),
        make_flow(sport=""),
    ]
    distinct_flows += [
        make_flow(dur=0.0),
        make_flow(sload=0.1 + 0.2),
        make_flow(sload=0.3),
    ]
    data_dir = write_tables(
        tmp_path,
        {"network_traffic": [*distinct_flows, *distinct_flows, make_flow(dur=-0.0)]},
    )
    assert Counter(rows(queries.stream_flow_dedup(spark, data_dir))) == Counter(
        distinct_flows
    )


def test_ingest_quarantines_only_malformed_lines_and_loads_files_with_old_mtime(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    valid_line = make_capture_line(srcip="télé", sbytes=" 5")
    invalid_label_line = make_capture_line(srcip="é", label="yes")
    input_dir = tmp_path / "in"
    target = str(tmp_path / "out")
    for name, lines in {
        "b.csv": [valid_line, invalid_label_line, b"", valid_line],
        "a.csv": [valid_line + b",", valid_line],
    }.items():
        write_capture(input_dir / name, lines)
        if name == "a.csv":
            os.utime(input_dir / name, (10**9, 10**9))
        flows.start_flow_ingest(
            stream_lines(spark, str(input_dir)), target
        ).awaitTermination()

    ingested_df = flows.read_ingested_flows(spark, target)
    assert len(ingested_df.columns) == 50
    assert sorted_rows(ingested_df, "file_name", "srcip", "sbytes", "attack_cat") == [
        (name, "télé", 5, "Normal") for name in ("a.csv", "b.csv", "b.csv")
    ]
    assert sorted_rows(flows.read_quarantine(spark, target)) == [
        ("a.csv", "more than 49 fields", valid_line + b","),
        ("b.csv", "label is no int", invalid_label_line),
    ]
