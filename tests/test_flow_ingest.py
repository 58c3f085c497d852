"""Tests for the batch jobs that process capture files. All lines, including the corrupt ones, are synthetic."""

import pytest

from flowmart.network import queries
from flowmart.network.cleaning import ALL_NUMERIC_COLUMNS
from flowmart.plans import flow_ingest
from flowmart.plans.flow_ingest import (
    FLOWS,
    ingest_flows,
    load_new_captures,
    reconcile_load_log,
)
from flowmart.plans.intrusion_analysis import (
    REPORT_LAYOUTS,
    Settings,
    build_report_index,
    run_intrusion_analysis,
)
from flowmart.sources.store import open_store
from flowmart.sources.tables import FLOW_COLUMNS
from flowmart.sources.workspace import make_unique_name
from tests.support import (
    SimulatedCrash,
    make_capture_line,
    recorded_plans,
    rows,
    sorted_rows,
    stop_before_publishing,
    write_capture,
    write_tables,
)

ATTACK_LINE = make_capture_line(
    srcip="a",
    proto="tcp",
    dur=" 1.5",
    sbytes="+40",
    stime=3600,
    attack_cat="Probe",
    label=1,
)
NORMAL_LINE = make_capture_line(
    srcip="b",
    dstip="d",
    proto="tcp",
    sbytes=500,
    sttl="not checked",
    stime=7200,
    label=0,
)
BAD_VALUE_LINE = make_capture_line(srcip="é", dur="2f", sbytes='" 12.0"')
EXTRA_FIELD_LINE = BAD_VALUE_LINE + b","


def test_ingest_rejects_files_with_malformed_lines_and_is_idempotent(spark, tmp_path):
    in_dir = tmp_path / "in"
    write_capture(
        in_dir / "good.csv", [ATTACK_LINE, ATTACK_LINE, b"", NORMAL_LINE, b"short"]
    )
    write_capture(in_dir / "value.csv", [NORMAL_LINE, BAD_VALUE_LINE])
    write_capture(
        in_dir / "wide.csv", [EXTRA_FIELD_LINE, NORMAL_LINE, EXTRA_FIELD_LINE]
    )
    table = f"{make_unique_name('test')}.network_traffic"

    for _ in range(2):
        result = ingest_flows(spark, str(in_dir), table, str(tmp_path / "out"))
        assert sorted_rows(
            spark.table(table),
            "file_name",
            "srcip",
            "dur",
            "sbytes",
            "sttl",
            "attack_cat",
        ) == [
            ("good.csv", "a", 1.5, 40, None, "Probe"),
            ("good.csv", "a", 1.5, 40, None, "Probe"),
            ("good.csv", "b", None, 500, "not checked", "Normal"),
            ("good.csv", "short", None, None, None, "Normal"),
        ]
        assert sorted_rows(
            result.rejected, "file_name", "line_count", "bad_lines", "reason"
        ) == [
            ("value.csv", 2, 1, "dur is no float"),
            ("wide.csv", 3, 2, "more than 49 fields"),
        ]


def test_load_scans_captures_once_to_validate_and_once_to_write(spark, tmp_path):
    write_capture(tmp_path / "in" / "good.csv", [ATTACK_LINE, NORMAL_LINE])
    with recorded_plans() as plans:
        flow_ingest.load_all_captures(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    scan_plans = [plan for plan in plans if "FileScan text" in plan]
    assert [
        (plan.count("FileScan text"), plan.count("from_csv(")) for plan in scan_plans
    ] == [(1, 1), (1, 1)]


def test_load_optionally_casts_all_numeric_columns(spark, tmp_path):
    write_capture(tmp_path / "in" / "typed.csv", [make_capture_line(sttl=" 64")])
    write_capture(tmp_path / "in" / "loose.csv", [NORMAL_LINE])
    store = load_new_captures(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), ALL_NUMERIC_COLUMNS
    )
    assert store.read(FLOWS).drop("file_name").dtypes == list(FLOW_COLUMNS.items())
    assert rows(store.read(FLOWS), "file_name", "sttl") == [("typed.csv", 64)]


def test_incremental_load_is_exactly_once_across_restarts(spark, tmp_path, monkeypatch):
    in_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    write_capture(in_dir / "first.csv", [ATTACK_LINE, NORMAL_LINE])
    load_new_captures(spark, str(in_dir), out_dir)

    write_capture(in_dir / "second.csv", [ATTACK_LINE, ATTACK_LINE])
    write_capture(in_dir / "spoilt.csv", [ATTACK_LINE, BAD_VALUE_LINE])
    write_capture(in_dir / "blank.csv", [b"  "])
    files_read = []
    original_read = flow_ingest.read_lines
    monkeypatch.setattr(
        flow_ingest,
        "read_lines",
        lambda *args: files_read.extend(args[2]) or original_read(*args),
    )
    with stop_before_publishing(after=1), pytest.raises(SimulatedCrash):
        load_new_captures(spark, str(in_dir), out_dir, captures_per_step=1)
    store = load_new_captures(spark, str(in_dir), out_dir)

    assert "first.csv" not in files_read and len(files_read) == 4
    assert sorted_rows(reconcile_load_log(store)) == [
        ("blank.csv", "loaded", 0, 0, 0, 0),
        ("first.csv", "loaded", 2, 0, 2, 1),
        ("second.csv", "loaded", 2, 0, 2, 2),
        ("spoilt.csv", "rejected", 2, 1, 0, 0),
    ]
    assert load_new_captures(spark, str(in_dir), out_dir) == store


def test_malformed_lines_are_quarantined_byte_for_byte(spark, tmp_path):
    lines = [
        (index, "x.csv", line)
        for index, line in enumerate(
            [NORMAL_LINE, BAD_VALUE_LINE, EXTRA_FIELD_LINE, b""]
        )
    ]
    out_dir = str(tmp_path / "out")
    errors_df = queries.flow_retype_errors(
        spark, write_tables(tmp_path, {"flow_lines": lines}), out_dir
    )
    assert sorted_rows(errors_df.drop("file_name")) == [
        (1, "dur", "2f"),
        (1, "sbytes", " 12.0"),
        (2, "*", None),
    ]
    assert (
        sorted_rows(open_store(spark, out_dir).read("quarantine").drop("errors"))
        == lines[1:3]
    )


def test_intrusion_analysis_publishes_all_reports_on_rerun_after_crash(spark, tmp_path):
    in_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    write_capture(in_dir / "one.csv", [ATTACK_LINE, NORMAL_LINE, NORMAL_LINE])
    with stop_before_publishing(after=1), pytest.raises(SimulatedCrash):
        run_intrusion_analysis(spark, str(in_dir), out_dir)
    assert not open_store(spark, f"{out_dir}/reports").tables

    settings = Settings(
        preview_rows=2, top_rows=1, protocol_flows_over=2, exact_rates=True
    )
    report_store = run_intrusion_analysis(spark, str(in_dir), out_dir, settings)
    assert set(report_store.tables) == {"flow_preview", *REPORT_LAYOUTS}
    assert open_store(spark, f"{out_dir}/cleaned").read(FLOWS).count() == 3
    assert report_store.read("flow_preview").count() == 2
    assert rows(report_store.read("exploited_protocols")) == [
        ("tcp", 3, 1, 33.33, 1.5, 347, None, 1)
    ]
    assert sorted_rows(build_report_index(report_store).drop("second_key")) == [
        ("attack_distribution", "Normal", 1, 2, None),
        ("attack_distribution", "Probe", 2, 1, None),
        ("attacks_by_hour", "1", 2, 1, 1),
        ("attacks_by_hour", "2", 1, 2, 0),
        ("exploited_protocols", "tcp", 1, 3, 1),
        ("protocol_durations", "tcp", 1, 3, 1),
        ("small_payload_attacks", "a", None, 1, None),
        ("suspicious_sources", "a", 1, 1, 1),
        ("top_attack_types", "Probe", 1, 1, None),
        ("top_senders", "b", 1, 2, 0),
    ]
