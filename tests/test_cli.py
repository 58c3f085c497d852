from contextlib import nullcontext

import pytest

from flowmart.cli import main
from flowmart.sources.store import open_store
from flowmart.sources.tables import read_flows
from flowmart.sources.workspace import make_unique_name
from flowmart.streaming.flows import read_ingested_flows
from flowmart.streaming.shop import read_stock_levels
from tests.support import make_capture_line, write_capture


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_lists_shows_and_writes_queries(spark, run, awkward_dir, tmp_path):
    assert "The three customers with the most orders." in run("list")
    assert "total_spent" in run("query", "top_customers", "--data", awkward_dir)
    run("query", "top_customers", "--data", awkward_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    with pytest.raises(SystemExit, match="takes no target"):
        run("query", "top_customers", "--data", awkward_dir, "--target", tmp_path)


def test_capture_commands(spark, run, tmp_path):
    in_dir = tmp_path / "in"
    write_capture(
        in_dir / "good.csv",
        [make_capture_line(srcip=name, sbytes=1, attack_cat="Probe") for name in "abc"],
    )
    # The corrupt value is synthetic test data.
    write_capture(in_dir / "spoilt.csv", [make_capture_line(label="yes")])

    table = f"{make_unique_name('test')}.flows"
    assert "label is no int" in run(
        "ingest-flows",
        "--input",
        in_dir,
        "--table",
        table,
        "--location",
        tmp_path / "a",
    )
    assert "rejected" in run(
        "load-new-captures", "--input", in_dir, "--target", tmp_path / "b"
    )
    assert "load_log" in run("show", "--target", tmp_path / "b")
    assert "spoilt.csv" in run("show", "load_log", "--target", tmp_path / "b")

    assert "Probe" in run(
        "analyse-intrusions",
        "--input",
        in_dir,
        "--output",
        tmp_path / "c",
        "--top-rows",
        2,
    )
    assert open_store(spark, f"{tmp_path}/c/reports").read("top_senders").count() == 2

    run("stream", "flow-ingest", "--input", in_dir, "--target", tmp_path / "d")
    assert read_ingested_flows(spark, str(tmp_path / "d")).count() == 3


def test_report_and_retype_commands_after_incremental_load(spark, run, tmp_path):
    table = f"{make_unique_name('test')}.flows"
    flows_dir = tmp_path / "flows"
    for batch in "ab":
        write_capture(
            tmp_path / "in" / f"{batch}.csv",
            [make_capture_line(srcip=batch, sbytes=1, sttl=64)],
        )
        run(
            "load-new-captures",
            "--input",
            tmp_path / "in",
            "--target",
            flows_dir,
            "--table",
            table,
        )
    run("query", "top_senders", "--data", flows_dir, "--output", tmp_path / "out")
    run("report-intrusions", "--data", flows_dir, "--output", tmp_path / "reports")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
    assert open_store(spark, str(tmp_path / "reports")).read("top_senders").count() == 2

    run(
        "retype-flows",
        "--table",
        table,
        "--location",
        tmp_path / "typed",
        "--all-types",
    )
    assert [row.sttl for row in spark.table(table).collect()] == [64, 64]


def test_updates_and_queries_loaded_shop_in_place(spark, run, awkward_dir, tmp_path):
    def count_products(output_name):
        run(
            "query",
            "stock_status",
            "--data",
            tmp_path / "shop",
            "--output",
            tmp_path / output_name,
        )
        return spark.read.parquet(str(tmp_path / output_name)).count()

    run(
        "load-shop",
        "--data",
        awkward_dir,
        "--location",
        tmp_path / "shop",
        "--prefix",
        make_unique_name("test"),
        "--buckets",
        2,
    )
    count_before = count_products("before")
    batch_args = (
        "--incoming",
        awkward_dir,
        "--batch-time",
        "2025-01-08T00:00Z",
        "--stages",
        "insert_products",
    )
    run("change-shop", "--stored", tmp_path / "shop", *batch_args)
    assert count_products("after") > count_before > 0


def test_shop_commands(spark, run, awkward_dir, tmp_path):
    prefix = make_unique_name("test")
    assert "sales.orders" in run(
        "load-shop",
        "--data",
        awkward_dir,
        "--location",
        tmp_path / "a",
        "--prefix",
        prefix,
    )

    batch_args = (
        "--stored",
        awkward_dir,
        "--incoming",
        awkward_dir,
        "--batch-time",
        "2025-01-08T00:00Z",
    )
    assert "rows_after" in run(
        "change-shop",
        *batch_args,
        "--target",
        tmp_path / "b",
        "--stages",
        "soft_delete",
    )
    report_before = run(
        "report-shop", "--stored", awkward_dir, "--output", tmp_path / "c"
    )
    report_after = run(
        "report-shop",
        "--stored",
        awkward_dir,
        "--output",
        tmp_path / "c",
        "--changes",
        tmp_path / "b",
    )
    assert report_after != report_before

    run("stream", "stock-levels", "--input", awkward_dir, "--target", tmp_path / "d")
    assert not read_stock_levels(spark, str(tmp_path / "d")).isEmpty()


@pytest.mark.parametrize(
    "kind", ["attack_classifier", "attack_type_classifier", "flow_anomaly_scores"]
)
def test_saved_model_scores_new_flows(
    spark, run, awkward_dir, data_dir, tmp_path, kind
):
    run("query", kind, "--data", awkward_dir, "--target", tmp_path / "model")
    score_args = (
        "score-flows",
        "--target",
        tmp_path / "model",
        "--data",
        data_dir,
        "--output",
    )
    run(*score_args, tmp_path / "scores")
    assert (
        spark.read.parquet(str(tmp_path / "scores")).count()
        == read_flows(spark, data_dir).count()
    )

    with (
        nullcontext()
        if kind == "attack_classifier"
        else pytest.raises(SystemExit, match="holds no model")
    ):
        run(*score_args, tmp_path / "reasons", "--explain")
