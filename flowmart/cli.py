"""Run the flow and shop jobs from the command line."""

from __future__ import annotations

import hashlib
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowmart.models import anomalies, classifiers
from flowmart.models.features import FLOW_IDENTITY
from flowmart.network.cleaning import ALL_NUMERIC_COLUMNS, RETYPED_COLUMNS
from flowmart.plans import (
    flow_ingest,
    flow_retype,
    intrusion_analysis,
    shop_changes,
    shop_lifecycle,
    shop_load,
    shop_reports,
)
from flowmart.queries import discover_queries
from flowmart.session import build_session
from flowmart.shop.incoming import read_incoming
from flowmart.shop.schema import read_shop
from flowmart.sources.captures import stream_lines
from flowmart.sources.catalog import register_snapshot_view
from flowmart.sources.store import open_store
from flowmart.sources.tables import (
    CATALOG_PREFIX,
    QUALIFIED_NAMES,
    read_flows,
    read_table,
    stream_table,
)
from flowmart.streaming import flows, shop
from flowmart.streaming.runtime import read_appended


class _StreamingJob(NamedTuple):
    """A streaming job definition. Captures stream from files, the product catalog is static, and other tables stream."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    inputs: tuple[str, ...] = ("network_traffic",)


_STREAMING_JOBS = {
    "flow-ingest": _StreamingJob(
        flows.start_flow_ingest, flows.read_ingested_flows, ("captures",)
    ),
    "flow-dedup": _StreamingJob(flows.start_flow_dedup, read_appended),
    "attack-timeline": _StreamingJob(
        flows.start_attack_timeline, flows.ATTACK_TIMELINE.read
    ),
    "source-totals": _StreamingJob(flows.start_source_totals, flows.read_source_totals),
    "flood-alerts": _StreamingJob(flows.start_flood_alerts, flows.FLOOD_ALERTS.read),
    "attack-replies": _StreamingJob(flows.start_attack_replies, read_appended),
    "stock-levels": _StreamingJob(
        shop.start_stock_levels,
        shop.read_stock_levels,
        ("change_requests", "product_catalog"),
    ),
    "order-demand": _StreamingJob(
        shop.start_order_demand,
        shop.ORDER_DEMAND.read,
        ("new_orders", "new_order_items", "product_catalog"),
    ),
}
_SCORERS = {
    "attack_classifier": classifiers.score_flows,
    "attack_type_classifier": classifiers.predict_types,
    "flow_anomaly_scores": partial(anomalies.score_anomalies, keep=FLOW_IDENTITY),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_func in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query_func).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("flowmart").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(master=args.master), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data folder."""
    query_func = discover_queries()[args.name]
    options = _validate_options(
        query_func, target=args.target, batch_time=args.batch_time
    )
    result = query_func(spark, _resolve_table_source(spark, args.data), **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _ingest_flows(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of captures as a cleaned catalog table, and list the rejected captures."""
    _show(
        flow_ingest.ingest_flows(
            spark, args.input, args.table, args.location, args.types
        ).rejected
    )


def _load_new_captures(spark: SparkSession, args: Namespace) -> None:
    """Append the captures that earlier runs have not loaded."""
    if args.table:
        store = flow_ingest.ingest_and_register_flows(
            spark, args.input, args.table, args.target, args.types
        )
    else:
        store = flow_ingest.load_new_captures(
            spark, args.input, args.target, args.types
        )
    _show(store.read(flow_ingest.LOAD_LOG).groupBy("status").count())


def _analyse_intrusions(spark: SparkSession, args: Namespace) -> None:
    """Clean a folder of captures and write the intrusion reports."""
    reports = intrusion_analysis.run_intrusion_analysis(
        spark, args.input, args.output, _report_settings(args)
    )
    _show(reports.read("attack_distribution").orderBy("position"))


def _report_intrusions(spark: SparkSession, args: Namespace) -> None:
    """Write the intrusion reports from flows that are already loaded."""
    flows_df = read_flows(spark, _resolve_table_source(spark, args.data))
    reports = intrusion_analysis.write_intrusion_reports(
        flows_df, args.output, _report_settings(args)
    )
    _show(reports.read("attack_distribution").orderBy("position"))


def _retype_flows(spark: SparkSession, args: Namespace) -> None:
    """Strictly cast the numeric columns of a catalog table that stores flows as strings."""
    if args.quarantine:
        _show(
            flow_retype.retype_or_quarantine(
                spark, args.table, args.location, args.types
            )
        )
    elif any(
        (
            invalid_counts := flow_retype.retype_table(
                spark, args.table, args.location, args.types
            )
        ).values()
    ):
        raise SystemExit(
            f"{args.table} is unchanged because of bad values: {invalid_counts}"
        )


def _load_shop(spark: SparkSession, args: Namespace) -> None:
    """Create and load the shop's catalog tables, enforcing their constraints."""
    load_result = shop_load.load_shop(
        spark, read_shop(spark, args.data), args.location, args.prefix, args.buckets
    )
    _show(shop_load.compute_load_counts(load_result))


def _change_shop(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of incoming writes and publish the next state of the shop."""
    if not args.target and not shop_load.is_shop_loaded(spark, args.stored):
        raise SystemExit(
            "--target is needed unless --stored is a location of load-shop"
        )
    target = args.target or shop_load.get_changes_folder(args.stored)
    stored = read_shop(spark, _resolve_table_source(spark, args.stored))
    incoming = read_incoming(spark, args.incoming)
    previous_state = shop_changes.read_current_state(open_store(spark, target), stored)
    stages = (
        [shop_changes.STAGES[name] for name in args.stages]
        if args.stages
        else shop_changes.BATCH_STAGES
    )
    store = shop_changes.apply_batch(
        spark, stored, incoming, args.batch_time, target, stages, args.audit
    )
    _show(
        shop_changes.compute_control_totals(
            previous_state, shop_changes.read_current_state(store, stored)
        )
    )


def _report_shop(spark: SparkSession, args: Namespace) -> None:
    """Write the six shop reports."""
    shop = read_shop(spark, _resolve_table_source(spark, args.stored))
    if args.changes:
        shop = shop_changes.read_current_state(open_store(spark, args.changes), shop)
    _show(
        shop_reports.compute_report_totals(
            shop_reports.write_shop_reports(spark, shop, args.output)
        )
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job, and show its output table when it stops."""

    def read_source(name: str) -> DataFrame:
        if name == "captures":
            return stream_lines(spark, args.input)
        return (read_table if name == "product_catalog" else stream_table)(
            spark, args.input, name
        )

    start_query, read_output, inputs = _STREAMING_JOBS[args.job]
    max_lateness = (
        None
        if args.max_lateness_hours is None
        else timedelta(hours=args.max_lateness_hours)
    )
    options = _validate_options(
        start_query, max_lateness=max_lateness, lanes=args.lanes
    )
    start_query(
        *map(read_source, inputs), args.target, args.every, **options
    ).awaitTermination()
    _show(read_output(spark, args.target))


def _score_flows(spark: SparkSession, args: Namespace) -> None:
    """Score the flows in a data folder with the model that a query saved to its target."""
    store = open_store(spark, args.target)
    scorers = (
        {"attack_classifier": classifiers.explain_flagged_flows}
        if args.explain
        else _SCORERS
    )
    if store.label not in scorers:
        raise SystemExit(f"{args.target} holds no model of {' or '.join(scorers)}")
    scorers[store.label](
        store.read("model"), read_flows(spark, _resolve_table_source(spark, args.data))
    ).write.parquet(args.output)


def _show_table(spark: SparkSession, args: Namespace) -> None:
    """Show a published table, or list a target's tables and their folders."""
    store = open_store(spark, args.target, args.version)
    if args.table:
        _show(store.read(args.table))
        return
    print(f"version {store.version}")
    for name in store.tables:
        print(name, *store.folders(name), sep="\n    ")


def _resolve_table_source(spark: SparkSession, source: str) -> str:
    """Register previously loaded tables in the catalog and return their prefix. Return other sources unchanged."""
    if source.startswith(CATALOG_PREFIX):
        return source
    prefix = f"at_{hashlib.sha256(source.encode()).hexdigest()[:12]}_"
    if shop_load.is_shop_loaded(spark, source):
        shop_lifecycle.open_shop(spark, source, prefix)
    elif flow_ingest.FLOWS in (store := open_store(spark, source)):
        register_snapshot_view(
            store, flow_ingest.FLOWS, prefix + QUALIFIED_NAMES["network_traffic"]
        )
    else:
        return source
    return CATALOG_PREFIX + prefix


def _report_settings(args: Namespace) -> intrusion_analysis.Settings:
    names = (setting.name for setting in fields(intrusion_analysis.Settings))
    return intrusion_analysis.Settings(**{name: getattr(args, name) for name in names})


def _validate_options(func: Callable, **options: object) -> dict[str, object]:
    """Return the options that are not None, and exit if `func` does not accept one of them."""
    provided = {name: value for name, value in options.items() if value is not None}
    if unsupported := provided.keys() - inspect.signature(func).parameters.keys():
        raise SystemExit(f"{func.__name__} takes no {', '.join(unsupported)}")
    return provided


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flowmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], **required: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    data_help = "folder of <table>.parquet inputs"
    captures_help = "folder of capture files"
    target_help = "folder in which the job keeps its tables"

    source_help = f"{data_help}, location of an earlier load, or catalog:PREFIX"
    table_help = "name as namespace.table"

    query = add_command("query", _query, data=source_help)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--output", help="new Parquet folder for the result, which is otherwise shown"
    )
    query.add_argument("--target", help=target_help)
    query.add_argument(
        "--batch-time",
        type=datetime.fromisoformat,
        help="ISO time for the rows that a write adds",
    )

    ingest = add_command(
        "ingest-flows",
        _ingest_flows,
        input=captures_help,
        table=table_help,
        location=target_help,
    )
    load_new = add_command(
        "load-new-captures", _load_new_captures, input=captures_help, target=target_help
    )
    load_new.add_argument(
        "--table", help=f"{table_help}, to give all flows loaded so far"
    )
    retype = add_command(
        "retype-flows", _retype_flows, table=table_help, location=target_help
    )
    retype.add_argument(
        "--quarantine",
        action="store_true",
        help="if refused, set the bad rows aside and try again",
    )
    for flow_parser in (ingest, load_new, retype):
        flow_parser.set_defaults(types=RETYPED_COLUMNS)
        flow_parser.add_argument(
            "--all-types",
            action="store_const",
            dest="types",
            const=ALL_NUMERIC_COLUMNS,
            help="type every number",
        )

    for intrusion_parser in (
        add_command(
            "analyse-intrusions",
            _analyse_intrusions,
            input=captures_help,
            output=target_help,
        ),
        add_command(
            "report-intrusions",
            _report_intrusions,
            data=source_help,
            output=target_help,
        ),
    ):
        for setting in fields(intrusion_analysis.Settings):
            kwargs = (
                {"action": "store_true"}
                if isinstance(setting.default, bool)
                else {"type": int, "metavar": "N"}
            )
            intrusion_parser.add_argument(
                f"--{setting.name.replace('_', '-')}",
                default=setting.default,
                help="default: %(default)s",
                **kwargs,
            )

    load = add_command("load-shop", _load_shop, data=data_help, location=target_help)
    load.add_argument(
        "--prefix", default="", help="put before each namespace, such as staging_"
    )
    load.add_argument(
        "--buckets",
        type=int,
        help="bucket new tables by their key, so that joins need no shuffle",
    )

    change = add_command(
        "change-shop", _change_shop, stored=source_help, incoming=data_help
    )
    change.add_argument(
        "--target",
        help=f"{target_help}; by default a loaded shop is changed where it is",
    )
    change.add_argument(
        "--batch-time",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time for new rows",
    )
    change.add_argument(
        "--stages",
        nargs="+",
        choices=shop_changes.STAGES,
        help="in place of the usual sequence",
    )
    change.add_argument(
        "--no-audit",
        dest="audit",
        action="store_false",
        help="check only the rows that are added",
    )

    report = add_command(
        "report-shop", _report_shop, stored=source_help, output=target_help
    )
    report.add_argument(
        "--changes", help="target of change-shop, to report on its latest state"
    )

    stream = add_command(
        "stream",
        _stream,
        input=f"{captures_help} for flow-ingest, otherwise {data_help}",
        target=target_help,
    )
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--every",
        help="such as '30 seconds'; without it, work off what has landed and stop",
    )
    stream.add_argument(
        "--lanes",
        type=int,
        help="spread a busy key over more tasks, at the cost of more state",
    )
    stream.add_argument(
        "--max-lateness-hours",
        type=float,
        help="bound the state, at the cost of later flows",
    )

    score = add_command(
        "score-flows",
        _score_flows,
        target="target of the query",
        data=data_help,
        output="new Parquet folder",
    )
    score.add_argument(
        "--explain",
        action="store_true",
        help="give the measures behind each flagged flow instead",
    )

    show = add_command("show", _show_table, target=target_help)
    show.add_argument("table", nargs="?")
    show.add_argument("--version", type=int, help="default: the latest")
    return parser
