"""End-to-end intrusion analysis: clean the capture files, then write a preview and eleven reports."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from flowmart.network import reports
from flowmart.operators.ordered import with_row_number
from flowmart.operators.relational import ranking_order, union_all
from flowmart.plans.flow_ingest import FLOWS, load_all_captures
from flowmart.sources.store import Snapshot, open_store


@dataclass(frozen=True)
class Settings:
    """Row limits and thresholds for the reports. A group must exceed a threshold to be included."""

    preview_rows: int = 10
    top_attack_types: int = 10
    top_rows: int = 20
    small_payload_bytes: int = 100
    host_attacks_over: int = 5
    port_flows_over: int = 5
    protocol_flows_over: int = 100
    service_flows_over: int = 50
    exact_rates: bool = False


class ReportLayout(NamedTuple):
    """Column names for a report's grouping keys, ranking metric, flow count and attack count."""

    keys: tuple[str, ...]
    ranked_by: str | None
    flows: str
    attacks: str | None = None


REPORT_LAYOUTS = {
    "attack_distribution": ReportLayout(("attack_cat",), "frequency", "frequency"),
    "top_attack_types": ReportLayout(("attack_cat",), "frequency", "frequency"),
    "attacks_by_hour": ReportLayout(
        ("hour_of_day",), "total_traffic", "total_traffic", "attacks"
    ),
    "suspicious_sources": ReportLayout(
        ("srcip",), "attack_connections", "total_connections", "attack_connections"
    ),
    "top_senders": ReportLayout(
        ("srcip",), "total_bytes_sent", "total_connections", "attack_count"
    ),
    "small_payload_attacks": ReportLayout(("srcip",), None, "total_connections"),
    "targeted_hosts": ReportLayout(
        ("dstip",), "unique_attackers", "total_connections", "attack_count"
    ),
    "targeted_ports": ReportLayout(
        ("dsport", "proto"), "connection_count", "connection_count", "attack_count"
    ),
    "exploited_protocols": ReportLayout(
        ("proto",), "total_connections", "total_connections", "attack_count"
    ),
    "risky_services": ReportLayout(
        ("service",), "vulnerability_rate", "usage_count", "attack_count"
    ),
    "protocol_durations": ReportLayout(
        ("proto",), "average_duration", "usage_count", "attack_count"
    ),
}


def run_intrusion_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: Settings = Settings(),
) -> Snapshot:
    """Write the cleaned captures to `<output_folder>/cleaned` and the reports to `<output_folder>/reports`.

    The reports are published atomically. A rerun replaces any previous or partial output.
    """
    flows = load_all_captures(spark, input_folder, f"{output_folder}/cleaned").read(
        FLOWS
    )
    return write_intrusion_reports(flows, f"{output_folder}/reports", settings)


def write_intrusion_reports(
    flows: DataFrame, output_folder: str, settings: Settings = Settings()
) -> Snapshot:
    """Publish the preview and reports. Ranked reports get a `position` column because files do not preserve row order."""
    k, exact = settings.top_rows, settings.exact_rates
    report_dfs = {
        "attack_distribution": reports.attack_distribution(flows),
        "top_attack_types": reports.top_attack_types(flows, settings.top_attack_types),
        "attacks_by_hour": reports.attacks_by_hour(flows, exact),
        "suspicious_sources": reports.suspicious_sources(flows, k, exact),
        "top_senders": reports.top_senders(flows, k),
        "small_payload_attacks": reports.small_payload_attacks(
            flows, settings.small_payload_bytes
        ),
        "targeted_hosts": reports.targeted_hosts(flows, settings.host_attacks_over, k),
        "targeted_ports": reports.targeted_ports(
            flows, settings.port_flows_over, k, exact
        ),
        "exploited_protocols": reports.exploited_protocols(
            flows, settings.protocol_flows_over, k, exact
        ),
        "risky_services": reports.risky_services(
            flows, settings.service_flows_over, k, exact
        ),
        "protocol_durations": reports.protocol_durations(
            flows, settings.protocol_flows_over, k
        ),
    }
    outputs = {
        name: _with_position(name, report_df) for name, report_df in report_dfs.items()
    }
    outputs["flow_preview"] = reports.flow_preview(flows, settings.preview_rows)
    return open_store(flows.sparkSession, output_folder).publish(outputs)


def build_report_index(snapshot: Snapshot) -> DataFrame:
    """Union the eleven published reports into a common schema: group keys, position, flows and attacks."""

    def col_or_null(name: str | None, data_type: str) -> Column:
        return (col(name) if name else lit(None)).cast(data_type)

    return union_all(
        snapshot.read(name).select(
            lit(name).alias("report"),
            col_or_null(layout.keys[0], "string").alias("group_key"),
            col_or_null(
                layout.keys[1] if len(layout.keys) > 1 else None, "string"
            ).alias("second_key"),
            col_or_null("position" if layout.ranked_by else None, "int").alias(
                "position"
            ),
            col_or_null(layout.flows, "bigint").alias("flows"),
            col_or_null(layout.attacks, "bigint").alias("attacks"),
        )
        for name, layout in REPORT_LAYOUTS.items()
    )


def _with_position(name: str, report_df: DataFrame) -> DataFrame:
    layout = REPORT_LAYOUTS[name]
    if layout.ranked_by is None:
        return report_df
    sort_order = ranking_order(layout.ranked_by, layout.keys)
    if name == "attack_distribution":
        ranked_df = with_row_number(report_df, sort_order, "position")
    else:
        # Every other ranked report has a row limit or at most 24 rows, so it fits in a single partition.
        sorted_df = report_df.repartition(1).sortWithinPartitions(sort_order)
        ranked_df = sorted_df.withColumn("position", monotonically_increasing_id() + 1)
    return ranked_df.withColumn("position", col("position").cast("int"))
