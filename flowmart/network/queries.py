"""Query entry points that run the network analyses on a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from flowmart.network import (
    blocklists,
    breakdowns,
    cleaning,
    detections,
    hosts,
    reports,
    sketches,
)
from flowmart.operators.columns import profile_columns
from flowmart.sources.store import open_store
from flowmart.sources.tables import read_flows, read_table
from flowmart.sources.workspace import make_unique_path


def fill_null_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a new snapshot of the flow table with null categories set to 'Normal'."""
    store = open_store(spark, target or make_unique_path(spark, "flows"))
    filled = cleaning.fill_category(read_flows(spark, data_dir))
    return store.publish({"network_traffic": filled}).read("network_traffic")


def flow_retype_errors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine archived capture lines that fail cleaning and return one row per invalid value."""
    store = open_store(spark, target or make_unique_path(spark, "quarantine"))
    bad_lines = cleaning.find_bad_lines(read_table(spark, data_dir, "flow_lines"))
    quarantine = store.publish({"quarantine": bad_lines}).read("quarantine")
    return quarantine.select("*", inline("errors")).select(
        "line_id", "column_name", "file_name", "raw_value"
    )


def flow_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and value range for each of the 49 flow columns."""
    return profile_columns(read_flows(spark, data_dir))


def flow_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary cleaned flows."""
    return reports.flow_preview(read_flows(spark, data_dir))


def attack_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of flows, mean duration and mean bytes per traffic category."""
    return reports.attack_distribution(read_flows(spark, data_dir))


def top_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 attack categories by flow count."""
    return reports.top_attack_types(read_flows(spark, data_dir))


def attacks_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows and attacks per hour of the day."""
    return reports.attacks_by_hour(read_flows(spark, data_dir))


def suspicious_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sources by attack count."""
    return reports.suspicious_sources(read_flows(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sources by bytes sent."""
    return reports.top_senders(read_flows(spark, data_dir))


def small_payload_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's attack flows that sent fewer than 100 bytes."""
    return reports.small_payload_attacks(read_flows(spark, data_dir))


def targeted_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 attacked destinations by distinct source count."""
    return reports.targeted_hosts(read_flows(spark, data_dir))


def targeted_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (destination port, protocol) pairs by flow count."""
    return reports.targeted_ports(read_flows(spark, data_dir))


def exploited_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 protocols by flow count."""
    return reports.exploited_protocols(read_flows(spark, data_dir))


def risky_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 services by attack rate, excluding low-volume services."""
    return reports.risky_services(read_flows(spark, data_dir))


def protocol_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 protocols by mean duration, excluding low-volume protocols."""
    return reports.protocol_durations(read_flows(spark, data_dir))


def true_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attack rate for each hour, host, port, protocol and service."""
    return breakdowns.true_attack_rates(read_flows(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day, protocol, service and category, with subtotals."""
    return breakdowns.traffic_rollup(read_flows(spark, data_dir))


def subnet_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between each pair of /24 subnets."""
    return breakdowns.subnet_traffic_matrix(read_flows(spark, data_dir))


def top_ports_per_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most targeted ports per attack category."""
    return breakdowns.top_ports_per_attack_type(read_flows(spark, data_dir))


def label_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flows whose label is invalid or inconsistent with their category."""
    return breakdowns.label_category_conflicts(read_flows(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature between attacks and normal traffic."""
    return breakdowns.feature_correlations(read_flows(spark, data_dir))


def scan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that probe ten or more ports or hosts within ten minutes."""
    return detections.detect_scans(read_flows(spark, data_dir))


def beacon_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that contact the same destination and port at regular intervals."""
    return detections.detect_beacons(read_flows(spark, data_dir))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's attacks using a 30-minute inactivity gap."""
    return detections.attack_episodes(read_flows(spark, data_dir))


def attack_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that were attacked and then attacked a third host within an hour."""
    return detections.attack_pivots(read_flows(spark, data_dir))


def peak_concurrent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent connections per destination."""
    return detections.peak_concurrent_flows(read_flows(spark, data_dir))


def source_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a source's volume spiked to five times its mean over the previous week."""
    return detections.source_volume_spikes(read_flows(spark, data_dir))


def new_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-seen destinations per source for each day after the first."""
    return detections.new_contacts(read_flows(spark, data_dir))


def attack_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into incidents by connected component of the attack graph."""
    return hosts.attack_components(read_flows(spark, data_dir))


def attack_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable from the top 20 attack sources along time-ordered attack paths."""
    return hosts.attack_spread(read_flows(spark, data_dir))


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's centrality in the traffic graph."""
    return hosts.host_rank(read_flows(spark, data_dir))


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 of duration and bytes per protocol."""
    return sketches.approx_flow_quantiles(read_flows(spark, data_dir))


def heavy_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host pairs that account for roughly 0.1% or more of all flows."""
    return sketches.heavy_host_pairs(read_flows(spark, data_dir))


def approx_unique_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily source sketches and use them to estimate distinct sources per destination."""
    store = open_store(spark, target or make_unique_path(spark, "sketches"))
    published = store.publish(
        {"daily_sources": sketches.daily_source_sketches(read_flows(spark, data_dir))}
    )
    return sketches.approx_unique_sources(published.read("daily_sources"))


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily blocklist of the top 20 previously seen attack sources."""
    return blocklists.blocklist_backtest(read_flows(spark, data_dir))
