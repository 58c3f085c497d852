"""Time-based intrusion detection: scans, beaconing, attack episodes, pivoting, concurrency peaks and volume spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from flowmart.functions.flows import attack_count, category, is_attack
from flowmart.functions.logic import present
from flowmart.functions.numbers import null_to_zero, total
from flowmart.functions.text import join_distinct
from flowmart.functions.times import HOUR, period, period_start, utc_day
from flowmart.operators.ordered import (
    BLOCK_COLUMN,
    preceding_blocks_window,
    assign_range_blocks,
    with_running_aggregates,
    block_window,
)
from flowmart.operators.relational import lookup_join, tiled_join, without_small_groups
from flowmart.sources.workspace import materialize

CHANNEL_KEY = ("srcip", "dstip", "dsport")
_ROUTE_KEY = ("pivot", "target", "slice")


def detect_scans(
    flows: DataFrame, window_seconds: int = 600, min_spread: int = 10
) -> DataFrame:
    """Detect sources that probe many ports on one host, or one port on many hosts, within a tumbling window."""
    window_start = period_start(col("stime"), window_seconds)
    windowed_flows = flows.filter(present(*CHANNEL_KEY, "stime")).withColumn(
        "window_start", window_start
    )
    probes = (
        windowed_flows.groupBy(*CHANNEL_KEY, "window_start")
        .agg(count("*").alias("flows"), attack_count().alias("attacks"))
        .transform(
            without_small_groups, windowed_flows, ["srcip", "window_start"], min_spread
        )
    )
    return (
        probes.withColumnsRenamed({"dstip": "ports", "dsport": "hosts"})
        .unpivot(
            ["srcip", "window_start", "flows", "attacks"],
            ["ports", "hosts"],
            "scan_type",
            "target",
        )
        .groupBy("scan_type", "srcip", "target", "window_start")
        .agg(
            count("*").alias("spread"),
            F.sum("flows").alias("flows"),
            F.sum("attacks").alias("attacks"),
        )
        .filter(col("spread") >= min_spread)
    )


def detect_beacons(
    flows: DataFrame, min_contacts: int = 8, max_jitter: float = 0.1
) -> DataFrame:
    """Detect sources that contact one destination and port at regular intervals, as in malware C2 beaconing.

    Intervals are regular if their sample standard deviation is at most `max_jitter` times their mean.
    Squared gaps are summed within each block, and the gaps across block boundaries are added afterwards.
    """
    valid_flows = flows.filter(present(*CHANNEL_KEY, "stime"))
    contacts = (
        valid_flows.groupBy(*CHANNEL_KEY, "stime")
        .agg(attack_count().alias("attacks"))
        .transform(without_small_groups, valid_flows, CHANNEL_KEY, min_contacts)
    )
    gap = col("gap")
    block_stats = (
        assign_range_blocks(contacts, CHANNEL_KEY, ["stime"])
        .withColumn(
            "gap",
            col("stime") - lag("stime").over(block_window(CHANNEL_KEY, ["stime"])),
        )
        .groupBy(BLOCK_COLUMN, *CHANNEL_KEY)
        .agg(
            count("*").alias("contacts"),
            F.min("stime").alias("first_stime"),
            F.max("stime").alias("last_stime"),
            total(gap * gap).alias("squares"),
            F.sum("attacks").alias("attacks"),
        )
    )
    gap_count = F.sum("contacts") - 1
    mean_gap = try_divide(F.max("last_stime") - F.min("first_stime"), gap_count)
    variance = try_divide(
        F.sum("squares") + total(gap * gap) - gap_count * mean_gap * mean_gap,
        gap_count - 1,
    )
    return (
        block_stats.withColumn(
            "gap",
            col("first_stime")
            - F.max("last_stime").over(preceding_blocks_window(CHANNEL_KEY)),
        )
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.sum("contacts").alias("contacts"),
            mean_gap.alias("mean_gap"),
            F.min("first_stime").alias("first_stime"),
            F.max("last_stime").alias("last_stime"),
            (F.sum("attacks") > 0).alias("has_attack"),
            variance.alias("variance"),
        )
        .filter(
            (col("contacts") >= min_contacts)
            & (col("variance") <= (max_jitter * col("mean_gap")) ** 2)
        )
        .drop("variance")
    )


def attack_episodes(flows: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each source's attacks into episodes separated by more than `gap_seconds` of inactivity.

    Attacks in the same time slice of `gap_seconds` always belong to the same episode, so the window
    that numbers episodes needs only one row per source and slice, regardless of flow volume.
    """
    attacks = flows.filter(is_attack() & present("srcip", "stime")).select(
        "srcip",
        "dstip",
        "stime",
        "sbytes",
        category(),
        period(col("stime"), gap_seconds).alias("slice"),
    )
    source_window = Window.partitionBy("srcip").orderBy("slice")
    episodes = (
        attacks.groupBy("srcip", "slice")
        .agg(F.min("stime").alias("first"), F.max("stime").alias("last"))
        .withColumn("quiet", col("first") - lag("last").over(source_window))
        .withColumn(
            "episode",
            (count_if(col("quiet") > gap_seconds).over(source_window) + 1).cast("int"),
        )
    )
    activity = attacks.groupBy("srcip", "slice", "dstip", "attack_cat").agg(
        count("*").alias("flows"), total("sbytes").alias("bytes_sent")
    )
    return (
        lookup_join(activity, episodes, ["srcip", "slice"])
        .groupBy("srcip", "episode")
        .agg(
            F.min("first").alias("first_stime"),
            F.max("last").alias("last_stime"),
            F.sum("flows").alias("flows"),
            count_distinct("dstip").alias("targets"),
            F.sum("bytes_sent").alias("bytes_sent"),
            join_distinct("attack_cat").alias("attack_types"),
        )
    )


def attack_pivots(
    flows: DataFrame, within_seconds: int = HOUR, tile_rows: int = 256
) -> DataFrame:
    """Detect lateral movement: hosts (`pivot`) that attack a third host (`target`) soon after an attack from `origin`.

    To avoid a flow-level self-join, each origin is joined to one summary row per target and time slice:
    the time span of the pivot's flows to that target. Most spans fall entirely inside or outside the
    pivot's exposure window for that origin, so individual flows are looked up only for partial overlaps.
    For skewed pivots, the join is split into tiles of about `tile_rows` rows per side.
    """
    attacks = flows.filter(
        is_attack() & present("stime") & (col("srcip") != col("dstip"))
    ).select(
        "srcip", "dstip", "stime", period(col("stime"), within_seconds).alias("slice")
    )
    attacks = materialize(
        attacks.groupBy(attacks.columns).agg(count("*").alias("flows"))
    )
    outbound = attacks.withColumnsRenamed({"srcip": "pivot", "dstip": "target"})
    spans = outbound.groupBy(*_ROUTE_KEY).agg(
        F.sum("flows").alias("span_flows"),
        F.min("stime").alias("span_start"),
        F.max("stime").alias("span_end"),
    )
    is_exposure_start, boundary, span_start, span_end = map(
        col, ("opens", "stime", "span_start", "span_end")
    )
    boundaries = _exposure_boundaries(attacks, within_seconds)
    candidates = tiled_join(
        boundaries, spans, ["pivot", "slice"], ("origin", "target"), tile_rows
    )
    candidates = candidates.filter(col("origin") != col("target"))
    contained = candidates.filter(
        when(is_exposure_start, span_start > boundary).otherwise(span_end <= boundary)
    )
    trimmed = _trim_spans(
        materialize(
            candidates.filter((span_start <= boundary) & (boundary < span_end))
        ),
        outbound,
    )
    return (
        contained.unionByName(trimmed)
        .groupBy("origin", "pivot", "target")
        .agg(
            F.sum("span_flows").alias("onward_flows"),
            F.min(span_start).alias("first_onward_stime"),
        )
    )


def peak_concurrent_flows(flows: DataFrame) -> DataFrame:
    """Return each destination's peak number of concurrent connections and when it was first reached.

    A flow is open from `stime` to `ltime`, inclusive. A local peak is computed for each block of a
    destination's timeline, then offset by the connections still open from preceding blocks.
    """

    def build_event(time_column: str, opened: int, closed: int) -> Column:
        return struct(
            col(time_column).alias("time"),
            lit(opened).alias("opened"),
            lit(closed).alias("closed"),
        )

    events = (
        flows.filter(present("dstip") & (col("ltime") >= col("stime")))
        .select(
            "dstip",
            inline(array(build_event("stime", 1, 0), build_event("ltime", 0, 1))),
        )
        .groupBy("dstip", "time")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    net_change = F.sum(col("opened") - col("closed"))
    peak_time = min_by("time", struct(-col("open"), "time"))
    block_stats = (
        assign_range_blocks(events, ["dstip"], ["time"])
        .withColumn(
            "open", net_change.over(block_window(["dstip"], ["time"])) + col("closed")
        )
        .groupBy(BLOCK_COLUMN, "dstip")
        .agg(
            F.sum("opened").alias("flows"),
            net_change.alias("net"),
            F.max("open").alias("open"),
            peak_time.alias("time"),
        )
    )
    return (
        block_stats.withColumn(
            "open",
            col("open")
            + null_to_zero(F.sum("net").over(preceding_blocks_window(["dstip"]))),
        )
        .groupBy("dstip")
        .agg(
            F.sum("flows").alias("flows"),
            F.max("open").alias("peak_open"),
            peak_time.alias("peak_stime"),
        )
    )


def source_volume_spikes(
    flows: DataFrame, factor: float = 5, lookback_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Find days when a source sent over `factor` times its mean bytes per active day in the lookback window."""
    daily = (
        flows.filter(present("srcip", "stime"))
        .groupBy("srcip", utc_day(col("stime")).alias("day"))
        .agg(total("sbytes").alias("bytes_sent"))
    )
    lookback = (
        Window.partitionBy("srcip")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_days = col("baseline_days")
    earlier_bytes = col("earlier_bytes")
    return (
        daily.withColumns(
            {
                "baseline_days": count("*").over(lookback).cast("int"),
                "earlier_bytes": F.sum("bytes_sent").over(lookback),
            }
        )
        .filter(
            (baseline_days >= min_days)
            & (col("bytes_sent") * baseline_days > factor * earlier_bytes)
        )
        .select(
            "srcip",
            "day",
            "bytes_sent",
            baseline_days,
            (earlier_bytes / baseline_days).alias("baseline_bytes"),
        )
    )


def new_contacts(flows: DataFrame) -> DataFrame:
    """Count first-seen destinations per source and UTC day, excluding each source's first day.

    A sudden increase suggests reconnaissance. `known_before` counts the destinations contacted on prior days.
    """
    prior_window = (
        Window.partitionBy("srcip")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flows.filter(present("srcip", "dstip", "stime"))
        .groupBy("srcip", "dstip")
        .agg(utc_day(F.min("stime")).alias("day"))
        .groupBy("srcip", "day")
        .agg(count("*").alias("new_destinations"))
        .withColumn("known_before", F.sum("new_destinations").over(prior_window))
        .filter(present("known_before"))
    )


def _exposure_boundaries(attacks: DataFrame, within_seconds: int) -> DataFrame:
    """Return the start and end times of a pivot's exposure to an origin, at most two per time slice.

    An attack exposes its victim for the length of one slice. Within a slice, exposure therefore runs
    from the slice start until the previous slice's last attack expires (`opens` is false), and from the
    first new attack to the slice end (`opens` is true). If the two intervals touch or overlap, they are
    merged into one that starts at negative infinity.
    """
    is_current_slice = col("ahead") == 0
    first_attack = F.min(when(is_current_slice, col("stime")))
    expires_at = F.max(when(~is_current_slice, col("stime") + within_seconds))
    is_continuous = expires_at >= first_attack
    bounds = (
        attacks.withColumnsRenamed({"srcip": "origin", "dstip": "pivot"})
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy("origin", "pivot", (col("slice") + col("ahead")).alias("slice"))
        .agg(
            when(is_continuous, float("-inf")).otherwise(first_attack).alias("start"),
            when(is_continuous, None).otherwise(expires_at).alias("end"),
        )
    )
    return (
        bounds.unpivot(["origin", "pivot", "slice"], ["start", "end"], "bound", "stime")
        .filter(present("stime"))
        .select(
            "origin",
            "pivot",
            "slice",
            "stime",
            (col("bound") == "start").alias("opens"),
        )
    )


def _trim_spans(overlaps: DataFrame, outbound: DataFrame) -> DataFrame:
    """Recompute `span_flows` and `span_start` for the exposed part of each span that crosses an exposure boundary."""
    route_flows = lookup_join(
        outbound, overlaps.select(*_ROUTE_KEY).distinct(), _ROUTE_KEY, "left_semi"
    )
    # Sort by descending time, with boundaries before flows on ties, so a boundary counts only strictly later flows.
    running_stats = with_running_aggregates(
        overlaps.unionByName(route_flows, allowMissingColumns=True),
        _ROUTE_KEY,
        [desc("stime"), asc_nulls_last("origin")],
        sums={"later_flows": col("flows")},
        minima={"next_stime": when(present("flows"), col("stime"))},
    )
    is_exposure_start = col("opens")
    later_flows = col("later_flows")
    trimmed_columns = {
        "span_flows": when(is_exposure_start, later_flows).otherwise(
            col("span_flows") - later_flows
        ),
        "span_start": when(is_exposure_start, col("next_stime")).otherwise(
            col("span_start")
        ),
    }
    return (
        running_stats.filter(present("origin"))
        .withColumns(trimmed_columns)
        .select(overlaps.columns)
    )
