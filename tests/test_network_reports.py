"""Edge-case tests for flow reports and detections, with hand-calculated expected values."""

from collections import Counter

from flowmart.network import cleaning, detections, queries, reports
from tests.support import make_flow, make_flow_table, rows, sorted_rows, sql_rows


def two_thirds_attacks(spark):
    common = {
        "srcip": "s",
        "dstip": "d",
        "dsport": "80",
        "proto": "tcp",
        "service": "http",
        "stime": 0.0,
    }
    return make_flow_table(
        spark, [make_flow(label=label, **common) for label in [1, 1, None] * 34]
    )


def collect_attack_rates(flows, **options):
    return [
        rows(reports.attacks_by_hour(flows, **options), "attack_rate_percentage"),
        rows(reports.suspicious_sources(flows, **options), "attack_rate"),
        rows(reports.targeted_ports(flows, **options), "attack_rate"),
        rows(reports.risky_services(flows, **options), "vulnerability_rate"),
        rows(reports.exploited_protocols(flows, **options), "attack_rate"),
    ]


def test_rates_are_truncated_unless_exact_rates_is_set(spark):
    flows = two_thirds_attacks(spark)
    assert collect_attack_rates(flows) == [[(66,)]] * 4 + [[(100,)]]
    assert collect_attack_rates(flows, exact_rates=True) == [[(66.67,)]] * 5
    assert rows(reports.targeted_hosts(flows), "attack_rate") == [(66.67,)]


def test_thresholds_must_be_exceeded(spark):
    flows = two_thirds_attacks(spark)
    flow_reports = (
        reports.targeted_ports,
        reports.exploited_protocols,
        reports.risky_services,
        reports.protocol_durations,
    )
    for report in flow_reports:
        assert [
            report(flows, flows_over=threshold, k=None).count()
            for threshold in (101, 102)
        ] == [1, 0]
    assert [
        reports.targeted_hosts(flows, attacks_over=threshold).count()
        for threshold in (67, 68)
    ] == [1, 0]


def test_targeted_host_source_count_includes_benign_sources(spark):
    records = [make_flow(srcip="a", label=1, attack_cat="Probe")] * 6 + [
        make_flow(srcip="b", label=0),
        make_flow(label=0),
    ]
    assert rows(reports.targeted_hosts(make_flow_table(spark, records))) == [
        (None, 8, 6, 75.0, "Normal, Probe", 2)
    ]


def test_percentages_are_computed_before_limit(spark):
    flows = make_flow_table(
        spark,
        [
            make_flow(attack_cat=name)
            for name in ["b", "b", "a", "a", "", "normal", "Normal", None]
        ],
    )
    assert rows(reports.top_attack_types(flows, k=1)) == [("a", 2, 33.33)]


def test_protocol_durations_sort_nulls_first(spark):
    flows = make_flow_table(
        spark, [make_flow(proto="timed", dur=2.4999998), make_flow(proto="untimed")]
    )
    assert rows(reports.protocol_durations(flows, flows_over=0)) == [
        ("untimed", 1, None, None, None, 0),
        ("timed", 1, 2.5, 3.0, None, 0),
    ]


def test_only_null_categories_are_filled_regardless_of_label(spark):
    flows = make_flow_table(
        spark,
        [
            make_flow(label=1),
            make_flow(label=0, attack_cat=""),
            make_flow(label=2, attack_cat=" Probe"),
        ],
    )
    expected = [("", 0), (" Probe", 2), ("Normal", 1)]
    filled = cleaning.fill_category(flows)
    for result in (filled, cleaning.fill_category(filled), reports.flow_preview(flows)):
        assert sorted_rows(result, "attack_cat", "label") == expected
    assert reports.flow_preview(flows, k=2).count() == 2


def test_preview_returns_ten_input_flows(spark, folder):
    sql = "SELECT coalesce(attack_cat, 'Normal'), label, srcip, dstip, proto, dur, sbytes, dbytes FROM network_traffic"
    preview = Counter(rows(queries.flow_preview(spark, folder)))
    assert preview.total() == 10 and preview <= Counter(sql_rows(folder, sql))


def test_episode_splits_only_when_gap_exceeds_30_minutes(spark):
    flows = make_flow_table(
        spark,
        [
            make_flow(srcip="s", label=1, stime=time)
            for time in (1799.0, 1799.0, 3599.0, 5399.5)
        ],
    )
    episodes = sorted_rows(detections.attack_episodes(flows))
    assert episodes == [
        ("s", 1, 1799, 3599, 3, 0, 0, "Normal"),
        ("s", 2, 5399.5, 5399.5, 1, 0, 0, "Normal"),
    ]


def test_pivot_counts_outbound_flow_once_if_strictly_after_inbound_and_within_one_hour(
    spark,
):
    inbound = [
        make_flow(srcip="origin", dstip="pivot", label=1, stime=time)
        for time in (100.0, 200.0, 5000.0)
    ]
    times = (100.0, 300.0, 300.0, 3800.0, 3800.5, 5000.0, 5001.0)
    outbound = [
        make_flow(srcip="pivot", dstip=host, label=1, stime=time)
        for time in times
        for host in ("target", "origin")
    ]
    pivots = detections.attack_pivots(make_flow_table(spark, inbound + outbound))
    assert rows(pivots) == [("origin", "pivot", "target", 4, 300.0)]


def test_flows_sharing_interval_boundary_are_concurrent(spark):
    intervals = [
        (0.0, 5.0),
        (5.0, 5.0),
        (5.0, 9.0),
        (7.0, 9.0),
        (9.0, 12.0),
        (8.0, 7.0),
    ]
    flows = make_flow_table(
        spark,
        [make_flow(dstip="d", stime=start, ltime=end) for start, end in intervals],
    )
    assert rows(detections.peak_concurrent_flows(flows)) == [("d", 5, 3, 5.0)]


def test_spike_must_exceed_five_times_baseline(spark):
    def make_daily_flows(source, *daily_bytes):
        return [
            make_flow(srcip=source, stime=86400.0 * day, sbytes=size)
            for day, size in enumerate(daily_bytes)
        ]

    flows = make_flow_table(
        spark,
        make_daily_flows("level", 1, 1, 1, 5)
        + make_daily_flows("spike", 1, None, 2, 6)
        + make_daily_flows("new", 1, 1, 99),
    )
    assert rows(detections.source_volume_spikes(flows).drop("day")) == [
        ("spike", 6, 3, 1.0)
    ]
