"""Evaluate the models on held-out data using independently computed metrics."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, spark_partition_id

from flowmart.models import (
    anomalies,
    classifiers,
    clusters,
    drift,
    queries,
    recommendations,
)
from flowmart.models.features import FLOW_IDENTITY, FEATURE_COLUMNS
from flowmart.sources.store import open_store
from flowmart.sources.tables import literal_table, read_flows
from tests.support import (
    make_flow,
    make_flow_table,
    in_order,
    rows,
    sorted_rows,
    sql_rows,
    write_tables,
)

TEST_SPLIT_FILTER = "stime >= 1710460800"


def area_under_roc(labels_and_scores):
    scored = pd.DataFrame(
        [row for row in labels_and_scores if row[0] in (0, 1)],
        columns=["label", "score"],
    )
    n_pos = scored.label.sum()
    n_neg = (1 - scored.label).sum()
    return (scored.score.rank()[scored.label == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def reported(spark, target, metric):
    return open_store(spark, str(target)).read("quality").first()[metric]


def assert_one_row_per_test_flow(scored, data_dir):
    sql = f"SELECT {', '.join(FLOW_IDENTITY)}, label FROM network_traffic WHERE {TEST_SPLIT_FILTER}"
    assert sorted_rows(scored, *FLOW_IDENTITY, "label") == in_order(
        sql_rows(data_dir, sql)
    )


def test_attack_classifier_meets_auc_threshold_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    scored = queries.attack_classifier(spark, data_dir, str(tmp_path))
    assert_one_row_per_test_flow(scored, data_dir)
    assert all(
        0 <= score <= 1 and pred == (score >= 0.5)
        for score, pred in rows(scored, "score", "predicted_label")
    )
    auc = area_under_roc(rows(scored, "label", "score"))
    assert auc > 0.9 and reported(spark, tmp_path, "auc") == pytest.approx(auc)

    saved_model = open_store(spark, str(tmp_path)).read("model")
    rescored = classifiers.score_flows(
        saved_model, read_flows(spark, data_dir).where(TEST_SPLIT_FILTER)
    )
    assert sorted_rows(rescored, *scored.columns) == sorted_rows(scored)


def test_type_classifier_meets_accuracy_threshold(spark, data_dir, tmp_path):
    predicted = rows(
        queries.attack_type_classifier(spark, data_dir, str(tmp_path)),
        "attack_type",
        "predicted_type",
    )
    assert len(predicted) == len(
        sql_rows(
            data_dir,
            f"SELECT 1 FROM network_traffic WHERE label = 1 AND {TEST_SPLIT_FILTER}",
        )
    )
    assert not {None, "", "normal"} & {pred for _, pred in predicted}
    accuracy = np.mean([actual == pred for actual, pred in predicted if actual])
    assert accuracy > 0.7 and reported(spark, tmp_path, "accuracy") == pytest.approx(
        accuracy
    )


def test_type_classifier_handles_many_classes(spark):
    records = [
        make_flow(label=1, attack_cat=f"type {a}/{b}", sbytes=2**a, dbytes=2**b)
        for a in range(11)
        for b in range(11)
    ]
    flows = make_flow_table(spark, records)
    predicted = classifiers.predict_types(
        classifiers.train_type_classifier(flows), flows
    )
    assert all(
        actual == pred
        for actual, pred in rows(predicted, "attack_cat", "predicted_type")
    )


def test_anomaly_scores_meet_auc_threshold(spark, data_dir, tmp_path):
    scored = queries.flow_anomaly_scores(spark, data_dir, str(tmp_path))
    assert_one_row_per_test_flow(scored, data_dir)
    auc = area_under_roc(rows(scored, "label", "anomaly_score"))
    assert auc > 0.9 and reported(spark, tmp_path, "auc") == pytest.approx(auc)


@pytest.fixture(scope="module")
def told_apart_by_ttl(spark):
    return make_flow_table(
        spark,
        [
            make_flow(
                label=label,
                attack_cat="Probe",
                sttl=254 if label else 64,
                proto="tcp",
                sbytes=10**exponent,
            )
            for label in (0, 0, 0, 1)
            for exponent in range(6)
        ],
    )


@pytest.fixture(scope="module")
def unfamiliar(spark):
    outlier = make_flow(
        proto="new",
        sport="0x1f",
        sbytes=-5,
        dur=float("nan"),
        sload=float("inf"),
        dload=1e-300,
    )
    return make_flow_table(spark, [make_flow(), outlier, outlier])


def test_flows_with_null_or_unseen_values_are_scored(told_apart_by_ttl, unfamiliar):
    model = classifiers.train_attack_classifier(told_apart_by_ttl)
    profile = anomalies.learn_normal_profile(told_apart_by_ttl)
    for scores in (
        rows(classifiers.score_flows(model, unfamiliar), "score"),
        rows(
            anomalies.score_anomalies(profile, unfamiliar, ["proto"]), "anomaly_score"
        ),
    ):
        assert (
            len(scores) == 3
            and len(set(scores)) <= 2
            and all(math.isfinite(score) for (score,) in scores)
        )
    predicted = classifiers.predict_types(
        classifiers.train_type_classifier(told_apart_by_ttl), unfamiliar
    )
    assert rows(predicted, "predicted_type") == [("probe",)] * 3


@pytest.mark.parametrize("kept", ["label IS NULL", "label = 0"])
def test_models_trained_without_attacks_predict_no_attacks(
    told_apart_by_ttl, unfamiliar, caplog, kept
):
    flows = told_apart_by_ttl.where(kept)
    scored = classifiers.score_flows(
        classifiers.train_attack_classifier(flows), unfamiliar
    )
    predicted = classifiers.predict_types(
        classifiers.train_type_classifier(flows), scored
    )
    assert (
        rows(predicted, "score", "predicted_label", "predicted_type")
        == [(0.0, 0, None)] * 3
    )
    assert "no labelled flows" in caplog.text


def test_explanations_rank_predictive_feature_first(told_apart_by_ttl):
    model = classifiers.train_attack_classifier(told_apart_by_ttl)
    explained = classifiers.explain_flagged_flows(model, told_apart_by_ttl)
    assert (
        rows(explained.where("position = 1"), "measure", "value")
        == [("sttl", "254")] * 6
    )
    assert explained.where("position > 1 AND abs(contribution) > 0.01").isEmpty()


def test_feature_contributions_sum_to_log_odds(spark, data_dir):
    flows = (
        read_flows(spark, data_dir)
        .dropna(subset=FEATURE_COLUMNS)
        .dropDuplicates(list(FLOW_IDENTITY))
    )
    explained = classifiers.explain_flagged_flows(
        classifiers.train_attack_classifier(flows), flows, k=len(FEATURE_COLUMNS)
    )
    residual = log(col("score") / (1 - col("score"))) - F.sum("contribution")
    baselines = rows(
        explained.groupBy(*FLOW_IDENTITY, "score").agg(residual.alias("baseline")),
        "baseline",
    )
    assert len(baselines) > 100 and np.ptp(baselines) < 1e-6


def test_every_flagged_flow_gets_three_explanations(
    spark, data_dir, tmp_path, monkeypatch
):
    explained = queries.attack_score_explanations(spark, data_dir)
    flagged = queries.attack_classifier(spark, data_dir, str(tmp_path)).where(
        "predicted_label = 1"
    )
    assert sorted_rows(explained, *FLOW_IDENTITY) == in_order(
        3 * rows(flagged, *FLOW_IDENTITY)
    )

    monkeypatch.delattr(classifiers, "train_attack_classifier")
    from_saved_model = queries.attack_score_explanations(spark, data_dir, str(tmp_path))
    assert sorted_rows(from_saved_model, *FLOW_IDENTITY, "measure") == sorted_rows(
        explained, *FLOW_IDENTITY, "measure"
    )


def test_drift_is_detected_only_in_shifted_features(spark):
    reference = make_flow_table(
        spark,
        [make_flow(sbytes=size, proto="tcp", sttl=64) for size in [1] * 3 + [1000]],
    )
    current = make_flow_table(
        spark,
        [
            make_flow(sbytes=size, proto="udp", sttl=65)
            for size in [1, 1000, 1000, None]
        ],
    )
    drift_scores = rows(drift.measure_drift(reference, current))
    assert drift_scores[:2] == [("proto", 1.0), ("sbytes", 0.5)]
    assert sorted(drift_scores[2:]) == [
        (name, 0.0) for name in sorted(set(FEATURE_COLUMNS) - {"proto", "sbytes"})
    ]


def test_sample_traffic_has_low_drift(spark, data_dir):
    drift_scores = dict(rows(queries.measure_drift(spark, data_dir)))
    assert (
        drift_scores.keys() == set(FEATURE_COLUMNS)
        and 0 < max(drift_scores.values()) < 0.2
    )


@pytest.mark.parametrize("tables", ["data_dir", "large_data_dir"])
def test_source_clusters_have_low_within_cluster_variance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sources = sorted_rows(queries.source_behaviour_clusters(spark, folder))
    sql = """
        SELECT srcip, count(*), count(DISTINCT dstip), count(DISTINCT dsport),
               coalesce(sum(sbytes), 0), coalesce(sum(dbytes), 0)
        FROM network_traffic WHERE srcip IS NOT NULL GROUP BY srcip ORDER BY srcip
    """
    assert [source[:-1] for source in sources] == sql_rows(folder, sql)

    points, labels = np.log1p([source[1:-1] for source in sources]), np.array(
        [source[-1] for source in sources]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(6)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) > 0.98
    assert np.choose(labels, distances).sum() < 0.3 * (points**2).sum()


def test_fewer_distinct_sources_than_clusters(spark):
    flows = make_flow_table(
        spark,
        [
            make_flow(srcip="a", sbytes=-4),
            make_flow(srcip="b"),
            make_flow(srcip="c", sbytes=9),
            make_flow(),
        ],
    )
    cluster_by_source = dict(
        rows(clusters.source_behaviour_clusters(flows), "srcip", "cluster")
    )
    assert cluster_by_source["a"] == cluster_by_source["b"] != cluster_by_source["c"]


def test_recommendations_outperform_popularity_baseline(
    spark, large_data_dir, tmp_path
):
    sql = """
        SELECT customer_id, product_id, min(order_date) < '2024-10-01'
        FROM order_items JOIN shop_orders ON id = order_id
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id, product_id
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_history in sql_rows(large_data_dir, sql):
        (history if is_history else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    top_products = defaultdict(list)
    recommended = queries.product_recommendations(spark, large_data_dir, str(tmp_path))
    for customer, position, product in sorted_rows(recommended):
        top_products[customer].append(product)
        assert (
            position == len(top_products[customer])
            and product in buyer_counts
            and product not in history[customer]
        )
    assert top_products.keys() == history.keys() and all(
        len(set(products)) == 10 for products in top_products.values()
    )

    def hit_rate(recommend):
        return np.mean(
            [
                bool(holdout[customer] & set(recommend(customer)))
                for customer in holdout.keys() & history.keys()
            ]
        )

    baseline = hit_rate(
        lambda customer: [
            product for product in best_sellers if product not in history[customer]
        ][:10]
    )
    assert hit_rate(top_products.get) > 1.3 * baseline
    assert reported(spark, tmp_path, "hit_rate") == pytest.approx(
        hit_rate(top_products.get)
    )


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    purchases = {1: range(12), 2: range(10), 3: [99]}
    records = [
        (customer, product, 0)
        for customer, products in purchases.items()
        for product in products
    ]
    history = literal_table(
        spark, records, "customer_id int, product_id int, bought_at int"
    )
    assert sorted_rows(
        recommendations.recommend(history), "customer_id", "product_id"
    ) == [
        (1, 99),
        *((2, product) for product in (10, 11, 99)),
        *((3, product) for product in range(10)),
    ]


@pytest.fixture
def fitted_tasks(monkeypatch):
    """Record the number of training rows per partition for each LogisticRegression.fit call."""
    partition_sizes = []
    original_fit = classifiers.LogisticRegression.fit

    def record_and_fit(estimator, train_df):
        partition_sizes.append(
            list(Counter(rows(train_df, spark_partition_id())).values())
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(classifiers.LogisticRegression, "fit", record_and_fit)
    return partition_sizes


@pytest.mark.parametrize(
    "train", [classifiers.train_attack_classifier, classifiers.train_type_classifier]
)
def test_training_bounds_partition_size_with_duplicate_flows(
    spark, fitted_tasks, monkeypatch, train
):
    records = [
        make_flow(label=0, sttl=4),
        make_flow(label=1, attack_cat="probe", sttl=64),
        make_flow(label=1, attack_cat="worm"),
    ]
    flows = make_flow_table(spark, records * 400).coalesce(1)
    single_partition_model = train(flows).collect()
    monkeypatch.setattr(classifiers, "FLOWS_PER_TASK", 100, raising=False)
    multi_partition_model = train(flows).collect()

    assert sum(fitted_tasks[1]) == sum(fitted_tasks[0]) and max(fitted_tasks[1]) < 150
    for actual, expected in zip(
        multi_partition_model, single_partition_model, strict=True
    ):
        assert [actual.baseline, *actual.points] == pytest.approx(
            [expected.baseline, *expected.points], abs=1e-6
        )


def test_explanations_are_unchanged_by_repartitioning_training_data(
    spark, fitted_tasks, monkeypatch, tmp_path
):
    train_records = [
        make_flow(stime=0, label=0, sttl=4),
        make_flow(stime=0, label=1, sttl=64),
    ] * 400
    folder = write_tables(
        tmp_path, {"network_traffic": [*train_records, make_flow(stime=2e9, sttl=64)]}
    )

    def get_top_explanation():
        return (
            queries.attack_score_explanations(spark, folder)
            .where("position = 1")
            .first()
        )

    expected = get_top_explanation()
    monkeypatch.setattr(classifiers, "FLOWS_PER_TASK", 100, raising=False)
    actual = get_top_explanation()

    assert sum(fitted_tasks[1]) == len(train_records) and max(fitted_tasks[1]) < 150
    assert (actual.measure, actual.contribution) == (
        "sttl",
        pytest.approx(expected.contribution),
    )
