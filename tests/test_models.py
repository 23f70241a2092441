"""Evaluate the ML models on holdout data. Review comments in these tests are synthetic."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.definitions import get_sql_definition
from ordermill.ml import (
    categories,
    comments,
    delivery,
    features,
    forecast,
    queries,
    recommendations,
)
from ordermill.ml.training import HOLDOUT_START, evaluate_classifier
from ordermill.schemas import MONEY_TOTAL, ORDER_REVIEWS
from ordermill.sources.folder import read_bronze, read_shop
from tests.builders import FRIDAY, bronze, make_df, make_product, review
from tests.compare import rows, settings, query_rows

PURCHASE_COLUMNS = {"customer_unique_id": "string", "product_id": "string"}
PURCHASES_SQL = f"""
    SELECT DISTINCT customer_unique_id, product_id, business_date < DATE '{HOLDOUT_START}'
    FROM ({get_sql_definition("sold_items")}) JOIN shop_customers USING (customer_id)
"""


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("query", "is_sane"),
    [
        (queries.late_delivery_model, "late_probability BETWEEN 0 AND 1"),
        (queries.delivery_estimate_model, "proposed_days >= 0"),
        (queries.category_revenue_forecast, "forecast_revenue BETWEEN 0 AND 1e18"),
        (queries.customer_segments, "segment BETWEEN 0 AND 4"),
        (queries.product_recommendations, "list_rank BETWEEN 1 AND 10"),
        (queries.review_complaint_model, "complaint_probability BETWEEN 0 AND 1"),
        (queries.product_category_suggestions, "suggested_category IS NOT NULL"),
        (queries.review_comment_topics, "topic_share BETWEEN 0 AND 1"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_predictions_are_valid_for_edge_case_rows(spark, odd_dir, query, is_sane):
    assert rows(query(spark, odd_dir).selectExpr(is_sane).distinct()) == [(True,)]


def test_late_delivery_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    predictions = queries.late_delivery_model(spark, large_dir).dropna().toPandas()
    assert area_under_roc(predictions.late_probability, predictions.is_late) >= 0.65
    assert 0.5 <= predictions.late_probability.mean() / predictions.is_late.mean() <= 2


def test_post_checkout_data_does_not_leak_into_delivery_models(
    spark, data_dir, tmp_path
):
    shop = read_shop(spark, data_dir)
    catalog = read_bronze(spark, data_dir).current_catalog()
    post_checkout_cols = [
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    masked = dict.fromkeys(post_checkout_cols, F.lit(None).cast("timestamp_ntz")) | {
        "order_status": F.lit("created")
    }
    full_df = features.build_order_features(shop, catalog)
    checkout_df = features.build_order_features(
        replace(shop, orders=shop.orders.withColumns(masked)), catalog
    )

    path = str(tmp_path / "model")
    delivery.train_lateness(full_df, HOLDOUT_START, path)
    scores = [
        rows(delivery.score_lateness(orders, path).drop("is_late"))
        for orders in (full_df, checkout_df)
    ]
    assert scores[0] == scores[1]
    for train in (delivery.train_lateness, delivery.train_estimate):
        with pytest.raises(ValueError, match="Not known at checkout: actual_days"):
            train(full_df, HOLDOUT_START, path, amounts=["item_count", "actual_days"])


def test_evaluation_ignores_unlabeled_rows_and_returns_null_auc_for_single_class(spark):
    labels = {0.9: True, 0.5: False, 0.4: True, 0.2: False, 1.0: None}
    scored_df = spark.createDataFrame(
        list(labels.items()), "score double, late boolean"
    )
    assert rows(evaluate_classifier(scored_df, "score", "late")) == [
        (4, 0.5, pytest.approx(0.5), 0.75)
    ]
    assert rows(
        evaluate_classifier(scored_df.where("late"), "score", "late"), "area_under_roc"
    ) == [(None,)]


def test_delivery_estimates_have_p90_coverage_and_beat_constant_baseline(
    spark, large_dir
):
    estimates = queries.delivery_estimate_model(spark, large_dir).dropna().toPandas()

    def pinball_loss(predicted_days):
        residuals = estimates.actual_days - predicted_days
        return np.maximum(0.9 * residuals, -0.1 * residuals).mean()

    assert 0.85 <= (estimates.actual_days <= estimates.proposed_days).mean() <= 0.97
    assert pinball_loss(estimates.proposed_days) < min(
        map(pinball_loss, set(estimates.actual_days))
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    report = {
        row[:2]: row[2]
        for row in query_rows(
            large_dir, get_sql_definition("daily_revenue_by_category")
        )
    }
    cutoff = queries.FINAL_FOUR_WEEKS_CUTOFF
    forecasts = rows(queries.category_revenue_forecast(spark, large_dir))
    assert len(forecasts) == 28 * len(
        {category for day, category in report if day <= cutoff}
    )

    model_error = baseline_error = 0
    for day, category, predicted, actual in forecasts:
        assert actual == report.get((day, category), 0)
        same_weekday = cutoff - timedelta(days=(cutoff - day).days % 7)
        model_error += (predicted - float(actual)) ** 2
        baseline_error += float(report.get((same_weekday, category), 0) - actual) ** 2
    assert model_error < baseline_error


def test_forecast_of_constant_revenue_ignores_data_after_cutoff(spark):
    history = [
        (FRIDAY - timedelta(days=days_ago), "steady", 5) for days_ago in range(14)
    ]
    holdout = [
        (FRIDAY + timedelta(days=1), category, 900) for category in ("steady", "new")
    ]
    columns = {
        "business_date": "date",
        "product_category": "string",
        "revenue": MONEY_TOTAL,
    }
    report = make_df(
        spark, columns, [dict(zip(columns, values)) for values in history + holdout]
    )
    forecasts = rows(
        forecast.forecast_revenue(report, FRIDAY, horizon_days=2).drop("business_date")
    )
    assert forecasts == [
        ("steady", pytest.approx(5), 0),
        ("steady", pytest.approx(5), 900),
    ]


def test_segments_are_compact_and_numbered_by_revenue(spark, large_dir):
    customers = queries.customer_segments(spark, large_dir).toPandas()
    revenue = customers.revenue.astype(float).clip(lower=0)
    points = np.column_stack(
        [customers.recency_days, np.log(customers.order_count), np.log1p(revenue)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert ((points - centroids[customers.segment]) ** 2).sum() <= 0.4 * (
        points**2
    ).sum()
    assert (nearest == customers.segment).mean() >= 0.95
    assert (
        centroids[0, 2] == centroids[:, 2].min()
        and centroids[4, 2] == centroids[:, 2].max()
    )


def test_recommendation_hit_rate_beats_bestseller_baseline(spark, large_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for customer, product_id, is_train in query_rows(large_dir, PURCHASES_SQL):
        (train if is_train else holdout)[customer].add(product_id)
    for customer, _, product_id in queries.product_recommendations(
        spark, large_dir
    ).collect():
        recommended[customer].add(product_id)
    buyer_counts = Counter(
        product_id for owned in train.values() for product_id in owned
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    assert recommended.keys() == train.keys()
    model_hits = bestseller_hits = 0
    for customer, owned in train.items():
        assert len(recommended[customer] - owned) == 10
        model_hits += not holdout[customer].isdisjoint(recommended[customer])
        bestseller_hits += not holdout[customer].isdisjoint(
            islice((p for p in bestsellers if p not in owned), 10)
        )
    assert model_hits > bestseller_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(4)
    products = [f"p{index:02}" for index in range(30)]
    histories = {
        f"c{size}": rng.permutation(products)[:size].tolist() for size in range(1, 31)
    }
    purchases = [
        (customer, product)
        for customer, history in histories.items()
        for product in history
    ]
    purchases_df = make_df(
        spark, PURCHASE_COLUMNS, [dict(zip(PURCHASE_COLUMNS, row)) for row in purchases]
    )
    buyer_counts = Counter(p for _, p in purchases)
    anchors = defaultdict(list)
    weights = defaultdict(Counter)
    for customer, product_count, anchor in recommendations.assign_customer_groups(
        purchases_df
    ).collect():
        assert anchor in histories[customer] and product_count == len(
            histories[customer]
        )
        anchors[customer].append(anchor)
        weights[anchor].update(
            {p: 1 / (product_count - 1) for p in histories[customer] if p != anchor}
        )

    def get_top_three(customer):
        def score(product):
            shares = [
                weights[a][product] / (weights[a].total() + recommendations.SHRINKAGE)
                for a in anchors[customer]
            ]
            return round(
                max(shares) + buyer_counts[product] / len(purchases),
                recommendations.SCORE_DIGITS,
            )

        return sorted(
            set(products) - set(histories[customer]),
            key=lambda product: (-score(product), product),
        )[:3]

    result = recommendations.recommend(purchases_df, count=3)
    expected = [
        (customer, *entry)
        for customer in histories
        for entry in enumerate(get_top_three(customer), 1)
    ]
    assert rows(result) == sorted(expected)


def test_high_volume_customer_has_bounded_groups_and_full_purchase_count(spark):
    purchases_df = spark.range(5_000).selectExpr(
        "'heavy' AS customer_unique_id", "string(id) AS product_id"
    )
    groups = rows(recommendations.assign_customer_groups(purchases_df), "owns")
    assert len(groups) <= recommendations.NUM_HASH_FUNCTIONS and set(groups) == {
        (5_000,)
    }


def test_shared_candidate_list_is_distributed_across_tasks(spark, monkeypatch):
    num_customers = 40_000
    captured_dfs = []
    original_stack = recommendations.stack
    purchases_df = spark.range(num_customers).selectExpr(
        "string(id) AS customer_unique_id", "string(id % 5) AS product_id"
    )
    monkeypatch.setattr(
        recommendations,
        "stack",
        lambda dfs: captured_dfs.extend(dfs) or original_stack(dfs),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = rows(recommendations.recommend(purchases_df, count=2))
        (candidates,) = [
            df for df in captured_dfs if df.columns == [*PURCHASE_COLUMNS, "score"]
        ]
        partition_sizes = [
            count
            for _, count in candidates.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 3 * num_customers
        and max(partition_sizes) < sum(partition_sizes) / 3
    )

    top_two = [
        [product for product in "01234" if product != str(owned)][:2]
        for owned in range(5)
    ]
    assert result == sorted(
        (str(i), *entry)
        for i in range(num_customers)
        for entry in enumerate(top_two[i % 5], 1)
    )


def test_complaint_model_meets_auc_threshold(spark, large_dir):
    predictions = queries.review_complaint_model(spark, large_dir).toPandas()
    assert (
        area_under_roc(predictions.complaint_probability, predictions.is_complaint)
        >= 0.85
    )


def test_complaint_scoring_ignores_case_and_does_not_truncate_text(spark, tmp_path):
    def make_labeled_df(texts):
        columns = {
            "order_id": "string",
            "review_comment": "string",
            "answered_on": "date",
            "is_complaint": "boolean",
        }
        return make_df(
            spark,
            columns,
            [
                dict(zip(columns, (key, text, FRIDAY, "ruim" in text)))
                for key, text in texts
            ],
        )

    path = str(tmp_path / "model")
    comments.train_complaint_model(
        make_labeled_df([("", "muito ruim"), ("", "muito bom")] * 20),
        HOLDOUT_START,
        path,
    )
    texts = {
        "plain": "muito ruim",
        "loud": "MUITO Ruim",
        "long": "muito " * 5000 + "ruim",
        "emoji": "\U0001f620",
    }
    scores = dict(
        rows(
            comments.score_complaints(make_labeled_df(texts.items()), path).drop(
                "is_complaint"
            )
        )
    )
    assert scores["plain"] == scores["loud"] == scores["long"] > scores["emoji"] > 0


def test_topics_separate_synthetic_themes_and_retain_all_complaints(spark):
    rng = np.random.default_rng(5)
    themes = {
        "late": "atraso entrega prazo demora correio",
        "broken": "quebrado defeito amassado trincado rasgado",
    }
    complaints = [
        review(f"r{index}", theme, 1, message=" ".join(rng.choice(words.split(), 8)))
        for theme, words in themes.items()
        for index in range(150)
    ]
    edge_cases = [
        review("r", "unique", 2, message="de zzz"),
        review("r", "happy", 5, message="atraso"),
        review("r", "mute", 1),
    ]
    topics_df = comments.assign_complaint_topics(
        make_df(spark, ORDER_REVIEWS.columns, complaints + edge_cases * 2), topics=2
    )
    actual = rows(
        topics_df.groupBy("order_id", F.sort_array(F.split("topic_terms", " "))).count()
    )
    assert actual == [
        *[(theme, sorted(themes[theme].split()), 150) for theme in sorted(themes)],
        ("unique", None, 1),
    ]


def test_all_comments_get_a_topic_with_large_vocabulary(spark):
    word_expr = "concat('w', id % 21000) AS review_comment_message"
    reviews = spark.range(42_000).selectExpr(
        "string(id) AS review_id", "'o' AS order_id", "1 AS review_score", word_expr
    )
    assert rows(
        comments.assign_complaint_topics(reviews, topics=2).agg(
            F.count("*"), F.count("topic")
        )
    ) == [(42_000, 42_000)]


def test_category_suggestions_beat_majority_class_baseline(spark, large_dir):
    suggestions = queries.product_category_suggestions(spark, large_dir).toPandas()
    labeled = suggestions.dropna(subset="known_category")
    assert set(suggestions.suggested_category) <= set(labeled.known_category)
    baseline_errors = len(labeled) - labeled.known_category.value_counts().max()
    assert (
        labeled.suggested_category != labeled.known_category
    ).sum() <= 0.7 * baseline_errors


def test_product_label_does_not_leak_into_its_own_suggestion(spark):
    inliers = [
        make_product(f"p{index}", "luzes", product_weight_g=str(100 + index))
        for index in range(30)
    ]
    catalog = bronze(
        spark,
        catalog=[*inliers, make_product("anvil", "ferro", product_weight_g="90000")],
    ).current_catalog()
    assert rows(
        categories.suggest_categories(catalog).select("suggested_category").distinct()
    ) == [("luzes",)]
