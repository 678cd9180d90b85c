"""Tests for ML models: holdout accuracy, brute-force comparisons and data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.learning import jobs
from tallyhouse.learning.recommendations import PRIOR_PRODUCTS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    add_row_ids,
    rows_of,
    run_duckdb,
    sample_folder,
    sorted_rows,
    write_tables,
)

ORDER_LINES_SQL = """
    SELECT *, (SELECT max(order_date) FROM order_detail) - order_date AS age
    FROM order_detail JOIN dim_product USING (product_id)"""


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "job",
    [
        jobs.customer_segments,
        jobs.product_recommendations,
        jobs.reorder_prediction,
        jobs.category_demand_forecast,
        jobs.product_category_suggestion,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert rows_of(job(spark, empty)) == []


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_segments_have_low_inertia_and_exact_centroid_distances(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lines = run_duckdb(folder, ORDER_LINES_SQL).to_pandas()
    counts = pd.crosstab(lines.customer_id, lines.product_category_id)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        to_pandas(jobs.customer_segments(spark, folder))
        .set_index("customer_id")
        .sort_index()
    )

    assert actual.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(actual.segment) <= set(range(6))
    centroids = profiles.groupby(actual.segment).transform("mean")
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(profiles - centroids, axis=1), atol=1e-12
    )
    assert (actual.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segments_capture_preferences_for_rare_categories(spark, tmp_path):
    products = [(i, "Tea", "1", i) for i in range(305)]
    lines = [(0, product, "2024-01-01", 1) for product in range(300) for _ in range(21)]
    lines += [
        (customer, 300 + customer % 5, "2024-01-01", 1) for customer in range(1, 101)
    ]
    folder = write_tables(
        tmp_path, dim_product=products, order_detail=add_row_ids(lines)
    )
    actual = to_pandas(jobs.customer_segments(spark, folder))
    assert actual.segment.nunique() == 6 and actual.distance.max() < 1e-9


def test_single_customer_forms_one_segment(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        dim_product=[(1, "Tea", "1", 9)],
        order_detail=[(1, 5, 1, "2024-01-01", 0)],
    )
    assert rows_of(jobs.customer_segments(spark, folder)) == [(5, 1, 0, 0.0)]


def purchase_history(folder):
    """Return training-period products by customer and the holdout (customer, product) pairs."""
    history, holdout = defaultdict(set), set()
    sql = f"SELECT customer_id, product_id, age FROM ({ORDER_LINES_SQL}) WHERE quantity_ordered > 0"
    for customer, product, age_days in rows_of(run_duckdb(folder, sql)):
        if age_days >= 90:
            history[customer].add(product)
        else:
            holdout.add((customer, product))
    return history, holdout


def test_recommendations_outperform_popularity_baseline(spark, sample):
    history, holdout = purchase_history(sample)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in history.items()
        for product in [
            product for product in popular_products if product not in purchased
        ][:10]
    }
    recommendations = {
        (row[0], row[2]) for row in rows_of(jobs.product_recommendations(spark, sample))
    }
    assert len(recommendations) == len(baseline)
    assert len(recommendations & holdout) >= 1.1 * len(baseline & holdout)


@pytest.mark.parametrize("k", [2, 10])
def test_recommendations_match_brute_force_scoring(large_spark, odd, k):
    history, _ = purchase_history(odd)
    categories = {row[0]: row[3] for row in EDGE_CASE_TABLES["dim_product"]}
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    demand = Counter(categories[product] for product in buyer_counts.elements())
    recommendations = sorted_rows(jobs.product_recommendations(large_spark, odd, k))
    for customer, purchased in history.items():
        weights = Counter(categories[product] for product in purchased)
        weights.update(
            {
                category: PRIOR_PRODUCTS * n / demand.total()
                for category, n in demand.items()
            }
        )
        category_probs = {
            category: weight / weights.total() for category, weight in weights.items()
        }
        scores = {
            product: category_probs[categories[product]]
            * buyer_counts[product]
            / demand[categories[product]]
            for product in buyer_counts.keys() - purchased
        }
        actual = [row for row in recommendations if row[0] == customer]
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:k])
        assert [row[1] for row in actual] == list(
            range(1, len({row[2] for row in actual}) + 1)
        )
        assert (
            [row[3] for row in actual]
            == top_scores
            == [scores[row[2]] for row in actual]
        )


def area_under_curve(scores, labels):
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_reorder_probabilities_meet_auc_and_brier_score_thresholds(spark, sample):
    actual = to_pandas(jobs.reorder_prediction(spark, sample))
    recency_auc = area_under_curve(-actual.recency_days, actual.reordered)
    assert area_under_curve(actual.probability, actual.reordered) >= recency_auc - 0.02
    assert (
        (actual.probability - actual.reordered) ** 2
    ).mean() <= 0.7 * actual.reordered.var(ddof=0)


def test_reorder_probabilities_ignore_orders_after_cutoff(spark, tmp_path, odd):
    orders = EDGE_CASE_TABLES["order_detail"]
    cutoff = max(line[3] for line in orders) - timedelta(90)
    history = [line for line in orders if line[3] <= cutoff]
    actual = sorted_rows(jobs.reorder_prediction(spark, odd))
    assert [row[:3] for row in actual] == [
        (
            customer,
            min((cutoff - line[3]).days for line in history if line[1] == customer),
            any(line[1] == customer and line[3] > cutoff for line in orders),
        )
        for customer in sorted({line[1] for line in history})
    ]
    modified_orders = [*history, (-99, 777, 1, cutoff + timedelta(90), 1)]
    rerun_df = jobs.reorder_prediction(
        spark, write_tables(tmp_path, order_detail=modified_orders)
    )
    assert [row[3] for row in sorted_rows(rerun_df)] == pytest.approx(
        [row[3] for row in actual]
    )


def test_training_cutoff_count_is_configurable(spark, odd):
    untrained_df = jobs.reorder_prediction(spark, odd, training_cutoffs=0)
    assert {row[3] for row in rows_of(untrained_df)} == {0.5}


def test_forecast_captures_trend_in_short_history(spark, tmp_path):
    lines = [
        (1, 1, date(2024, 1, 1) + timedelta(day), 100 + 2 * day) for day in range(200)
    ]
    folder = write_tables(
        tmp_path, dim_product=[(1, "Tea", "1", 1)], order_detail=add_row_ids(lines)
    )
    forecast = to_pandas(jobs.category_demand_forecast(spark, folder))
    assert list(forecast.forecast_units) == pytest.approx(
        list(forecast.actual_units), rel=0.15
    )


def test_forecast_outperforms_trailing_four_week_mean(spark):
    folder = sample_folder("sf0.1")
    sql = f"""
        SELECT product_category_id, sum(quantity_ordered) / 28 FROM ({ORDER_LINES_SQL})
        WHERE quantity_ordered > 0 AND age BETWEEN 28 AND 55
        GROUP BY ALL"""
    forecast = to_pandas(jobs.category_demand_forecast(spark, folder))
    trailing_mean = forecast.product_category_id.map(
        dict(rows_of(run_duckdb(folder, sql)))
    ).fillna(0)
    total_abs_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert total_abs_error <= 0.9 * (trailing_mean - forecast.actual_units).abs().sum()


def test_forecast_captures_weekly_seasonality_and_handles_sparse_categories(
    spark, tmp_path
):
    days = [date(2022, 1, 3) + timedelta(offset) for offset in range(728)]
    train_days, horizon = days[:-28], days[-28:]
    lines = [(1, 1, day, 90 if day.weekday() == 4 else 30) for day in train_days]
    lines += [
        (1, 1, horizon[0], 10**9),
        (1, 2, train_days[0], 10**15),
        (1, 3, train_days[-1], 1),
    ]
    lines += [(1, 4, horizon[3], 5), (1, 4, train_days[0], -5), (1, 99, horizon[-1], 0)]
    products = [(i, "Tea", "1", i) for i in (1, 2, 3, 4)]
    folder = write_tables(
        tmp_path, dim_product=products, order_detail=add_row_ids(lines)
    )
    forecast = sorted_rows(jobs.category_demand_forecast(spark, folder))
    assert [row[:2] for row in forecast] == [
        (category, day) for category in (1, 2, 3) for day in horizon
    ]
    assert [row[2] for row in forecast] == [10**9] + [0] * 83
    assert all(0 <= row[3] < 10**15 for row in forecast)
    expected_units = [90 if day.weekday() == 4 else 30 for day in horizon]
    assert [row[3] for row in forecast[:28]] == pytest.approx(expected_units, rel=0.05)


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.5), ("sf0.1", 0.75)])
def test_category_suggestions_meet_accuracy_threshold(spark, scale, accuracy):
    actual = rows_of(jobs.product_category_suggestion(spark, sample_folder(scale)))
    assert (
        np.mean([row[1] == row[2] for row in actual if row[1] is not None]) >= accuracy
    )


def test_category_suggestions_have_no_label_leakage(spark, tmp_path):
    examples = [(f"{brand} Tea", 1) for brand in "abcdefgh"] + [
        (f"{n} Jam", 2) for n in range(5)
    ]
    examples += [("Plum JAM", 99), (" plum jam\t", 99), ("", 99)]
    suggestions = []
    for label in (1, 2, 3):
        products = add_row_ids(
            (name, "1", category) for name, category in [*examples, ("Zzz", label)]
        )
        categories = [(category, "Any", "") for category in (1, 2, 3)]
        folder = write_tables(
            tmp_path / str(label), dim_product=products, dim_category=categories
        )
        *_, plum, padded_plum, unnamed, relabelled = sorted_rows(
            jobs.product_category_suggestion(spark, folder)
        )
        assert plum[1:] == padded_plum[1:] == (None, 2) and unnamed[2] in (1, 2, 3)
        suggestions.append(relabelled[2])
    assert len(set(suggestions)) == 1
