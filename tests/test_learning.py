"""Evaluate the models against NumPy reference implementations or on held-out data."""

import os
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.rows import make_sale
from tillhouse.analyses.jobs import rating_sales_corr
from tillhouse.functions.parsing import typed
from tillhouse.learning import jobs
from tillhouse.learning.repeat_purchase import CUT_OFF
from tillhouse.sources.tables import read_staging_table


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop_dir(request):
    """Return the path to a dataset large and realistic enough to train models on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], float)


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    negative_scores = np.sort(scores[labels == 0])
    negatives_below = [
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    ]
    return np.mean(negatives_below) / len(negative_scores)


def split_purchases_at_cutoff(data_dir: str) -> tuple[dict, dict]:
    """Return the products each customer bought before the cutoff, and on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for row in run_reference_sql("sales", data_dir):
        if row["customer_id"] and row["product_id"]:
            (before if row["day"] < CUT_OFF else after)[row["customer_id"]].add(
                row["product_id"]
            )
    return before, after


def get_validated_recommendations(spark, data_dir: str) -> dict[int, list[int]]:
    """Return the recommended product IDs for each customer.

    Asserts that each list is complete, excludes past purchases and is sorted by descending score.
    """
    purchased, _ = split_purchases_at_cutoff(data_dir)
    products = set().union(*purchased.values())
    recs_by_customer = defaultdict(list)
    for customer, *rec in collect_sorted_tuples(
        jobs.recommend_products(spark, data_dir)
    ):
        recs_by_customer[customer].append(rec)
    assert recs_by_customer.keys() == {
        customer for customer in purchased if purchased[customer] != products
    }
    for customer, recs in recs_by_customer.items():
        ranks, recommended, scores = zip(*recs)
        assert ranks == tuple(
            range(1, min(5, len(products) - len(purchased[customer])) + 1)
        )
        assert len(set(recommended) & products - purchased[customer]) == len(
            recommended
        )
        assert list(scores) == sorted(scores, reverse=True)
    return {
        customer: [rec[1] for rec in recs]
        for customer, recs in recs_by_customer.items()
    }


def test_forecasts_match_numpy_least_squares(spark, odd_dir):
    monthly_revenue = defaultdict(lambda: np.zeros(36))
    for row in run_reference_sql("sales", odd_dir):
        if row["store"] and 2021 <= row["year"] <= 2023:
            month_index = (row["year"] - 2021) * 12 + row["month"] - 1
            monthly_revenue[tuple(row["store"].values())][month_index] += float(
                row["total"] or 0
            )

    design_matrix = np.column_stack([np.tile(np.eye(12), (4, 1)), np.arange(1, 49)])
    forecasts = collect_sorted_tuples(jobs.forecast_store_revenue(spark, odd_dir))
    assert len(forecasts) == 12 * len(monthly_revenue)
    for name, city, month, trend, forecast in forecasts:
        coefs = np.linalg.lstsq(design_matrix[:36], monthly_revenue[name, city])[0]
        assert (trend, forecast) == pytest.approx(
            (coefs[-1], design_matrix[35 + month] @ coefs), abs=1e-7
        )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_volume_regression_matches_numpy_least_squares(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sale_counts = Counter(
        row["product_id"] for row in run_reference_sql("sales", data_dir)
    )
    products = [
        row | {"sales": sale_counts[row["product_id"]]}
        for row in run_reference_sql("first_products", data_dir)
        if None not in (row["rating"], row["reviews"], row["price"])
    ]
    products = [
        p for p in products if p["sales"] and p["reviews"] >= 0 and p["price"] > 0
    ]
    rating, reviews, price, volume = (
        column(products, name) for name in ("rating", "reviews", "price", "sales")
    )
    design_matrix = np.column_stack(
        [np.ones(len(volume)), rating, np.log1p(reviews), np.log(price)]
    )
    coefs, (rss,), *_ = np.linalg.lstsq(design_matrix, np.log(volume))

    terms = collect_dicts(jobs.sales_volume_regression(spark, data_dir))
    assert [row["term"] for row in terms] == [
        "intercept",
        "rating",
        "log_reviews",
        "log_price",
    ]
    assert column(terms, "coefficient") == pytest.approx(coefs)
    assert terms[0]["product_count"] == len(products)
    assert terms[0]["r_squared"] == pytest.approx(
        1 - rss / np.log(volume).var() / len(volume)
    )


def test_constant_rating_yields_null_statistics_regardless_of_partitioning(
    spark, tables_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [
        make_sale(
            sale_product_id=key,
            product_rating="3.3",
            product_price=key,
            product_reviews=key % 7,
        )
        for key in range(1, 90)
        for _ in range(key % 3 + 1)
    ]
    data_dir = tables_of(rows)
    regression_df = jobs.sales_volume_regression(session, data_dir)
    assert (
        collect_sorted_tuples(
            regression_df, "coefficient", "product_count", "r_squared"
        )
        == [(None, 89, None)] * 4
    )
    assert collect_sorted_tuples(rating_sales_corr(session, data_dir)) == [
        (89, None, None)
    ]


def test_segments_form_compact_non_empty_clusters(spark, shop_dir):
    result_df = jobs.customer_segments(spark, shop_dir)
    activity = run_reference_sql("customer_activity", shop_dir)
    expected = [row | {"spending": max(row["spending"], 0.0)} for row in activity]
    assert_same_rows(result_df.drop("segment"), expected)

    rows = collect_dicts(result_df)
    log_rfm = np.log1p(
        [column(rows, name) for name in ("recency_days", "total_orders", "spending")]
    ).T
    features = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    segments = column(rows, "segment").astype(int) - 1
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def test_repeat_purchase_auc_and_calibration_on_holdout(spark, shop_dir):
    dates_by_customer = defaultdict(list)
    for row in run_reference_sql("sales", shop_dir):
        dates_by_customer[row["customer_id"]].append(row["day"])
    expected = [
        {
            "customer_id": customer,
            "past_orders": len(past_dates),
            "recency_days": (CUT_OFF - max(past_dates)).days,
            "bought_again": any(
                CUT_OFF <= day < date(2024, 1, 1) for day in purchase_dates
            ),
        }
        for customer, purchase_dates in dates_by_customer.items()
        if customer and (past_dates := [day for day in purchase_dates if day < CUT_OFF])
    ]
    result_df = jobs.predict_repeat_purchase(spark, shop_dir)
    assert_same_rows(result_df.drop("probability"), expected)

    rows = collect_dicts(result_df)
    probabilities = column(rows, "probability")
    labels = column(rows, "bought_again")
    baseline_auc = area_under_roc(-column(rows, "recency_days"), labels)
    assert area_under_roc(probabilities, labels) >= baseline_auc - 0.03
    assert abs(probabilities.mean() - labels.mean()) <= 0.15


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, shop_dir):
    train, holdout = split_purchases_at_cutoff(shop_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_recs = {
        customer: [
            product
            for product in by_popularity[: len(purchased) + 5]
            if product not in purchased
        ][:5]
        for customer, purchased in train.items()
    }

    def count_hits(recs: dict) -> int:
        return sum(
            not holdout[customer].isdisjoint(recs[customer]) for customer in recs
        )

    assert count_hits(get_validated_recommendations(spark, shop_dir)) > count_hits(
        baseline_recs
    )


def test_recommendations_are_complete_when_few_candidates_remain(spark, odd_dir):
    assert {
        len(recs) for recs in get_validated_recommendations(spark, odd_dir).values()
    } > {5}


@pytest.mark.parametrize("job", [jobs.predict_repeat_purchase, jobs.recommend_products])
def test_holdout_sales_do_not_leak_into_predictions(spark, sample_dir, tables_of, job):
    staging_dfs = (read_staging_table(spark, sample_dir, source) for source in "ab")
    pre_cutoff_rows = [
        collect_dicts(df.where(typed("sale_date") < CUT_OFF))[::-1]
        for df in staging_dfs
    ]
    result_df = job(spark, tables_of(*pre_cutoff_rows, pieces=3))
    assert_same_rows(
        result_df.drop("bought_again"), job(spark, sample_dir).drop("bought_again")
    )


def test_segments_are_independent_of_input_layout(spark, sample_dir, tables_of):
    reversed_rows = [
        collect_dicts(read_staging_table(spark, sample_dir, source))[::-1]
        for source in "ab"
    ]
    result_df = jobs.customer_segments(spark, tables_of(*reversed_rows, pieces=3))
    assert_same_rows(result_df, jobs.customer_segments(spark, sample_dir))


def test_category_predictions_outperform_majority_class_baseline(spark, shop_dir):
    rows = collect_dicts(jobs.predict_missing_category(spark, shop_dir))
    expected = {
        r["product_id"]: r["category_name"]
        for r in run_reference_sql("first_products", shop_dir)
    }
    assert {
        row["product_id"]: row["category_name"] or "N/A" for row in rows
    } == expected

    labelled = [row for row in rows if row["category_name"]]
    label_counts = Counter(row["category_name"] for row in labelled)
    assert {row["predicted_category"] for row in rows} <= label_counts.keys()
    error_count = sum(
        row["predicted_category"] != row["category_name"] for row in labelled
    )
    assert error_count <= (len(labelled) - max(label_counts.values())) / 2


def test_product_label_does_not_leak_into_its_own_prediction(spark, tables_of):
    products = [
        ("dry kibble", "Food"),
        ("wet kibble", "Food"),
        ("red ball", "Toys"),
        (None, "Toys"),
    ]
    products += [("rare singular kibble", "Its own"), ("blue ball", "N/A")]
    rows = [
        make_sale(
            sale_product_id=key,
            product_name=name,
            product_category=label,
            product_description="",
        )
        for key, (name, label) in enumerate(products, 1)
    ]
    predictions = collect_sorted_tuples(
        jobs.predict_missing_category(spark, tables_of(rows))
    )
    assert predictions[4:] == [(5, "Its own", "Food"), (6, None, "Toys")]


@pytest.mark.parametrize("count", [0, 1])
def test_models_handle_empty_and_single_row_input(spark, tables_of, count):
    data_dir = tables_of([make_sale()] * count)
    assert len(collect_dicts(jobs.customer_segments(spark, data_dir))) == count
    assert len(collect_dicts(jobs.predict_repeat_purchase(spark, data_dir))) == count
    assert len(collect_dicts(jobs.predict_missing_category(spark, data_dir))) == count
    assert collect_dicts(jobs.recommend_products(spark, data_dir)) == []
    assert (
        collect_sorted_tuples(
            jobs.sales_volume_regression(spark, data_dir), "coefficient"
        )
        == [(None,)] * 4
    )
