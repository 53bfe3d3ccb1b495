"""Tests that compare models with simple baselines on held-out sales and check for data leakage."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import (
    forecast,
    outlook,
    queries,
    recommendations,
    returns,
    segments,
)
from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans.sql import WITH_TABLES
from tallyhouse.sources.warehouse import NotBuiltError, Warehouse
from tests.support import (
    assert_tables_equal,
    data_dir,
    order,
    run_sql,
    make_conformed_sales,
    values,
)

SCALE = "sf0.01"
APRIL, MAY = date(2025, 4, 1), date(2025, 5, 1)


def run_query(query, spark):
    return query(spark, data_dir(SCALE)).toArrow().to_pandas()


def run_reference_sql(statement):
    return run_sql(data_dir(SCALE), f"{WITH_TABLES} {statement}").to_pandas()


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def rank_correlation(x, y):
    return np.corrcoef(x.astype(float).rank(), y.astype(float).rank())[0, 1]


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(2)


def reference_kmeans_cost(points, seed):
    initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    distances = ((points[:, None] - initial_centroids) ** 2).sum(2)
    for _ in range(200):
        distances = squared_distances_to_centroids(points, distances.argmin(1))
    return distances.min(1).sum()


def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark):
    customers = run_query(queries.customer_segments, spark)
    points, labels = (
        customers[list(segments.FEATURES)].to_numpy(),
        customers.segment.to_numpy(),
    )
    points = points / points.std(0)
    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == {0, 1, 2, 3, 4}
    assert (distances.argmin(1) == labels).mean() >= 0.98
    cost = distances[np.arange(len(labels)), labels].sum()
    assert cost <= 1.05 * min(reference_kmeans_cost(points, seed) for seed in range(10))


@pytest.mark.parametrize(
    "spends", [[], [1.0], [1.0, 2.0], [1.0, 1.0001, 1.0002, 1.0003, 1.0004, 9.0]]
)
def test_segment_count_equals_distinct_points_up_to_k(spark, warehouse, spends):
    schema = ", ".join(f"{name} double" for name in segments.FEATURES)
    features_df = create_small_df(
        spark, [(0.1, 0.7, spend) for spend in spends * 3], schema
    )
    segments.train_segments(warehouse, features_df)
    actual = values(
        segments.assign_segments(warehouse, features_df).distinct(), "segment"
    )
    assert len(actual) == len(spends)
    assert set(actual) == {(segment,) for segment in range(min(len(spends), 5))}


def test_return_risk_is_calibrated_and_meets_category_baseline_auc(spark):
    orders = run_reference_sql(
        "SELECT order_id, order_date, ifnull(category, '') AS category, "
        "order_status = 'Returned' AS came_back FROM sales "
        "WHERE sales_channel = 'WEB' AND order_status IN ('Completed', 'Returned')"
    )
    train = orders[orders.order_date < MAY]
    scored = run_query(queries.return_risk_scores, spark).merge(orders, on="order_id")
    assert len(scored) == len(orders) - len(train)
    assert (scored.returned == scored.came_back).all()
    assert scored.return_probability.mean() == pytest.approx(
        train.came_back.mean(), abs=0.02
    )
    category_rates = scored.category.map(train.groupby("category").came_back.mean())
    baseline_auc = area_under_curve(
        category_rates.fillna(train.came_back.mean()), scored.returned
    )
    assert area_under_curve(scored.return_probability, scored.returned) >= baseline_auc


@pytest.mark.parametrize(
    "statuses", [[], ["Completed"], ["Returned"], ["Completed", "Returned"]]
)
def test_return_risk_handles_small_training_sets_and_unseen_feature_values(
    spark, warehouse, statuses
):
    train_orders = [
        order(status, order_date=APRIL, order_status=status) for status in statuses
    ]
    unseen_order = order(
        "new", category=None, platform="Watch", order_status="Returned"
    )
    orders_df = returns.get_settled_orders(
        make_conformed_sales(spark, *train_orders, unseen_order)
    )
    returns.train_return_risk(warehouse, orders_df, before=MAY)
    scored_df = returns.score_return_risk(Warehouse(spark, warehouse.folder), orders_df)
    risk = dict(values(scored_df, "order_id", "return_probability"))["new"]
    assert risk == pytest.approx(
        statuses.count("Returned") / max(len(statuses), 1), abs=1e-6
    )


def test_scoring_requires_trained_model(spark, warehouse):
    with pytest.raises(NotBuiltError):
        returns.score_return_risk(
            warehouse, returns.get_settled_orders(make_conformed_sales(spark))
        )


def test_repurchase_model_beats_base_rate_and_matches_recency_auc(spark):
    scored = run_query(queries.repurchase_propensity, spark).sort_values("customer_id")
    expected = run_reference_sql(
        "SELECT customer_id, "
        "DATE '2025-03-31' - max(order_date) FILTER (order_date < '2025-04-01'), "
        "max(order_date) >= '2025-04-01' FROM known GROUP BY 1 "
        "HAVING min(order_date) < '2025-04-01' ORDER BY 1"
    )
    assert scored.iloc[:, :3].values.tolist() == expected.values.tolist()
    probabilities = scored.repurchase_probability
    labels = scored.bought_again
    assert probabilities.between(0, 1).all()
    assert ((probabilities - labels) ** 2).mean() < 0.8 * labels.var()
    recency_auc = area_under_curve(-scored.recency_days, labels)
    assert area_under_curve(probabilities, labels) >= recency_auc - 0.01


def test_spend_forecast_is_calibrated_and_ranks_as_well_as_previous_quarter(spark):
    scored = run_query(queries.customer_value_forecast, spark).sort_values(
        "customer_id"
    )
    expected = run_reference_sql(
        "SELECT customer_id, "
        "sum(if(order_date BETWEEN '2025-01-01' AND '2025-03-31', total_amount, 0)), "
        "sum(if(order_date >= '2025-04-01', total_amount, 0)) FROM known GROUP BY 1 "
        "HAVING min(order_date) < '2025-04-01' ORDER BY 1"
    )
    assert scored.iloc[:, :3].values.tolist() == expected.values.tolist()
    predicted = scored.predicted_spend
    actual = scored.actual_spend
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert predicted.sum() == pytest.approx(float(actual.sum()), rel=0.2)
    baseline = rank_correlation(scored.previous_spend, actual)
    assert rank_correlation(predicted, actual) >= baseline - 0.02


def test_sales_after_cutoff_do_not_leak_into_customer_predictions(spark, warehouse):
    cutoff = date(2025, 3, 31)
    rows = [
        (
            f"C{customer}",
            cutoff - timedelta(days_ago),
            1 + days_ago % 2,
            Decimal(10 + customer),
        )
        for customer in range(1, 30)
        for days_ago in range(250, -90, -9 * customer)
    ]
    schema = "customer_id string, order_date date, sales long, spend decimal(18,2)"
    all_sales_df = create_small_df(spark, rows, schema)

    def train_and_predict(daily_sales_df):
        outlook.train_repurchase(warehouse, daily_sales_df, cutoff)
        outlook.train_spend(warehouse, daily_sales_df, cutoff)
        spend_df = outlook.score_spend(
            warehouse, outlook.build_customer_profiles(daily_sales_df, cutoff)
        )
        scored_df = outlook.score_repurchase(warehouse, spend_df)
        return scored_df.select(
            "customer_id", "repurchase_probability", "predicted_spend"
        )

    up_to_cutoff_df = all_sales_df.where(F.col("order_date") <= cutoff)
    assert_tables_equal(
        train_and_predict(all_sales_df), train_and_predict(up_to_cutoff_df)
    )


def test_revenue_forecast_beats_seasonal_naive_baseline(spark):
    mart = run_reference_sql(
        "SELECT sales_channel, country, order_date, total_revenue FROM mart"
    )
    revenue = {tuple(key): amount for *key, amount in mart.values}
    rows = queries.daily_revenue_forecast(spark, data_dir(SCALE)).collect()
    assert len(rows) == 28 * len(
        {key[:2] for key in revenue if key[2] <= date(2025, 6, 1)}
    )
    model_error = baseline_error = 0
    for *market, day, actual, predicted in rows:
        assert actual == revenue.get((*market, day), 0) and predicted >= 0
        same_weekday = date(2025, 5, 26) + timedelta(day.weekday())
        baseline_error += float(abs(actual - revenue.get((*market, same_weekday), 0)))
        model_error += abs(float(actual) - predicted)
    assert model_error < 0.9 * baseline_error


def test_revenue_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def seasonal_revenue(day):
        return 100 * day.weekday()

    days = [MAY + timedelta(offset) for offset in range(-70, 29)]
    rows = [
        (day, "WEB", "US", Decimal(9999 if day >= MAY else seasonal_revenue(day)))
        for day in days
    ]
    rows += [
        (date(2024, 1, 1), "POS", "DE", Decimal(5)),
        (days[-1], "POS", "US", Decimal(5)),
    ]
    schema = "order_date date, sales_channel string, country string, total_revenue decimal(18,2)"
    predictions = values(
        forecast.forecast_revenue(create_small_df(spark, rows, schema), MAY)
    )
    assert predictions == [
        *(("POS", "DE", day, 0) for day in days[-28:]),
        *(("WEB", "US", day, seasonal_revenue(day)) for day in days[-28:]),
    ]


def test_revenue_forecast_tracks_steady_growth(spark):
    # At high sales volumes noise averages out, leaving trend lag as the only source of error.
    def revenue(day):
        return 1e6 * (1 + day.weekday()) * 1.002 ** (day - MAY).days

    days = [MAY - timedelta(days_ago) for days_ago in range(200)]
    rows = [(day, "WEB", "US", Decimal(f"{revenue(day):.2f}")) for day in days]
    schema = "order_date date, sales_channel string, country string, total_revenue decimal(18,2)"
    predictions = values(
        forecast.forecast_revenue(create_small_df(spark, rows, schema), MAY)
    )
    assert [
        predicted / revenue(day) for *_, day, predicted in predictions
    ] == pytest.approx([1] * 28)


def test_oldest_week_affects_revenue_forecast(spark):
    daily_revenue = np.random.default_rng(0).integers(900, 1100, 300).tolist()
    schema = "order_date date, sales_channel string, country string, total_revenue decimal(18,2)"

    def predict(first_week_amount):
        amounts = [*daily_revenue[:-7], *[first_week_amount] * 7]
        rows = [
            (MAY - timedelta(days_ago), "WEB", "US", Decimal(x))
            for days_ago, x in enumerate(amounts)
        ]
        return values(
            forecast.forecast_revenue(create_small_df(spark, rows, schema), MAY)
        )

    assert predict(100) != predict(9000)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(spark):
    sales = run_reference_sql(
        "SELECT customer_id, product_id, order_date FROM known"
    ).dropna()
    train = sales[sales.order_date < MAY]
    past_purchases = train.groupby("customer_id").product_id.agg(set)
    holdout_pairs = set(map(tuple, sales[sales.order_date >= MAY].values[:, :2]))
    recs = run_query(queries.product_recommendations, spark).sort_values("position")

    assert set(recs.customer_id) == set(past_purchases.index)
    for customer, customer_recs in recs.groupby("customer_id"):
        assert list(customer_recs.position) == list(range(1, 11))
        assert customer_recs.score.is_monotonic_decreasing
        assert len(set(customer_recs.product_id) - past_purchases[customer]) == 10
        expected_hits = [
            (customer, product) in holdout_pairs for product in customer_recs.product_id
        ]
        assert list(customer_recs.bought_later) == expected_hits

    buyer_counts = train.groupby("product_id").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    baseline_hits = sum(
        (customer, product) in holdout_pairs
        for customer, purchased in past_purchases.items()
        for product in [
            product for product in best_sellers if product not in purchased
        ][:10]
    )
    assert recs.bought_later.sum() >= 1.5 * baseline_hits


@pytest.mark.usefixtures("as_at_scale")
def test_recommends_all_candidates_when_fewer_than_limit(spark):
    rows = [("everything", product, APRIL) for product in "ABC"]
    rows += [
        ("some", "A", APRIL),
        ("some", "C", MAY),
        ("some", "new", MAY),
        ("late", "A", MAY),
    ]
    history_df = create_small_df(
        spark, rows, "customer_id string, product_id string, first_day date"
    )
    recs_df = recommendations.recommend(history_df, before=MAY)
    assert values(recs_df.drop("score", "position")) == [
        ("some", "B", False),
        ("some", "C", True),
    ]
    assert values(recs_df, "position") == [(1,), (2,)]


@pytest.mark.parametrize("partners", ["XY", "YX"])
def test_recommendations_use_co_purchases_far_apart_in_history(spark, partners):
    filler_products = [f"F{i}" for i in range(12)]
    rows = [
        (f"{first}{customer}", product, APRIL + timedelta(day))
        for first, last in zip("AB", partners)
        for customer in range(10)
        for day, product in enumerate([first, *filler_products, last])
    ]
    schema = "customer_id string, product_id string, first_day date"
    rows += [("asked", product, APRIL) for product in ["A", *filler_products]]
    recs_df = recommendations.recommend(
        create_small_df(spark, rows, schema), before=MAY, count=1
    )
    assert values(recs_df.where("customer_id = 'asked'"), "product_id") == [
        (partners[0],)
    ]
