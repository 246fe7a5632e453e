"""Evaluate the ML models on held-out orders."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from quayside.analytics.inputs import read_orders_with_id
from quayside.defaults import FORECAST_START
from quayside.ml import order_models
from quayside.ml.forecast import forecast_demand, market_demand_forecast
from quayside.ml.recommendations import (
    PRIOR_PURCHASES,
    product_recommendations,
    recommend,
)
from quayside.ml.segments import RFM_COLUMNS, customer_clusters
from tests.comparison import query_rows, assert_rows
from tests.made_up import line, write_sources

both_samples = pytest.mark.parametrize(
    "source", ["sample", "large_sample"], indirect=True
)


def as_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(labels, scores):
    is_positive = labels.astype(bool)
    u_statistic = (
        scores.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


@both_samples
def test_late_delivery_model_auc_and_calibration(spark, source):
    scored = as_pandas(order_models.late_delivery_model(spark, source)).dropna()
    assert roc_auc(scored.late_delivery_risk, scored.late_probability) >= 0.75
    assert scored.late_probability.mean() == pytest.approx(
        scored.late_delivery_risk.mean(), abs=0.08
    )


@both_samples
def test_shipping_days_model_outperforms_schedule_baseline(spark, source):
    scored = as_pandas(order_models.shipping_days_model(spark, source)).dropna()
    mae = (
        scored[["predicted_days", "scheduled_days"]]
        .sub(scored.real_days, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_days <= 0.9 * mae.scheduled_days


@both_samples
def test_return_propensity_model_auc_and_calibration(spark, source):
    scored = as_pandas(order_models.return_propensity_model(spark, source))
    assert roc_auc(scored.was_returned, scored.return_probability) >= 0.67
    assert scored.return_probability.mean() == pytest.approx(
        scored.was_returned.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    ("job", "own_columns", "highest"),
    [
        (order_models.late_delivery_model, "late_delivery_risk", 1),
        (
            order_models.shipping_days_model,
            "days_for_shipment_scheduled, days_for_shipping_real",
            100,
        ),
        (
            order_models.return_propensity_model,
            "(order_id IN (SELECT order_id FROM order_returns)) IS TRUE",
            1,
        ),
    ],
)
def test_scores_all_new_orders_with_dirty_or_empty_training_data(
    spark, hostile, tmp_path, job, own_columns, highest
):
    no_history_dir = write_sources(
        tmp_path,
        order_lines=[line(1, order_id="1", order_date_dateorders="2024-08-01")],
    )
    orders_sql = f"SELECT order_id, {own_columns} FROM first_lines WHERE order_id NOTNULL AND order_day >= '2024-07-01'"
    for source in (hostile, no_history_dir):
        scored = job(spark, source).collect()
        assert_rows([row[:-1] for row in scored], query_rows(orders_sql, source))
        assert all(0 <= row[-1] <= highest for row in scored)


def test_saved_model_scores_without_outcome_columns(spark, lake, sample):
    expected_df = order_models.late_delivery_model(spark, sample, lake.root).select(
        "order_id", "late_probability"
    )
    outcome_cols = (
        "late_delivery_risk",
        "delivery_status",
        "days_shipping_real",
        "shipping_date",
        "shipping_delay_days",
    )
    new_orders_df = (
        read_orders_with_id(spark, sample)
        .where("order_day >= DATE '2024-07-01'")
        .drop(*outcome_cols)
    )
    assert_rows(
        order_models.LATE_DELIVERY.score(lake, new_orders_df, "p").select(
            "order_id", "p"
        ),
        expected_df,
    )


def test_forecast_outperforms_mean_baseline(spark, large_sample):
    forecast = as_pandas(market_demand_forecast(spark, large_sample))
    errors = (
        forecast[["forecast_orders", "baseline_orders"]]
        .sub(forecast.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_orders <= 0.9 * errors.baseline_orders


def test_forecast_covers_known_markets_without_data_leakage(spark, hostile):
    daily_counts = query_rows(
        "SELECT (market, order_day), count(order_id) FROM first_lines WHERE market NOTNULL GROUP BY 1",
        hostile,
    )
    counts = Counter({key: count for key, count in daily_counts if key[1] and count})
    markets = {market for market, day in counts if day < FORECAST_START}
    days = [FORECAST_START + timedelta(offset) for offset in range(-28, 14)]
    expected = [
        (
            market,
            day,
            counts[market, day],
            sum(counts[market, past_day] for past_day in days[:28]) / 28,
        )
        for market in markets
        for day in days[28:]
    ]
    forecast_df = market_demand_forecast(spark, hostile)
    assert_rows(forecast_df.drop("forecast_orders"), expected)
    assert all(0 <= row.forecast_orders < math.inf for row in forecast_df.collect())

    past_orders_df = read_orders_with_id(spark, hostile).where(
        col("order_day") < FORECAST_START
    )
    history_only_forecast_df = forecast_demand(past_orders_df, FORECAST_START)
    assert_rows(
        history_only_forecast_df.drop("actual_orders"),
        forecast_df.drop("actual_orders"),
    )


@both_samples
def test_customer_clusters_have_low_inertia(spark, source):
    customers = as_pandas(customer_clusters(spark, source))
    log_rfm = np.log1p(customers[list(RFM_COLUMNS)].clip(lower=0).to_numpy(float))
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = customers.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert distances[labels, np.arange(len(labels))].sum() <= 0.45 * (points**2).sum()


def test_clusters_include_rfm_features_for_every_customer(
    spark, hostile, empty, tmp_path
):
    same_rfm_lines = [
        line(
            n,
            order_id=str(n),
            order_customer_id=str(n),
            order_date_dateorders="2024-08-01",
        )
        for n in (1, 2)
    ]
    rfm_sql = """
        SELECT order_customer_id, DATE '2025-01-15' - max(order_day), count(*), round(coalesce(sum(sales), 0), 2)
        FROM first_lines WHERE order_id NOTNULL AND order_day NOTNULL AND order_customer_id NOTNULL GROUP BY 1
    """
    for source in (hostile, empty, write_sources(tmp_path, order_lines=same_rfm_lines)):
        rows = customer_clusters(spark, source).collect()
        assert_rows([row[:-1] for row in rows], query_rows(rfm_sql, source))
        assert len({row[1:] for row in rows}) == len({row[1:-1] for row in rows})


def test_recommendations_outperform_popularity_baseline(spark, large_sample):
    train = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = "SELECT order_customer_id, product_card_id, order_day < '2024-07-01' FROM dated_lines"
    for customer, product, is_train in (
        row for row in query_rows(purchases_sql, large_sample) if None not in row
    ):
        (train if is_train else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(set)
    for row in product_recommendations(spark, large_sample).collect():
        recommendations[row.customer_id].add(row.product_id)
    assert recommendations.keys() == train.keys()
    assert all(
        len(recommendations[customer] - purchased) == 10
        for customer, purchased in train.items()
    )

    def recommend_popular(purchased):
        return set(
            [
                product
                for product in ranked_products[: len(purchased) + 10]
                if product not in purchased
            ][:10]
        )

    hits = sum(
        bool(recommendations[customer] & holdout[customer]) for customer in train
    )
    assert hits > 1.1 * sum(
        bool(recommend_popular(purchased) & holdout[customer])
        for customer, purchased in train.items()
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(3)
    category_by_product = {
        f"p{i:03}": ("a", "b", "c", "c", None)[i % 5] for i in range(120)
    }
    products = list(category_by_product)
    purchases = {
        f"c{n}": set(rng.choice(products, rng.integers(1, 9)).tolist())
        for n in range(60)
    }
    purchases |= {
        "keen": set(products[::2]),
        "nearly all": set(products[4:]),
        "all": set(products),
    }
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    category_counts = Counter(
        category_by_product[product]
        for purchased in purchases.values()
        for product in purchased
    )

    expected = []
    for customer, purchased in purchases.items():
        customer_category_counts = Counter(
            category_by_product[product] for product in purchased
        )
        weights = {
            product: customer_category_counts[category]
            * (buyer_counts[product] / category_counts[category])
            + PRIOR_PURCHASES * (buyer_counts[product] / buyer_counts.total())
            for product, category in category_by_product.items()
            if product not in purchased
        }
        top_k = sorted((-weight, product) for product, weight in weights.items())[:10]
        expected += [
            (customer, rank, p, -w / (len(purchased) + PRIOR_PURCHASES))
            for rank, (w, p) in enumerate(top_k, 1)
        ]

    rows = [
        (customer, product, category_by_product[product])
        for customer, purchased in purchases.items()
        for product in purchased
    ]
    lines_df = spark.createDataFrame(
        rows * 2, "customer_id string, product_id string, category_name string"
    )
    assert_rows(recommend(lines_df), expected)
