"""Compare sketch estimates with exact results, and backtest forecasts against post-cutoff outcomes."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest
import xxhash

from tests.helpers.results import collect_sorted_rows, run_duckdb_query
from tests.helpers.tables import read_shop, write_shop
from tillworks.insights import queries as insights
from tillworks.insights import sql
from tillworks.models import queries as models
from tillworks.models import recommender
from tillworks.models.queries import CUTOFF

FOLDER_FIXTURES = ["large_sample_folder", "odd_folder", "empty_folder"]


def is_past(time):
    return time is not None and time < CUTOFF


def is_future(time):
    return time is not None and time >= CUTOFF


def compute_roc_auc(scores, labels):
    """Return the probability that a positive example scores above a negative one, counting ties as 0.5."""
    positive_scores = np.array([scores[key] for key in labels if labels[key]])
    negative_scores = np.array([scores[key] for key in labels if not labels[key]])
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def get_first_view_times(shop, time_filter):
    """Return each user's first view time per product, among views whose timestamp passes ``time_filter``."""
    user_by_session = {
        session["session_id"]: session["user_id"] for session in shop["shop_sessions"]
    }
    first_views = defaultdict(dict)
    for view in shop["product_views"]:
        user = user_by_session.get(view["session_id"])
        product = view["product_id"]
        time = view["view_timestamp"]
        if user is not None and product is not None and time_filter(time):
            first_views[user][product] = min(time, first_views[user].get(product, time))
    return first_views


@pytest.mark.parametrize("folder", FOLDER_FIXTURES)
def test_approx_reach_is_within_ten_percent_of_exact_counts(request, spark, folder):
    folder = request.getfixturevalue(folder)
    exact = sorted(run_duckdb_query(folder, sql.EXACT_PRODUCT_REACH)[1])
    for estimated, expected in zip(
        collect_sorted_rows(insights.approx_product_reach(spark, folder)),
        exact,
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.1)


@pytest.mark.parametrize("folder", FOLDER_FIXTURES)
def test_quantile_rank_error_is_within_half_a_percent(request, spark, folder):
    folder = request.getfixturevalue(folder)
    values = dict(run_duckdb_query(folder, sql.SORTED_ORDER_VALUES)[1])
    monthly_quantiles = collect_sorted_rows(
        insights.approx_order_value_quantiles(spark, folder)
    )
    assert [row[:2] for row in monthly_quantiles] == sorted(
        (month, len(values[month])) for month in values
    )
    for month, n, *estimates in monthly_quantiles:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                values[month][min_rank - 1] <= estimate <= values[month][max_rank - 1]
            )


def test_abandonment_forecast_auc_on_held_out_carts(spark, large_sample_folder):
    carts = read_shop(large_sample_folder)["carts"]
    statuses = {
        cart["cart_id"]: (cart["status"] or "").lower()
        for cart in carts
        if is_future(cart["created_at"])
    }
    label_by_status = {"abandoned": True, "completed": False}
    labels = {
        cart: label_by_status[status]
        for cart, status in statuses.items()
        if status in label_by_status
    }
    scores = dict(models.predict_cart_abandonment(spark, large_sample_folder).collect())
    assert scores.keys() == statuses.keys()
    assert compute_roc_auc(scores, labels) >= 0.7


def test_churn_forecast_auc_over_ninety_day_horizon(spark, large_sample_folder):
    orders = [
        order
        for order in read_shop(large_sample_folder)["shop_orders"]
        if order["user_id"] is not None
    ]
    past_order_counts = Counter(
        order["user_id"] for order in orders if is_past(order["created_at"])
    )
    future_orders = (order for order in orders if is_future(order["created_at"]))
    retained_users = {
        order["user_id"]
        for order in future_orders
        if order["created_at"] < CUTOFF + timedelta(days=90)
    }
    forecast = collect_sorted_rows(
        models.predict_customer_churn(spark, large_sample_folder)
    )
    assert [row[:2] for row in forecast] == sorted(past_order_counts.items())
    scores = {user: probability for user, _, probability in forecast}
    assert (
        compute_roc_auc(
            scores, {user: user not in retained_users for user in past_order_counts}
        )
        >= 0.75
    )


def test_recommendation_hit_rate_exceeds_popularity_baseline(
    spark, large_sample_folder
):
    shop = read_shop(large_sample_folder)
    past_views = get_first_view_times(shop, is_past)
    future_views = get_first_view_times(shop, is_future)
    viewer_counts = Counter(product for seen in past_views.values() for product in seen)
    active_products = (
        product["product_id"] for product in shop["products"] if product["is_active"]
    )
    ranked_products = sorted(
        active_products, key=lambda product: (-viewer_counts[product], product)
    )
    baseline = (
        (user, p)
        for user in past_views
        for p in islice((p for p in ranked_products if p not in past_views[user]), 10)
    )
    recommended = collect_sorted_rows(
        models.recommend_products(spark, large_sample_folder), "user_id", "product_id"
    )

    def count_users_with_hit(recommendations):
        return len(
            {user for user, product in recommendations if product in future_views[user]}
        )

    assert len(set(recommended)) == 10 * len(past_views)
    assert count_users_with_hit(recommended) > 1.4 * count_users_with_hit(baseline)


@pytest.mark.parametrize("folder", ["sample_folder", "odd_folder", "empty_folder"])
def test_recommendations_match_brute_force_top_k(request, spark, folder):
    folder = request.getfixturevalue(folder)
    shop = read_shop(folder)
    past_views = get_first_view_times(shop, is_past)
    viewer_counts = Counter(product for seen in past_views.values() for product in seen)
    category_by_product = {
        product["product_id"]: product["category_id"] for product in shop["products"]
    }
    scores = {user: {} for user in past_views}
    for category in set(map(category_by_product.get, viewer_counts)) - {None}:
        products = [
            product
            for product in viewer_counts
            if category_by_product.get(product) == category
        ]
        users = [
            user
            for user, seen in past_views.items()
            if not seen.keys().isdisjoint(products)
        ]
        interactions = np.array(
            [[product in past_views[user] for product in products] for user in users],
            float,
        )
        for user, user_interactions, probabilities in zip(
            users, interactions, fit_reference_em(interactions, products)
        ):
            scores[user].update(
                zip(
                    products,
                    user_interactions.sum() / len(past_views[user]) * probabilities,
                )
            )

    recommended = defaultdict(list)
    for user, rank, product, score in collect_sorted_rows(
        models.recommend_products(spark, folder)
    ):
        recommended[user].append((product, score))
        assert rank == len(recommended[user])
    assert recommended.keys() <= past_views.keys()
    for user, seen in past_views.items():
        unseen = (
            p["product_id"]
            for p in shop["products"]
            if p["is_active"] and p["product_id"] not in seen
        )
        expected = {
            product: max(
                scores[user].get(product, 0),
                viewer_counts[product] / viewer_counts.total(),
            )
            for product in unseen
        }
        actual = dict(recommended[user])
        assert list(actual.values()) == pytest.approx(
            sorted(expected.values(), reverse=True)[:10], rel=1e-9
        )
        assert actual == pytest.approx(
            {product: expected[product] for product in actual}, rel=1e-9
        )


def fit_reference_em(interactions, products):
    """Run expectation maximisation on one category's dense interaction matrix; return product probabilities per user."""

    def to_fixed_point(values):
        return np.trunc(values * 1e6)

    initial_clusters = [
        xxhash.xxh64_intdigest(product.encode(), seed=42) % recommender.TASTES
        for product in products
    ]
    weights = np.eye(recommender.TASTES)[initial_clusters]
    prior_strength = recommender.PRIOR_VIEWINGS
    for _ in range(recommender.ITERATIONS):
        log_likelihoods = interactions @ to_fixed_point(weights) / 1e6
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        counts = (
            interactions.T
            @ to_fixed_point(likelihoods / likelihoods.cumsum(axis=1)[:, -1:])
            / 1e6
        )
        pseudocounts = (
            prior_strength * interactions.sum(axis=0)[:, None] / interactions.sum()
        )
        probabilities = (counts + pseudocounts) / (
            to_fixed_point(counts).sum(axis=0) / 1e6 + prior_strength
        )
        weights = np.log(probabilities)
    return probabilities.T[(interactions @ to_fixed_point(weights)).argmax(axis=1)]


def test_splitting_hot_user_key_preserves_recommendations(request, spark, odd_folder):
    expected = collect_sorted_rows(models.recommend_products(spark, odd_folder))
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(models.recommend_products(spark, odd_folder)) == expected


def test_join_inputs_with_string_ids_do_not_exceed_view_count(
    spark, tmp_path, monkeypatch
):
    products = [
        {"product_id": f"p{n}", "category_id": f"c{n % 12}", "is_active": True}
        for n in range(144)
    ]
    sessions = [{"session_id": f"s{n}", "user_id": f"u{n}"} for n in range(20)]
    views = [
        {
            "session_id": f"s{n // 12}",
            "product_id": f"p{n % 144}",
            "view_timestamp": CUTOFF - timedelta(days=1),
        }
        for n in range(240)
    ]
    original_skew_join = recommender.skew_join
    row_counts = []

    def spy_skew_join(df, *args):
        if "string" in dict(df.dtypes).values():
            row_counts.append(df.count())
        return original_skew_join(df, *args)

    monkeypatch.setattr(recommender, "skew_join", spy_skew_join)
    folder = write_shop(
        tmp_path, products=products, shop_sessions=sessions, product_views=views
    )
    assert models.recommend_products(spark, folder).count() == 200
    assert max(row_counts) == len(views)


@pytest.mark.parametrize(
    "forecast", [models.predict_cart_abandonment, models.predict_customer_churn]
)
def test_forecasts_do_not_leak_post_cutoff_data(spark, tmp_path, odd_folder, forecast):
    shop = read_shop(odd_folder)
    for cart in shop["carts"]:
        if is_future(cart["created_at"]):
            cart.update(status="abandoned", updated_at=None)
    if forecast is models.predict_customer_churn:
        shop["shop_orders"] = [
            order for order in shop["shop_orders"] if is_past(order["created_at"])
        ]
        shop["shop_sessions"] = [
            session
            for session in shop["shop_sessions"]
            if is_past(session["timestamp_start"])
        ]

    original = collect_sorted_rows(forecast(spark, odd_folder))
    assert original and all(0 <= row[-1] <= 1 for row in original)
    assert (
        collect_sorted_rows(forecast(spark, write_shop(tmp_path, **shop))) == original
    )


def test_forecasts_return_neutral_score_without_training_data(spark, tmp_path):
    order = {"order_id": "o", "user_id": "u", "created_at": CUTOFF - timedelta(days=1)}
    folder = write_shop(
        tmp_path, carts=[{"cart_id": "c", "created_at": CUTOFF}], shop_orders=[order]
    )
    assert collect_sorted_rows(models.predict_cart_abandonment(spark, folder)) == [
        ("c", 0.5)
    ]
    assert collect_sorted_rows(models.predict_customer_churn(spark, folder)) == [
        ("u", 1, 0.5)
    ]
