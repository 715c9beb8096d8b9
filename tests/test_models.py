"""Tests for model accuracy on held-out carts, data leakage and edge-case handling."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from cartwright.models.forecast import product_abandonment_forecast
from cartwright.models.propensity import checkout_propensity_model
from cartwright.models.recommendations import remarketing_recommendations
from cartwright.models.segments import shopper_segments
from cartwright.sources.feeds import CARTS, ENTRIES, USERS
from tests.comparison import (
    assert_same_rows,
    query_cleaned_rows,
    query_cleaned,
    rows_of,
)
from tests.feeds import generate_edge_case_rows, cart, entry, write_feed


def test_propensity_meets_auc_and_calibration_targets_on_holdout(spark, large_dir):
    scored_pdf = checkout_propensity_model(spark, large_dir).toPandas()
    labels = scored_pdf.reached_payment
    mean_positive_rank = scored_pdf.score.rank()[labels].mean()
    roc_auc = (mean_positive_rank - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= 0.70
    assert scored_pdf.score.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_propensity_does_not_leak_holdout_labels(spark, awkward_dir, tmp_path):
    carts = query_cleaned(
        "SELECT * FROM ranked_cart WHERE place = 1", awkward_dir
    ).to_pylist()
    holdout_carts = [row for row in carts if row["createdts"].year >= 2023]
    labels = sorted(
        (row["pk"], row["p_paymentinfo"] is not None) for row in holdout_carts
    )
    for row in holdout_carts:
        row["p_paymentinfo"] = None if row["p_paymentinfo"] else 1
    write_feed(tmp_path, CARTS, carts)
    write_feed(tmp_path, ENTRIES, generate_edge_case_rows(ENTRIES))

    baseline, flipped = (
        sorted(rows_of(checkout_propensity_model(spark, str(data_dir))))
        for data_dir in (awkward_dir, tmp_path)
    )
    assert [row[:2] for row in baseline] == labels
    assert all(0 < score < 1 for *_, score in baseline)
    assert [row[2] for row in flipped] == pytest.approx(
        [row[2] for row in baseline], abs=1e-6
    )


def get_products_by_user(data_dir, comparison_op) -> dict[int, set]:
    query = f"""SELECT user_id, list(product_id) FROM member_cart JOIN basket USING (cart_id)
        WHERE created_ts {comparison_op} '2023-01-01' GROUP BY user_id"""
    return {
        user: set(products) for user, products in query_cleaned_rows(query, data_dir)
    }


def get_validated_recommendations(spark, data_dir) -> dict[int, set]:
    histories = get_products_by_user(data_dir, "<")
    all_products = set().union(*histories.values())
    recs_by_user = defaultdict(list)
    for user, *rec in sorted(rows_of(remarketing_recommendations(spark, data_dir))):
        recs_by_user[user].append(rec)
    assert set(recs_by_user) == {
        user for user, seen in histories.items() if seen != all_products
    }
    for user, recs in recs_by_user.items():
        positions, products, scores = map(list, zip(*recs))
        assert positions == list(
            range(1, min(10, len(all_products - histories[user])) + 1)
        )
        assert len(set(products) & all_products - histories[user]) == len(products)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return {user: {rec[1] for rec in recs} for user, recs in recs_by_user.items()}


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recommendations = get_validated_recommendations(spark, sample_dir)
    train = get_products_by_user(sample_dir, "<")
    holdout = get_products_by_user(sample_dir, ">=")
    popularity = Counter(item for seen in train.values() for item in seen)
    ranking = sorted(popularity, key=lambda item: (-popularity[item], item))
    baseline = {
        user: [p for p in ranking if p not in seen][:10] for user, seen in train.items()
    }

    def count_hits(recs):
        return sum(not holdout.get(user, set()).isdisjoint(recs[user]) for user in recs)

    assert count_hits(recommendations) > count_hits(baseline)


def test_recommendations_are_complete_on_edge_case_data(spark, awkward_dir, as_if_huge):
    assert get_validated_recommendations(spark, awkward_dir)


def test_recommendations_link_first_and_last_products_of_long_history(spark, tmp_path):
    related = list(range(30))
    best_sellers = list(range(100, 140))
    histories = [related[:1], *[related] * 4, related[-1:], *[best_sellers] * 10]
    interactions = [
        (user, product) for user, seen in enumerate(histories) for product in seen
    ]
    write_feed(tmp_path, USERS, [])
    write_feed(
        tmp_path, CARTS, [cart(user, user=user) for user in range(len(histories))]
    )
    write_feed(
        tmp_path, ENTRIES, [entry(pk, *pair) for pk, pair in enumerate(interactions)]
    )
    recommendations_df = remarketing_recommendations(spark, str(tmp_path), n=1)
    assert recommendations_df.where("user_id = 0").first().product_id == related[-1]


SHOPPER_FEATURES_SQL = """
    SELECT user_id, count(*) AS cart_count, sum(greatest(price, 0)) AS total_value,
        (max(max(created_ts::DATE)) OVER () - max(created_ts::DATE))::INTEGER AS idle_days
    FROM member_cart GROUP BY user_id"""


def test_segments_are_compact_and_converged(spark, sample_dir):
    result = shopper_segments(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop_columns("segment"), query_cleaned(SHOPPER_FEATURES_SQL, sample_dir)
    )
    pdf = result.to_pandas()
    features = np.column_stack(
        [np.log1p(pdf.cart_count), np.log1p(pdf.total_value), pdf.idle_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


def test_segments_handle_edge_cases_and_identical_shoppers(
    spark, awkward_dir, tmp_path
):
    result = shopper_segments(spark, awkward_dir).toArrow()
    assert_same_rows(
        result.drop_columns("segment"), query_cleaned(SHOPPER_FEATURES_SQL, awkward_dir)
    )
    write_feed(tmp_path, USERS, [])
    df = shopper_segments(
        spark, write_feed(tmp_path, CARTS, [cart(1, user=1), cart(2, user=2)])
    )
    assert sorted(rows_of(df)) == [(1, 1, 0.0, 0, 0), (2, 1, 0.0, 0, 0)]


def test_near_identical_shoppers_populate_all_segments(spark, tmp_path):
    write_feed(tmp_path, USERS, [])
    carts = [
        cart(n, user=n, totalprice=(20 if n % 2 else 2000) + n / 1000)
        for n in range(200)
    ]
    shoppers = shopper_segments(spark, write_feed(tmp_path, CARTS, carts)).collect()
    assert {shopper.segment for shopper in shoppers} == set(range(5))


def test_forecast_beats_previous_month_baseline(spark, large_dir):
    pdf = product_abandonment_forecast(spark, large_dir).toPandas()
    abs_errors = (
        pdf[["forecast_carts", "previous_carts"]].sub(pdf.actual_carts, axis=0).abs()
    )
    assert abs_errors.forecast_carts.mean() < 0.9 * abs_errors.previous_carts.mean()


def test_near_identical_shoppers_populate_all_segments(spark, tmp_path):
    write_feed(tmp_path, USERS, [])
    carts = [
        cart(n, user=n, totalprice=(20 if n % 2 else 2000) + n / 1000)
        for n in range(200)
    ]
    shoppers = shopper_segments(spark, write_feed(tmp_path, CARTS, carts)).collect()
    assert {shopper.segment for shopper in shoppers} == set(range(5))


def test_forecast_uses_only_carts_before_target_month(spark, awkward_dir, tmp_path):
    forecast = product_abandonment_forecast(spark, awkward_dir).toArrow()
    count_sql = """
        SELECT product_id, count(*) FILTER (month = '2023-05') AS previous_carts,
            count(*) FILTER (month = '2023-06') AS actual_carts
        FROM (SELECT *, strftime(created_ts, '%Y-%m') AS month FROM cart)
        JOIN basket USING (cart_id)
        GROUP BY product_id HAVING min(month) < '2023-06'"""
    assert_same_rows(
        forecast.drop_columns("forecast_carts"), query_cleaned(count_sql, awkward_dir)
    )

    history_sql = (
        "SELECT * FROM ranked_cart WHERE place = 1 AND createdts < '2023-06-01'"
    )
    write_feed(tmp_path, CARTS, query_cleaned(history_sql, awkward_dir).to_pylist())
    write_feed(tmp_path, ENTRIES, generate_edge_case_rows(ENTRIES))
    rerun_df = product_abandonment_forecast(spark, str(tmp_path))
    assert_same_rows(
        rerun_df.drop("actual_carts").toArrow(), forecast.drop_columns("actual_carts")
    )
