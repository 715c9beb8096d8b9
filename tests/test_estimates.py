"""Tests comparing approximate and iterative results with exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from cartwright.plans.league.ratings import team_strength_ratings
from cartwright.plans.shop import estimates
from cartwright.plans.shop.baskets import approx_similar_products
from cartwright.sources.feeds import CARTS, ENTRIES, MATCHES
from tests.comparison import query_cleaned_rows, rows_of
from tests.feeds import NOON, cart, entry, write_feed


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write feeds whose group cardinalities far exceed the sketch sizes."""
    output_dir = tmp_path_factory.mktemp("crowded")
    rng = Random(3)
    carts = (
        cart(
            pk,
            NOON + timedelta(pk % 9),
            site=1,
            user=pk // 2,
            totalprice=rng.expovariate(),
        )
        for pk in range(100_000)
    )
    write_feed(output_dir, CARTS, carts)
    return write_feed(
        output_dir, ENTRIES, (entry(pk, order=pk // 2) for pk in range(120_000))
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimated, exact):
    """Assert that rows match, allowing the last column to differ by up to 5% or 2."""
    assert len(estimated) == len(exact)
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_approx_product_cart_counts_within_tolerance(spark, data_dir):
    exact = query_cleaned_rows(
        """SELECT product_id, strftime(created_ts, '%Y-%m'), count(*), count(DISTINCT cart_id)
        FROM valid_entry WHERE cart_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    assert_counts_close(
        rows_of(estimates.approx_product_cart_counts(spark, data_dir)), exact
    )


def test_duplicate_rows_do_not_change_cart_estimate(spark, tmp_path):
    rows = [entry(pk, order=pk) for pk in range(60_000)]
    before = estimates.approx_product_cart_counts(
        spark, write_feed(tmp_path, ENTRIES, rows)
    ).first()
    write_feed(tmp_path, ENTRIES, rows[::-2], part=1)
    after = estimates.approx_product_cart_counts(spark, str(tmp_path)).first()
    assert (after.row_count, after.cart_estimate) == (90_000, before.cart_estimate)


def test_approx_shopper_reach_within_tolerance(spark, data_dir):
    exact = query_cleaned_rows(
        """SELECT site_id, period, count(DISTINCT created_ts::DATE), count(DISTINCT user_id)
        FROM valid_cart,
            unnest([strftime(created_ts, '%Y-%m'), strftime(created_ts, '%Y'), 'all']) p (period)
        WHERE site_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    assert_counts_close(rows_of(estimates.approx_shopper_reach(spark, data_dir)), exact)


def test_approx_cart_value_quantiles_within_rank_tolerance(spark, data_dir):
    groups = query_cleaned_rows(
        """SELECT site_id, strftime(created_ts, '%Y-%m'), list(price ORDER BY price)
        FROM cart WHERE price > 0 GROUP BY 1, 2""",
        data_dir,
    )
    prices_by_group = {(site, month): prices for site, month, prices in groups}
    for row in estimates.approx_cart_value_quantiles(spark, data_dir).collect():
        prices = prices_by_group.pop((row.site_id, row.month))
        assert row.cart_count == len(prices)
        for name, quantile in estimates.PERCENTILES.items():
            lower_rank = bisect_left(prices, row[name])
            upper_rank = bisect_right(prices, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(prices) + 1
            assert upper_rank >= (quantile - 0.005) * len(prices) - 1
    assert not prices_by_group


def test_approx_similar_products_has_high_recall(spark, large_dir):
    expected = query_cleaned_rows(
        """SELECT product1, product2, cart_count / (carts1 + carts2 - cart_count) AS similarity
        FROM product_pair WHERE least(carts1, carts2) >= 5 AND similarity >= 0.5""",
        large_dir,
    )
    actual = rows_of(approx_similar_products(spark, large_dir))
    assert set(actual) <= set(expected)
    assert len(set(actual)) == len(actual) >= 0.99 * len(expected) > 0


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write matches where team 1 rates low: its only game is a loss to otherwise winless team 2."""
    results = [(2, 1, 1, 0)] + [(2, 3, 0, 1)] * 200 + [(4, 5, 0, 0)]
    rows = [(match_id, *result, 1) for match_id, result in enumerate(results)]
    return write_feed(tmp_path_factory.mktemp("lopsided"), MATCHES, rows)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "lopsided_dir"])
def test_ratings_match_linear_system_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    games = query_cleaned_rows(
        "SELECT team_id, opponent_id, points FROM game WHERE team_id <> opponent_id",
        data_dir,
    )
    teams = sorted({team for team, _, _ in games})
    match_counts = np.zeros((len(teams), len(teams)))
    points = np.zeros(len(teams))
    for team, opponent, game_points in games:
        match_counts[teams.index(team), teams.index(opponent)] += 1
        points[teams.index(team)] += game_points
    played = match_counts.sum(axis=1)
    solution = np.linalg.solve(np.diag(played) - match_counts / 2, points)

    ratings = (
        team_strength_ratings(spark, data_dir).toArrow().sort_by("team_id").to_pydict()
    )
    assert (ratings["team_id"], ratings["played"]) == (teams, list(played))
    assert ratings["points_per_match"] == pytest.approx(points / played)
    assert ratings["rating"] == pytest.approx(solution, rel=0.001)
