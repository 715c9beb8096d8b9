"""Tests for attributing increases in cart abandonment to segments."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, count, pairwise, product

import pytest

from cartwright.plans.shop.explanations import DIMENSIONS, abandonment_increase_drivers
from cartwright.sources.feeds import ADDRESSES, CARTS, ENTRIES, REGIONS
from cartwright.specs import load_specs
from tests.comparison import query_cleaned_rows, rows_of, run_sql
from tests.feeds import NOON, cart, entry, write_feed

ENRICHED_ENTRIES_SQL = """
    WITH priced AS (
        SELECT *, entry_total > 0 AND quantity > 0 AS is_priced,
            (sum(entry_total) FILTER (is_priced) OVER own)::DOUBLE
                / sum(quantity) FILTER (is_priced) OVER own AS usual,
            CASE WHEN is_priced THEN entry_total::DOUBLE / quantity / usual END AS ratio
        FROM entry WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
        WINDOW own AS (PARTITION BY product_id))
    SELECT product_id, strftime(c.created_ts, '%Y-%m'), state_code, site_id, payment_mode_id,
        CASE WHEN priced.price = 0 THEN 'zero' WHEN ratio < 0.9 THEN 'low'
            WHEN ratio > 1.1 THEN 'high' WHEN is_priced THEN 'regular' END
    FROM priced JOIN located_cart c USING (cart_id)"""
BASELINE_ENTRIES = list(product([1, 2, 3], [1, 2], [1, 2], [10.0] * 3))


def explain_may_change(spark, data_dir, april, may) -> list[tuple]:
    """Return a product's April-to-May drivers from (state, site, payment mode, price) entries."""
    carts, entries, keys = [], [], count()
    for month, rows in {4: april, 5: may}.items():
        for (state, site, mode, price), pk in zip(rows, keys):
            created = datetime(2022, month, 1)
            carts.append(
                cart(pk, created, deliveryaddress=state, site=site, paymentmode=mode)
            )
            entries.append(entry(pk, order=pk, totalprice=price))
    write_feed(data_dir, CARTS, carts)
    write_feed(data_dir, ENTRIES, entries)
    write_feed(data_dir, ADDRESSES, [(pk, NOON, NOON, pk) for pk in range(9)])
    write_feed(data_dir, REGIONS, [(pk, NOON, NOON, f"S{pk}") for pk in range(9)])
    drivers_df = abandonment_increase_drivers(spark, str(data_dir)).orderBy(
        "month_year", "position"
    )
    columns = [
        "cause",
        "dimensions",
        "state_code",
        "site_id",
        "price_band",
        "contribution",
    ]
    launch_row, *may_rows = rows_of(drivers_df.select(*columns, "is_evident"))
    assert launch_row == ("launch", "", None, None, None, len(april), True)
    return may_rows


def test_detects_injected_increase_drivers(spark, tmp_path):
    state_site_spike = [
        (2, 1, mode, price) for mode in (1, 2) for price in (10.0, None)
    ] * 10
    zero_price_spike = [(3, site, mode, 0.0) for site in (1, 2) for mode in (1, 2)] * 3
    may = BASELINE_ENTRIES + state_site_spike + zero_price_spike
    assert explain_may_change(spark, tmp_path, BASELINE_ENTRIES, may) == [
        ("segment", "state_code,site_id", "S2", 1, None, 40, True),
        ("segment", "state_code,price_band", "S3", None, "zero", 12, True),
    ]


def test_reports_all_significant_segments(spark, tmp_path):
    april = [(state, site, 1, 10.0) for state in range(6) for site in range(6)] * 10
    may = april + [(n, n, 1, 10.0) for n in range(5)] * 80
    expected = [
        ("segment", "state_code,site_id", f"S{n}", n, None, 80, True) for n in range(5)
    ]
    assert explain_may_change(spark, tmp_path, april, may) == expected


@pytest.mark.parametrize(
    ("added", "is_evident"),
    [(BASELINE_ENTRIES * 9, True), (BASELINE_ENTRIES[:1], False)],
)
def test_uniform_or_small_increase_reports_no_segment(
    spark, tmp_path, added, is_evident
):
    drivers = explain_may_change(
        spark, tmp_path, BASELINE_ENTRIES, BASELINE_ENTRIES + added
    )
    assert drivers == [
        ("across_the_board", "", None, None, None, len(added), is_evident)
    ]


def test_contributions_sum_to_each_increase(spark, awkward_dir, as_if_huge):
    contributions = Counter()
    for row in abandonment_increase_drivers(spark, awkward_dir, min_z=1.0).collect():
        contributions[row.product_id, row.month_year] += row.contribution
    increases = run_sql(load_specs()["abandonment_increase"], awkward_dir).to_pylist()
    assert contributions == {
        (r["product_id"], r["month_year"]): r["increase"] for r in increases
    }


def test_selected_segments_match_brute_force(spark, awkward_dir):
    min_z = 1.1
    counts = defaultdict(lambda: defaultdict(Counter))
    for product_id, month, *values in query_cleaned_rows(
        ENRICHED_ENTRIES_SQL, awkward_dir
    ):
        for size in range(len(DIMENSIONS) + 1):
            counts[product_id][month].update(
                combinations(zip(DIMENSIONS, values), size)
            )
    selected_segments = defaultdict(list)
    drivers_df = abandonment_increase_drivers(spark, awkward_dir, min_z).filter(
        "cause = 'segment'"
    )
    for row in drivers_df.orderBy("position").collect():
        selected_segments[row.product_id, row.month_year].append(row)

    def is_significant(segment):
        pooled = (before[segment] + after[segment]) / (before[()] + after[()])
        if not before[()] or pooled == 1:
            return False
        std_error = math.sqrt(pooled * (1 - pooled) * (1 / before[()] + 1 / after[()]))
        return (
            after[segment] / after[()] - before[segment] / before[()]
            >= min_z * std_error
        )

    assert selected_segments
    for product_id, months in counts.items():
        for previous_month, current_month in pairwise(sorted(months)):
            before, after = months[previous_month].copy(), months[current_month].copy()
            scores = {
                s: n / math.sqrt(before[s] + after[s])
                for s, n in (after - before).items()
            }
            scores = {
                s: z for s, z in scores.items() if s and z >= min_z and () in scores
            }
            for row in selected_segments[product_id, current_month]:
                filters = {name: row[name] for name in row.dimensions.split(",")}
                segment = tuple(filters.items())
                assert (row.previous_count, row.entry_count) == (
                    before[segment],
                    after[segment],
                )
                best_score = max(map(scores.get, filter(is_significant, scores)))
                assert row.z_score == scores[segment] == best_score
                disjoint = (
                    s for s in scores if any(filters.get(name, v) != v for name, v in s)
                )
                scores = {other: scores[other] for other in disjoint}
                before[()], after[()] = (
                    before[()] - before[segment],
                    after[()] - after[segment],
                )
            assert not any(map(is_significant, scores))


def write_shop_without_locations(data_dir, carts, entries) -> str:
    write_feed(data_dir, CARTS, carts)
    write_feed(data_dir, ENTRIES, entries)
    write_feed(data_dir, ADDRESSES, [])
    return write_feed(data_dir, REGIONS, [])


def test_cells_expanded_per_task_are_bounded(spark, tmp_path):
    months = enumerate([4] * 10 + [5] * 20)
    carts = [
        cart(pk, datetime(2022, month, 1), site=pk, paymentmode=pk)
        for pk, month in months
    ]
    entries = [entry(pk, pk % 30, product=pk // 30) for pk in range(60_000)]
    drivers_df = abandonment_increase_drivers(
        spark, write_shop_without_locations(tmp_path, carts, entries)
    )
    driver_counts = Counter(
        (row.cause, row.contribution) for row in drivers_df.collect()
    )
    assert driver_counts == {("launch", 10): 2_000, ("across_the_board", 10): 2_000}
    assert len(entries) / drivers_df.rdd.getNumPartitions() <= 25_000


def test_detects_segment_at_minimum_monthly_entry_count(spark, tmp_path):
    months = enumerate([4] * 8 + [5] * 9)
    carts = [cart(pk, datetime(2022, month, 1), site=month) for pk, month in months]
    data_dir = write_shop_without_locations(
        tmp_path, carts, [entry(pk, pk) for pk in range(17)]
    )
    drivers_df = abandonment_increase_drivers(spark, data_dir).filter(
        "cause = 'segment'"
    )
    assert rows_of(drivers_df.select("dimensions", "site_id", "z_score")) == [
        ("site_id", 5, 3.0)
    ]
