"""Tests on small datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwright.plans.commissions import rules
from cartwright.plans.commissions.ledger import load_payments
from cartwright.plans.league.scoring import ScoringRules, score_matches
from cartwright.plans.league.standings import league_standings, compute_standings
from cartwright.plans.org.bosses import find_higher_paid_manager, with_manager_name
from cartwright.plans.org.structure import find_all_managers
from cartwright.plans.shop import products, reports, trends
from cartwright.sources.feeds import CARTS, EMPLOYEES, ENTRIES, MATCHES, PAYMENTS, TEAMS
from tests.comparison import rows_of
from tests.feeds import cart, entry, write_feed

# Sample league, payment and employee data used to define the business rules.
SAMPLE_TEAMS = [
    (10, "Financeiro"),
    (20, "Marketing"),
    (30, "Logística"),
    (40, "TI"),
    (50, "Dados"),
]
SAMPLE_MATCHES = [
    (1, 30, 20, 1, 0, 1),
    (2, 10, 20, 1, 2, 1),
    (3, 20, 50, 2, 2, 1),
    (4, 10, 30, 1, 0, 1),
    (5, 30, 50, 0, 1, 1),
]
SAMPLE_PAYMENTS = [
    (1, "Leonardo", "Bruno", "2000-01-01", 200),
    (2, "Leonardo", "Matheus", "2003-09-27", 1024),
    (3, "Leonardo", "Lucas", "2006-06-26", 512),
    (4, "Marcos", "Lucas", "2020-12-17", 100),
    (5, "Marcos", "Lucas", "2002-03-22", 10),
    (6, "Cinthia", "Lucas", "2021-03-20", 500),
    (7, "Mateus", "Bruno", "2007-06-02", 400),
    (8, "Mateus", "Bruno", "2006-06-26", 400),
    (9, "Mateus", "Bruno", "2015-06-26", 200),
]
SAMPLE_EMPLOYEES = [
    (10, "Leonardo", 4500, 20),
    (20, "Marcos", 10000, None),
    (30, "Wilian", 1501, 50),
    (40, "Helen", 1500, 50),
    (50, "Bruno", 3000, 10),
    (60, "Cinthia", 2000, 70),
    (70, "Mateus", 1500, 10),
]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    write_feed(data_dir, TEAMS, SAMPLE_TEAMS)
    write_feed(data_dir, MATCHES, SAMPLE_MATCHES)
    write_feed(data_dir, PAYMENTS, SAMPLE_PAYMENTS)
    write_feed(data_dir, EMPLOYEES, SAMPLE_EMPLOYEES)
    days = [
        datetime(2021, 1, 5),
        datetime(2021, 4, 5),
        datetime(2022, 1, 5),
        datetime(2022, 2, 5),
    ]
    write_feed(
        data_dir, CARTS, [cart(pk, created=day) for pk, day in enumerate(days, 1)]
    )
    entries = [
        entry(1, order=1, product=7, quantity=2, totalprice=1000.004),
        entry(2, order=1, product=7, quantity=1, totalprice=234.501),
        entry(3, order=2, product=7, quantity=4, totalprice=0.0),
        entry(4, order=3, product=7, quantity=1, totalprice=None),
        entry(5, order=3, product=7, quantity=1, totalprice=None),
        entry(6, order=99, product=8, quantity=5, totalprice=0.0),
    ]
    return write_feed(data_dir, ENTRIES, entries)


def test_standings_rank_by_points_then_id(spark, example_dir):
    standings_df = league_standings(spark, example_dir).drop("team_name")
    assert rows_of(standings_df) == [(20, 4), (50, 4), (10, 3), (30, 3), (40, 0)]


def test_standings_exclude_idle_teams_with_custom_scoring(spark, example_dir):
    teams_df = TEAMS.read(spark, example_dir)
    matches_df = MATCHES.load(spark, example_dir)
    df = compute_standings(
        teams_df, matches_df, include_idle=False, scoring=ScoringRules(win=2)
    )
    assert sorted(rows_of(df.drop("team_name"))) == [(10, 2), (20, 3), (30, 2), (50, 3)]


def test_match_with_null_score_awards_no_points(spark):
    match_df = spark.createDataFrame([(None, 2)], "home_goals int, away_goals int")
    assert rows_of(score_matches(match_df)) == [(None, 2, 0, 0)]


def test_running_threshold_and_min_transfers_rules_differ(spark, example_dir):
    running_threshold_df = rules.sellers_running_threshold(spark, example_dir)
    assert rows_of(running_threshold_df) == [("Bruno",), ("Lucas",), ("Matheus",)]
    min_transfers_df = rules.sellers_min_transfers(spark, example_dir)
    assert sorted(rows_of(min_transfers_df)) == [("Lucas", 3), ("Matheus", 1)]
    assert rows_of(spark.sql(f"SELECT sum(amount) FROM {rules.PAYMENTS_VIEW}")) == [
        (3346,)
    ]


def test_commission_rules_accept_custom_limits(spark, example_dir):
    payments_df = load_payments(spark, example_dir)
    assert rows_of(rules.find_sellers_at_threshold(payments_df, Decimal(500), 2)) == [
        ("Matheus",)
    ]
    min_transfers_df = rules.find_min_transfers(payments_df, Decimal(1150), 4)
    assert rows_of(min_transfers_df) == [("Bruno", 4)]


@pytest.mark.parametrize(
    ("pick", "bosses"),
    [
        ("min_id", [20, None, 10, 10, 20, 10, 10]),
        ("nearest", [20, None, 10, 50, 20, 10, 10]),
    ],
)
def test_manager_with_exactly_double_salary_qualifies(spark, example_dir, pick, bosses):
    df = find_higher_paid_manager(
        EMPLOYEES.read(spark, example_dir), pick=pick
    ).orderBy("employee_id")
    assert [row.boss_id for row in df.collect()] == bosses


def test_finds_direct_and_indirect_managers(spark, example_dir):
    employees_df = EMPLOYEES.read(spark, example_dir)
    closure = sorted(rows_of(find_all_managers(employees_df)))
    assert len(closure) == 14
    assert [row for row in closure if row[0] == 40] == [
        (40, 10, 2),
        (40, 20, 3),
        (40, 50, 1),
    ]
    names = [
        row.boss_name
        for row in with_manager_name(employees_df).orderBy("employee_id").collect()
    ]
    assert names == ["Marcos", None, "Bruno", "Bruno", "Leonardo", "Mateus", "Leonardo"]


def test_daily_report_rounds_sums_and_keeps_days_with_null_prices(spark, example_dir):
    assert sorted(rows_of(reports.daily_report(spark, example_dir))) == [
        (date(2021, 1, 5), 1, 3, Decimal("1234.51"), "1,234.51"),
        (date(2021, 4, 5), 1, 4, Decimal("0.00"), "0.00"),
        (date(2022, 1, 5), 1, 2, None, None),
    ]


def test_monthly_report_aggregates_across_years(spark, example_dir):
    report_df = reports.monthly_product_report(spark, example_dir).drop(
        "unbilled_value"
    )
    assert sorted(rows_of(report_df)) == [
        (1, 7, 2, 5, "1,234.51"),
        (4, 7, 1, 4, "0.00"),
    ]


def test_abandonment_increase_compares_with_last_observed_month(spark, example_dir):
    increases = rows_of(trends.abandonment_increase(spark, example_dir))
    assert increases == [(7, "2021-01", 2), (7, "2022-01", 1)]


def test_abandonment_condition_is_configurable(spark, example_dir):
    entries_df = ENTRIES.load(spark, example_dir)
    assert rows_of(products.sum_quantity_by_product(entries_df)) == [(8, 5), (7, 4)]
    assert rows_of(products.sum_quantity_by_product(entries_df, F.lit(True))) == [
        (7, 9),
        (8, 5),
    ]
