"""Forecast of next month's abandoned carts per product."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import zero_if_null
from cartwright.functions.times import month_number, date_to_month_number
from cartwright.jobs import job
from cartwright.plans.shop.model import load_cart_products
from cartwright.sources.feeds import CARTS
from cartwright.sources.scratch import materialize

TARGET_MONTH = date(2023, 6, 1)
# Candidate decay factors (a month's weight relative to the next month). Ties go to the first.
DECAYS = (0.65, 0.35, 0.5, 0.8)
BACKTEST_MONTHS = 3


@job
def product_abandonment_forecast(
    spark: SparkSession, data_dir: str, month: date = TARGET_MONTH
) -> DataFrame:
    """Forecast each product's cart count for `month` from earlier months, alongside the actuals.

    A product's rate is the exponentially weighted mean of its monthly counts since launch. The
    decay factor is selected by backtesting on the last three known months.
    """
    cart_products = load_cart_products(
        spark, data_dir, CARTS.load(spark, data_dir, "created_ts")
    )
    age = (date_to_month_number(month) - month_number("created_ts")).alias("age")
    monthly_counts = materialize(
        cart_products.groupBy("product_id", age).count(), "monthly-carts"
    )
    return (
        monthly_counts.groupBy("product_id")
        .agg(
            _cart_count_at_age(1).alias("previous_carts"),
            _cart_count_at_age(0).alias("actual_carts"),
            _forecast_at_age(0, _select_best_decay(monthly_counts)).alias(
                "forecast_carts"
            ),
        )
        .filter(F.isnotnull("forecast_carts"))
    )


def _cart_count_at_age(age: int) -> Column:
    return zero_if_null(F.sum(F.when(F.col("age") == age, F.col("count"))))


def _forecast_at_age(age: int, decay: float) -> Column:
    """Forecast the count `age` months before the target from earlier months, or null if none exist.

    Uses the median of a Poisson distribution with the smoothed rate, approximated as
    floor(rate + 1/3), because the median minimizes absolute error.
    """
    months_back = F.when(F.col("age") > age, F.col("age") - age)
    weighted_carts = F.sum(F.col("count") * F.pow(decay, months_back - 1))
    total_weight = (1 - F.pow(decay, F.max(months_back))) / (1 - decay)
    return F.floor(weighted_carts / total_weight + 1 / 3).cast("double")


def _select_best_decay(monthly_counts: DataFrame) -> float:
    def backtest_error(decay: float) -> Column:
        ages = range(1, BACKTEST_MONTHS + 1)
        return sum(
            zero_if_null(F.abs(_forecast_at_age(age, decay) - _cart_count_at_age(age)))
            for age in ages
        )

    errors = monthly_counts.groupBy("product_id").agg(
        F.array(*map(backtest_error, DECAYS)).alias("errors")
    )
    total_errors = errors.agg(
        *(zero_if_null(F.sum(F.col("errors")[i])) for i in range(len(DECAYS)))
    ).first()
    return DECAYS[total_errors.index(min(total_errors))]
