"""Exact numeric types for feeds that send ids, quantities and money as floating point.

Monetary amounts are rounded half up twice: to four decimals on read, which removes floating-point
noise and makes sums order-independent, and to cents for reporting. A value that overflows its
type becomes null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def whole(number: Column) -> Column:
    """Cast to bigint, truncating toward zero."""
    return number.try_cast("bigint")


def money(amount: Column) -> Column:
    """Cast an amount to four decimal places for calculations."""
    return amount.try_cast("decimal(18,4)")


def cents(amount: Column) -> Column:
    """Cast an amount to two decimal places for reporting."""
    return amount.try_cast("decimal(18,2)")


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def add_known(left: Column, right: Column) -> Column:
    """Add two columns with SQL SUM semantics: ignore nulls, returning null only if both are null."""
    return F.coalesce(left + right, left, right)
