"""Column expressions for pipe-delimited lines and formatted amounts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "|"


def join_fields(fields: Iterable[Column], keep_empty: bool = True) -> Column:
    """Build a delimited line. Nulls become empty fields, or are skipped if `keep_empty` is false."""
    string_fields = [field.cast("string") for field in fields]
    if keep_empty:
        string_fields = [F.coalesce(text, F.lit("")) for text in string_fields]
    return F.concat_ws(DELIMITER, *string_fields)


def split_fields(line: Column) -> Column:
    """Split a delimited line, preserving empty fields."""
    return F.split(line, f"\\{DELIMITER}")


def single_field(text: Column) -> Column:
    """Replace delimiters and line breaks with spaces."""
    return F.translate(text, f"{DELIMITER}\r\n", "   ")


def money_text(amount: Column) -> Column:
    """Format an amount for display, e.g. 1,234.50."""
    return F.format_number(amount, 2)
