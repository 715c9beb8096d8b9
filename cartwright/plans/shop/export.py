"""Export carts as pipe-delimited text: a header line per cart, then one line per entry.

Keys, codes and quantities are written as integers, money with two decimals, times to the second.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents, zero_if_null
from cartwright.functions.text import join_fields, single_field, split_fields
from cartwright.functions.times import time_text
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import (
    ROW_COUNT_COLUMN,
    ROWS_PER_SALT,
    compute_group_sizes,
    semi_join,
    is_in_ids,
    plan_skew_splits,
)
from cartwright.operators.ranking import top_n_rows
from cartwright.operators.running import running_max, with_running_aggregates
from cartwright.plans.shop.listings import LISTED_ROWS, SHORTLIST_FACTOR, nest_entries
from cartwright.plans.shop.model import LINE_COLUMNS
from cartwright.sources.delimited import (
    read_numbered_lines,
    write_text_file,
    write_text_partitions,
)
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.lakehouse import EXPORTS, Lakehouse
from cartwright.sources.scratch import checkpoint, materialize, take_as_literal_df

# Field order for header and entry lines, with the types used when parsing them.
HEADER_LAYOUT = {
    "cart_id": "bigint",
    "created_ts": "timestamp_ntz",
    "cart_total": "decimal(18,2)",
    "guid": "string",
    "payment_mode_id": "bigint",
    "status_info": "string",
    "cart_name": "string",
    "cart_code": "bigint",
    "total_quantity": "bigint",
    "count_entries": "bigint",
}
ENTRY_LAYOUT = {
    "product_id": "bigint",
    "quantity": "bigint",
    "entry_total": "decimal(18,2)",
}

MAX_LISTED_ENTRIES = 50_000
EXPORT_FILE = "carts.txt"
EXPORTED_CART_COLUMNS = tuple(name for name in HEADER_LAYOUT if name in CARTS.plain)


class MalformedExportError(ValueError):
    """Raised when an export does not match the layout or a header has the wrong entry count."""


def _format_record(
    layout: Mapping[str, str],
    get_field: Callable[[str], Column] = F.col,
    keep_empty: bool = True,
    parseable: bool = False,
) -> Column:
    formatters = {"timestamp_ntz": time_text, "decimal(18,2)": cents}
    if parseable:
        formatters["string"] = single_field
    fields = (
        formatters[dtype](get_field(name)) if dtype in formatters else get_field(name)
        for name, dtype in layout.items()
    )
    return join_fields(fields, keep_empty)


def build_cart_records(
    carts: DataFrame, entries: DataFrame, keep_empty: bool = True
) -> DataFrame:
    """Add each cart's `header` line and `details`, its newline-separated entry lines.

    Text is not escaped. If `keep_empty` is false, null fields and their delimiters are omitted.
    """
    lines = F.transform(
        "entries",
        lambda entry: _format_record(ENTRY_LAYOUT, entry.getField, keep_empty),
    )
    header = _format_record(HEADER_LAYOUT, keep_empty=keep_empty)
    nested = nest_entries(carts, entries)
    return nested.withColumns({"header": header, "details": F.concat_ws("\n", lines)})


def top_carts_by_total(
    carts: DataFrame, n: int = LISTED_ROWS, candidates: DataFrame | None = None
) -> DataFrame:
    """Return the top `n` carts by unrounded total, breaking ties by lowest cart ID."""
    by_total = [F.desc_nulls_last("cart_total_unrounded"), F.asc("cart_id")]
    return top_n_rows(carts, by_total, n, candidates)


def write_records(
    records: DataFrame, export_dir: str, n: int = LISTED_ROWS
) -> DataFrame:
    """Overwrite `export_dir` with one text file of the top `n` records by `position`; return them."""
    ordered = records.select("cart_id", "position", "header", "details").orderBy(
        "position"
    )
    records = take_as_literal_df(ordered, n)
    record_text = F.concat_ws("\n", "header", F.nullif("details", F.lit("")))
    write_text_file(records, record_text, ["position"], export_dir, EXPORT_FILE)
    return records


def count_records(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the number of cart records in `export_dir` as `row_count`.

    Headers are matched by their leading fields because unescaped text can span multiple lines.
    """
    is_record_start = F.col("value").rlike(
        r"^-?\d+\|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\||$)"
    )
    return spark.read.text(export_dir).agg(
        F.count_if(is_record_start).alias("row_count")
    )


def _load_candidate_entries(
    spark: SparkSession, data_dir: str, carts: DataFrame
) -> DataFrame:
    """Load a superset of the current entries of a few carts, filtering before deduplication.

    Entries can move between carts, so the filter keeps all versions of any entry that ever belonged
    to one of `carts`. Above `MAX_LISTED_ENTRIES` keys, this falls back to cleaning the full feed.
    """
    raw_entries = ENTRIES.read_any(spark, data_dir)
    in_carts = is_in_ids(
        "p_order", (key for (key,) in carts.select("cart_id").collect())
    )
    keys = (
        raw_entries.filter(in_carts)
        .select(ENTRIES.key)
        .distinct()
        .take(MAX_LISTED_ENTRIES + 1)
    )
    if len(keys) <= MAX_LISTED_ENTRIES:
        raw_entries = raw_entries.filter(
            is_in_ids(ENTRIES.key, (key for (key,) in keys))
        )
    return ENTRIES.current(raw_entries, *LINE_COLUMNS)


@job
def export_top_carts(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    n: int = LISTED_ROWS,
) -> DataFrame:
    """Export the `n` carts with the highest totals as one text file."""
    lake = lake or Lakehouse.scratch(spark)
    raw_carts = CARTS.read_any(spark, data_dir)
    total_col = "cart_total_unrounded"
    candidates = CARTS.leaders(
        raw_carts, total_col, SHORTLIST_FACTOR * n, *EXPORTED_CART_COLUMNS
    )
    carts = top_carts_by_total(
        CARTS.current(raw_carts, total_col, *EXPORTED_CART_COLUMNS), n, candidates
    )
    records = build_cart_records(carts, _load_candidate_entries(spark, data_dir, carts))
    return write_records(records, lake.path(EXPORTS, "top_carts"), n)


@job
def export_carts_by_details(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    n: int = LISTED_ROWS,
) -> DataFrame:
    """Export the top `n` carts by descending entry text in the legacy format, omitting null fields.

    A newline sorts before any character in a line, so carts rank by their first line and then by
    whether they have a second. Only multi-line carts whose first line reaches the top-`n` cutoff
    need their full text to break ties, and only the final `n` carts need a header.
    """
    lake = lake or Lakehouse.scratch(spark)
    entries = ENTRIES.load(spark, data_dir, *LINE_COLUMNS)
    line = _format_record(ENTRY_LAYOUT, keep_empty=False)
    lines = materialize(
        entries.select("cart_id", "entry_id", line.alias("line")), "entry-lines"
    )
    first_lines = lines.groupBy("cart_id").agg(
        F.min_by("line", "entry_id").alias("details"),
        (F.count("*") > 1).alias("has_more"),
    )
    raw_carts = CARTS.read_any(spark, data_dir)
    prefixes = CARTS.current(raw_carts, "cart_id").join(first_lines, "cart_id", "left")
    prefixes = materialize(
        prefixes.fillna({"details": "", "has_more": False}), "first-lines"
    )
    top_prefixes = top_n_rows(
        prefixes, [F.desc("details"), F.desc("has_more"), F.asc("cart_id")], n
    )

    cutoff = top_prefixes.agg(F.min("details")).scalar()
    multiline_ids = prefixes.filter(
        F.col("has_more") & (F.col("details") >= cutoff)
    ).select("cart_id")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("entry_id", "line")))["line"], "\n"
    )
    full_details = (
        semi_join(lines, multiline_ids).groupBy("cart_id").agg(text.alias("details"))
    )
    candidates = full_details.union(
        top_prefixes.filter("NOT has_more").select(full_details.columns)
    )
    ranked = top_n_rows(candidates, [F.desc("details"), F.asc("cart_id")], n).drop(
        "details"
    )

    cart_versions = semi_join(
        raw_carts, ranked.select(F.col("cart_id").alias(CARTS.key))
    )
    current_carts = CARTS.current(cart_versions, *EXPORTED_CART_COLUMNS)
    carts = take_as_literal_df(current_carts.join(ranked, "cart_id"), n)
    records = build_cart_records(
        carts, _load_candidate_entries(spark, data_dir, carts), keep_empty=False
    )
    return write_records(records, lake.path(EXPORTS, "carts_by_details"), n)


def build_export_lines(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `cart_id`, `line_no` and `line`: each cart's header as line 0, then its entries by ID.

    Delimiters and line breaks in text fields are replaced with spaces to keep lines parseable. A
    cart's lines must go to one file, so they are contiguous and sorted within one partition. They
    stay as separate rows, which can spill, rather than being collected into one value. Large groups
    of orphaned entries are dropped before the window shuffle to avoid skew.
    """
    cart_layout = {name: HEADER_LAYOUT[name] for name in EXPORTED_CART_COLUMNS}
    headers = carts.select(
        "cart_id", _format_record(cart_layout, parseable=True).alias("text")
    )
    entries = filter_not_null(entries, "cart_id")
    hot_keys = compute_group_sizes(entries, ["cart_id"]).filter(
        F.col(ROW_COUNT_COLUMN) > ROWS_PER_SALT
    )
    orphan_keys = hot_keys.join(carts, "cart_id", "left_anti")
    orphan_keys = plan_skew_splits(orphan_keys, ["cart_id"], ROWS_PER_SALT)
    lines = entries.join(orphan_keys, "cart_id", "left_anti").select(
        "cart_id", "entry_id", "quantity", _format_record(ENTRY_LAYOUT).alias("text")
    )
    line_window = Window.partitionBy("cart_id").orderBy(F.asc_nulls_first("entry_id"))
    cart_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_header = F.isnull("entry_id")
    totals = [F.col("total_quantity"), F.nullif("count_entries", F.lit(0))]
    line = F.when(is_header, join_fields([F.col("text"), *totals])).otherwise(
        F.col("text")
    )
    return (
        headers.unionByName(lines, allowMissingColumns=True)
        .withColumns(
            {
                "line_no": F.row_number().over(line_window) - 1,
                "is_known_cart": F.bool_or(is_header).over(cart_window),
                "total_quantity": F.sum("quantity").over(cart_window),
                "count_entries": F.count("entry_id").over(cart_window),
            }
        )
        .filter("is_known_cart")
        .sortWithinPartitions("cart_id", "entry_id")
        .select("cart_id", "line_no", line.alias("line"))
    )


def _load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_export_lines(
        CARTS.load(spark, data_dir, *EXPORTED_CART_COLUMNS),
        ENTRIES.load(spark, data_dir, *LINE_COLUMNS),
    )


@job
def export_all_carts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Export all carts as parseable text across multiple files, keeping each cart's lines together."""
    lake = lake or Lakehouse.scratch(spark)
    lines = checkpoint(_load_export_lines(spark, data_dir))
    write_text_partitions(lines.select("line"), lake.path(EXPORTS, "all_carts"))
    return lines


def _parse_record(layout: Mapping[str, str], *names: str) -> Column:
    """Parse the named fields into a struct, or null if the field count does not match the layout."""
    fields = split_fields(F.col("value"))
    raw_values = {
        name: F.nullif(fields[list(layout).index(name)], F.lit("")) for name in names
    }
    typed_values = (
        value.cast(layout[name]).alias(name) for name, value in raw_values.items()
    )
    return F.when(F.size(fields) == len(layout), F.struct(*typed_values))


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse an export into typed entry rows, each assigned to the cart of the preceding header.

    Raises `MalformedExportError` unless every line matches a layout and every header is followed
    by its declared number of entry lines.
    """
    parsed = read_numbered_lines(
        spark,
        export_dir,
        _parse_record(HEADER_LAYOUT, "cart_id", "created_ts", "count_entries").alias(
            "header"
        ),
        _parse_record(ENTRY_LAYOUT, *ENTRY_LAYOUT).alias("entry"),
    )
    last_header = running_max(
        F.when(F.isnotnull("header"), F.struct("place", "header.*"))
    )
    forward_filled = with_running_aggregates(
        parsed, ["file_id"], ["place"], cart=last_header
    )
    lines = materialize(forward_filled.drop("header", "file"), "attributed-lines")
    _check_entry_counts(lines, parsed.select("file_id", "file"))
    return lines.filter(F.isnotnull("entry")).select(
        "cart.cart_id",
        (F.col("place") - F.col("cart.place")).cast("int").alias("line_no"),
        "cart.created_ts",
        "entry.*",
    )


def _check_entry_counts(lines: DataFrame, file_names: DataFrame) -> None:
    expected_count = zero_if_null("cart.count_entries").alias("announced")
    records = lines.groupBy(
        "file_id", F.col("cart.place").alias("header_at"), expected_count
    ).agg(
        F.count("entry").alias("entries"),
        F.count("*").alias("lines"),
        F.min("place").alias("start"),
    )
    counts_match = (F.col("entries") == F.col("announced")) & (
        F.col("lines") == F.col("entries") + 1
    )
    for malformed in records.filter(F.isnull("header_at") | ~counts_match).take(1):
        file_name = (
            file_names.filter(F.col("file_id") == malformed.file_id).first().file
        )
        raise MalformedExportError(
            f"{file_name}, line {malformed.start}: expected a header and {malformed.announced} entries, "
            f"but {malformed.entries} of the {malformed.lines} lines there are entries"
        )


@job
def import_cart_export(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Export all carts, then parse the export back into typed, validated entry rows."""
    export_dir = (lake or Lakehouse.scratch(spark)).path(EXPORTS, "all_carts")
    write_text_partitions(
        _load_export_lines(spark, data_dir).select("line"), export_dir
    )
    return read_export(spark, export_dir)
