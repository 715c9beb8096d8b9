"""Tests for writing text exports and reading them back."""

from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from cartwright.plans.shop import export
from cartwright.plans.shop.listings import CART_DETAILS, top_cart_lines
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.lakehouse import EXPORTS
from tests.comparison import get_query_plan, rows_of
from tests.feeds import NOON, DST_GAP_TIME, cart, entry, write_feed

HEADER = "{}|2022-05-20 12:00:00||||||||{}"


def read_export_files(lake, name) -> list[str]:
    return [
        file.read_bytes().decode()
        for file in Path(lake.root, EXPORTS, name).glob("*.txt")
    ]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    carts = [
        cart(
            1,
            created=DST_GAP_TIME,
            totalprice=1234.5,
            guid="g",
            code=4e8,
            name="pneu|é",
        ),
        cart(2, totalprice=99.999),
        cart(3, totalprice=99.999),
        cart(4),
    ]
    entries = [
        entry(11, order=1, product=3.1e13, quantity=4, totalprice=0.1 + 0.2),
        entry(10, order=1, product=None, quantity=2, totalprice=None),
        entry(12, order=1),
        entry(12, order=3, product=9, modified=DST_GAP_TIME),
    ]
    write_feed(data_dir, CARTS, carts)
    return write_feed(data_dir, ENTRIES, entries)


def test_top_carts_export_overwrites_single_file_on_rerun(spark, shop_dir, lake):
    export.export_top_carts(spark, shop_dir, lake)
    export.export_top_carts(spark, shop_dir, lake, n=2)
    assert read_export_files(lake, "top_carts") == [
        "1|2023-03-12 02:30:00|1234.50|g|||pneu|é|400000000|6|2\n"
        "|2|\n"
        "31000000000000|4|0.30\n"
        "2|2022-05-20 12:00:00|100.00|||||||\n"
    ]


def test_top_n_ignores_stale_and_orphaned_rows(spark, tmp_path):
    for dimension in CART_DETAILS.values():
        write_feed(tmp_path, dimension, [])
    stale_carts = [cart(pk, totalprice=1000.0 + pk) for pk in range(200)]
    latest_carts = [
        cart(pk, totalprice=1.0, modified=DST_GAP_TIME) for pk in range(200)
    ]
    write_feed(
        tmp_path, CARTS, [*stale_carts, *latest_carts, cart(500, totalprice=2.0)]
    )
    orphans = [entry(pk, order=-1, totalprice=1000.0 + pk) for pk in range(200)]
    data_dir = write_feed(
        tmp_path, ENTRIES, [*orphans, entry(500, order=7, totalprice=3.0)]
    )
    carts_df = export.export_top_carts(spark, data_dir, n=2)
    assert rows_of(carts_df.select("cart_id")) == [(500,), (0,)]
    lines_df = top_cart_lines(spark, data_dir, n=2)
    assert rows_of(lines_df.select("cart_id", "entry_total")) == [(7, 3), (0, None)]


def test_legacy_export_skips_nulls_and_sorts_by_entry_text(spark, shop_dir, lake):
    export.export_carts_by_details(spark, shop_dir, lake, n=3)
    assert read_export_files(lake, "carts_by_details") == [
        "3|2022-05-20 12:00:00|100.00|1|1\n"
        "9|1|10.00\n"
        "1|2023-03-12 02:30:00|1234.50|g|pneu|é|400000000|6|2\n"
        "2\n"
        "31000000000000|4|0.30\n"
        "2|2022-05-20 12:00:00|100.00\n"
    ]


def test_cart_lines_are_contiguous_within_one_file(
    spark, awkward_dir, shop_dir, lake, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.files.maxRecordsPerFile", "7")
    export.export_all_carts(spark, shop_dir, lake)
    lines = sorted(rows_of(export.export_all_carts(spark, awkward_dir, lake)))
    records = [
        [line for *_, line in group] for _, group in groupby(lines, lambda row: row[0])
    ]
    file_contents = read_export_files(lake, "all_carts")
    assert len(file_contents) > 1
    assert sum(text.count("\n") for text in file_contents) == len(lines)
    for record in records:
        assert [line.count("|") for line in record] == [9] + [2] * (len(record) - 1)
        assert any(
            "\n".join(["", *record, ""]) in f"\n{text}" for text in file_contents
        )


def test_matches_entries_to_headers_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "200")
    entries = [f"{n}|1|0.50" for n in range(1, 301)]
    lines = [
        HEADER.format(5, ""),
        HEADER.format(6, 300),
        *entries,
        HEADER.format(7, 1),
        "||",
    ]
    (tmp_path / "carts.txt").write_text("\n".join(lines))
    assert sorted(rows_of(export.read_export(spark, str(tmp_path)))) == [
        *((6, n, NOON, n, 1, Decimal("0.50")) for n in range(1, 301)),
        (7, 1, NOON, None, None, None),
    ]


# These exports are intentionally malformed.
@pytest.mark.parametrize(
    "lines",
    [
        [HEADER.format(1, 2), "1|1|1.00"],
        [HEADER.format(1, ""), "1|1|1.00"],
        ["1|1|1.00", HEADER.format(1, "")],
        [HEADER.format(1, 1), "1|1|1.00", "cut off"],
    ],
    ids=["missing entry", "extra entry", "entry before any header", "unknown layout"],
)
def test_rejects_malformed_export(spark, tmp_path, lines):
    (tmp_path / "carts.txt").write_text("\n".join(lines))
    with pytest.raises(export.MalformedExportError, match="carts.txt, line 1"):
        export.read_export(spark, str(tmp_path))


def test_breaks_first_line_ties_by_remaining_lines_then_cart_id(spark, tmp_path):
    write_feed(tmp_path, CARTS, [cart(pk) for pk in range(5_000)])
    extra_entries = [entry(9_000, 4_000, product=1), entry(9_001, 4_001, product=2)]
    write_feed(
        tmp_path, ENTRIES, [*(entry(pk, pk) for pk in range(5_000)), *extra_entries]
    )
    records_df = export.export_carts_by_details(spark, str(tmp_path), n=4)
    assert rows_of(records_df.select("cart_id", "position")) == [
        (4001, 1),
        (4000, 2),
        (0, 3),
        (1, 4),
    ]


def test_count_includes_duplicate_and_unexpected_records(spark, tmp_path):
    lines = [
        HEADER.format(1, 1),
        "5|1|2.00",
        HEADER.format(1, 1),
        "5|1|2.00",
        HEADER.format(9, ""),
    ]
    (tmp_path / "carts.txt").write_text("\n".join(lines))
    assert rows_of(export.count_records(spark, str(tmp_path))) == [(3,)]


def test_skewed_orphan_entries_are_filtered_before_cart_window(spark, tmp_path):
    write_feed(tmp_path, CARTS, [cart(1)])
    data_dir = write_feed(
        tmp_path, ENTRIES, [entry(pk, 9 if pk else 1) for pk in range(20_000)]
    )
    lines_df = export.build_export_lines(
        CARTS.load(spark, data_dir), ENTRIES.load(spark, data_dir)
    )
    assert [row[:2] for row in lines_df.collect()] == [(1, 0), (1, 1)]
    assert (
        "LeftAnti"
        in get_query_plan(lines_df).partition("Exchange hashpartitioning(cart_id")[2]
    )
