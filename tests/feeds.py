"""Small feeds for tests. All names, logins and corrupted values are synthetic."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cartwright.sources.feeds import Feed

NOON = datetime(2022, 5, 20, 12)
# This local time does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2023, 3, 12, 2, 30)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
TEXTS = [
    None,
    "plain",
    "Plain",
    " padded ",
    "a|b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "é",
    "é",
    "～",
    "\U0001f6d2",
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 1e30]
PRICES = [
    0.0,
    0.0,
    0.0,
    0.00004,
    0.005,
    1.005,
    2.67495,
    19.9,
    19.9,
    1234.5649999999,
    -7.125,
]
# Monthly entry counts for one product: growth, a plateau, growth across a year boundary,
# a month with no entries, then growth again.
MONTHLY_ENTRIES = [1, 2, 3, 3, 4, 1, 2, 3, 5, 0, 6, 7]


def write_feed(
    data_dir: Path, feed: Feed, rows: Iterable[Mapping | Sequence], part: int = 0
) -> str:
    """Write one Parquet part file for a feed under `data_dir`.

    Rows can be mappings or positional sequences. Omitted columns are null.
    """
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in feed.layout.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(feed.layout, row)) for row in rows
    ]
    feed_dir = data_dir / f"{feed.name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), feed_dir / f"part-{part}.parquet"
    )
    return str(data_dir)


def cart(pk, created=NOON, modified=NOON, batch_no=1, **columns) -> dict:
    """Build a raw cart row. Pass `columns` without their `p_` prefix."""
    values = {f"p_{name}": value for name, value in columns.items()}
    return {
        "pk": pk,
        "createdts": created,
        "modifiedts": modified,
        "batch_no": batch_no,
        **values,
    }


def entry(pk, order, product=1, quantity=1, totalprice=10.0, **columns) -> dict:
    """Build a raw cart entry row."""
    line_item = {
        "order": order,
        "product": product,
        "quantity": quantity,
        "totalprice": totalprice,
    }
    return cart(pk, **line_item, **columns)


def generate_edge_case_rows(feed: Feed) -> list:
    """Generate rows with nulls, ties, duplicates, conflicts, orphan and hot keys, and boundary values."""
    rng = _RandomDataGenerator(feed.name)
    rows = _GENERATORS[feed.name](rng)
    rng.shuffle(rows)
    return rows


class _RandomDataGenerator(Random):
    def or_null(self, value, null_rate=0.04):
        return None if self.random() < null_rate else value

    def key(self, num_keys, hot_key_rate=0.3):
        """Return a random nullable key, skewed towards the hot key 1."""
        return self.or_null(
            1 if self.random() < hot_key_rate else self.randint(1, num_keys)
        )

    def time(self):
        days = self.choice(
            [-400, -102, -72, -71, -41, -30, -1, 0, 0, 0, 30, 31, 60, 90, 91]
        )
        minutes = self.choice([0, 0, 30, 60, 90, 210, 1290])
        micros = self.choice([0, 0, 0, 1, -1])
        return self.or_null(
            DST_GAP_TIME + timedelta(days, minutes=minutes, microseconds=micros)
        )

    def number(self, valid_values):
        return self.choice(INVALID_NUMBERS if self.random() < 0.08 else valid_values)

    def versions(self, count, make_row, keep=3):
        """Generate rows, then add duplicates and versions that share the first `keep` columns."""
        rows = [make_row() for _ in range(count)]
        for row in self.choices(rows, k=count // 4):
            split_index = self.randint(keep, len(row))
            rows.append(row[:split_index] + make_row()[split_index:])
        return rows


def _generate_carts(d: _RandomDataGenerator) -> list:
    def make_row():
        foreign_keys = (
            d.key(28),
            d.key(5),
            d.key(30),
            d.key(6),
            d.or_null(d.key(24), 0.4),
        )
        texts = (
            d.or_null(f"guid-{d.randint(1, 9)}"),
            d.choice(TEXTS),
            d.choice([*TEXTS, ""]),
        )
        return (
            d.key(200, 0.1),
            d.time(),
            d.time(),
            d.number(PRICES),
            *foreign_keys,
            d.number([4e8, 17.9]),
            *texts,
            d.choice([1, 2, 4]),
        )

    monthly_carts = [
        cart(1000 + n, NOON + timedelta(30 * n)) for n in range(len(MONTHLY_ENTRIES))
    ]
    return d.versions(400, make_row) + monthly_carts


def _generate_entries(d: _RandomDataGenerator) -> list:
    def make_row():
        product = d.number(
            [3.1e13 + d.randint(0, 5), 3.1e13 + d.randint(0, 40), 9.0, 9.5, -2.0]
        )
        return (
            d.key(1500, 0.1),
            d.time(),
            d.time(),
            d.key(190, 0.2),
            product,
            d.number([0.0, 1.0, 2.0, 2.9, -1.5]),
            d.number(PRICES),
            d.key(2),
            d.key(2),
            d.choice([1, 3, 4]),
        )

    trend_entries = [
        (2000 + 10 * month + n, NOON, NOON, 1000 + month, 77.0, 1.0, 5.0, None, None, 1)
        for month, num_entries in enumerate(MONTHLY_ENTRIES)
        for n in range(num_entries)
    ]
    return d.versions(1100, make_row) + trend_entries


def _generate_users(d: _RandomDataGenerator) -> list:
    malformed = [
        "0000-00-00 00:00:00",
        "28/02/2021 20:25",
        "2021-02-30 10:00:00",
        "",
        "2021-1-5 10:00:00",
        "2021-01-05 10:00:00 ",
        "2021-01-05",
    ]

    def make_timestamp():
        value = d.time()
        return (
            d.choice(malformed)
            if d.random() < 0.1
            else value and f"{value:%Y-%m-%d %H:%M:%S}"
        )

    return d.versions(
        60,
        lambda: (
            d.key(25, 0),
            make_timestamp(),
            make_timestamp(),
            d.choice([*TEXTS, "anonymous"]),
        ),
    )


def _generate_matches(d: _RandomDataGenerator) -> list:
    def make_row():
        home_team = d.choice([1, d.randint(1, 12)])
        goals = (d.randint(-1, 3), d.randint(-1, 1))
        return (
            d.randint(1, 300),
            home_team,
            d.randint(1, 12),
            *goals,
            d.choice([1, 2, 5]),
        )

    return d.versions(300, make_row, keep=1)


def _generate_payments(d: _RandomDataGenerator) -> list:
    dates = [
        None,
        "",
        "2022-02-30",
        "15/03/2021",
        "2021-1-5",
        "2021-01-31",
        "2021-02-01",
        "2021-02-01",
        "2022-02-01",
    ]
    amounts = [1024.0, 1023.99, 512.0, 0.01, 0.125, 0.0, 300.1, -512.0, -1024.0]
    sellers = [*TEXTS, *(f"seller {n}" for n in range(60)), *["hot"] * 40]
    return [
        (
            i * 2**40 - 5,
            d.choice(TEXTS),
            d.choice(sellers),
            d.choice(dates),
            d.number(amounts),
        )
        for i in range(500)
    ]


def _generate_employees(d: _RandomDataGenerator) -> list:
    """Generate an employee hierarchy with edge cases.

    Includes two roots, an unknown manager, cycles of length 1, 2 and 7, and a 40-level chain,
    with additional reports under all of them.
    """
    manager_indices = [
        None,
        None,
        999,
        3,
        5,
        4,
        7,
        8,
        9,
        10,
        11,
        12,
        6,
        0,
        *range(13, 52),
    ]
    while len(manager_indices) < 160:
        last_index = len(manager_indices) - 1
        manager_indices.append(
            d.choice([1, d.randint(2, 12), d.randint(0, last_index), last_index])
        )
    ids = d.sample(range(-100, 5000), 1000)
    salaries = [None, 0, 0, -5, 1000, 1999, 2000, 4000, 9000, 2**30, 2**31 - 1]
    return [
        (
            ids[i],
            d.choice(TEXTS),
            d.choice(salaries),
            None if manager is None else ids[manager],
        )
        for i, manager in enumerate(manager_indices)
    ]


_GENERATORS = {
    "carts": _generate_carts,
    "cart_entries": _generate_entries,
    "addresses": lambda d: d.versions(
        50,
        lambda: (
            d.key(27, 0.1),
            d.time(),
            d.time(),
            d.key(9),
            d.choice(["0131-0", "", None]),
        ),
    ),
    "shop_users": _generate_users,
    "regions": lambda d: d.versions(
        20,
        lambda: (
            d.key(8, 0.1),
            d.time(),
            d.time(),
            d.choice(["AB", "ab", "CD", "EF", None]),
        ),
    ),
    "payment_modes": lambda d: d.versions(
        12,
        lambda: (d.key(5, 0.1), d.time(), d.time(), d.choice(["card", "Card", None])),
    ),
    "payment_infos": lambda d: [
        (d.key(20), d.or_null(d.randint(1, 3), 0.3)) for _ in range(40)
    ],
    "sites": lambda d: [(d.key(4), d.choice(TEXTS)) for _ in range(12)],
    "teams": lambda d: [
        (team, d.choice(TEXTS[1:])) for team in (*range(1, 11), 20, 21)
    ],
    "league_matches": _generate_matches,
    "payments": _generate_payments,
    "employees": _generate_employees,
}
