"""Schemas, deduplication rules and column mappings for the twelve raw feeds.

Extracts overlap and arrive late, so a feed may contain several versions of a key. Jobs read a feed
with `Feed.load`, which returns one current row per key, with logical column names and exact types.

Deduplication shuffles the feed. To avoid that, shop jobs can also read from the silver layer
directory, whose tables are identified by their load timestamp column and are not cleaned again.
Jobs that need more than the current rows reject a silver directory.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents, finite_or_null, money, whole
from cartwright.functions.times import parse_date, parse_time, to_utc_ntz
from cartwright.operators.cleaning import (
    LOAD_TIMESTAMP_COLUMN,
    clean_table,
    filter_not_null,
)
from cartwright.operators.joins import is_in_ids
from cartwright.sources.files import read_parquet_schema, detect_format

ROWS_PER_ORIGIN = 5_000


class DerivedColumn(NamedTuple):
    """A logical column that is computed from a raw column."""

    source: str
    convert: Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class Feed:
    """A raw table whose first column is its key.

    A row is valid if its key and all `times` columns are non-null. Deduplication keeps the row with
    the highest `newest` or lowest `earliest` value per key; ties are broken by the remaining
    columns, ascending from left to right. `plain` maps the logical names that jobs use to raw
    columns, key first; it defaults to the raw names.
    """

    name: str
    layout: Mapping[str, str]
    plain: Mapping[str, str | DerivedColumn] = field(default_factory=dict)
    times: tuple[str, ...] = ()
    newest: tuple[str, ...] = ()
    earliest: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.layout))

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.layout.items())

    @property
    def precedence(self) -> list[Column]:
        return [*map(F.desc, self.newest), *map(F.asc, self.earliest)]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read raw rows from `<data_dir>/<name>.parquet`, a file or a single-schema directory."""
        path = f"{data_dir}/{self.name}.parquet"
        try:
            raw_df = spark.read.schema(self.schema).parquet(path)
        except AnalysisException as error:
            if self._read_silver(spark, data_dir) is None:
                raise
            raise ValueError(
                f"This job needs the raw {self.name}, not a silver layer"
            ) from error
        source_schema = read_parquet_schema(raw_df)
        if source_schema.toNullable() == raw_df.schema:
            return raw_df
        return self.conform(spark.read.schema(source_schema).parquet(path), path)

    def read_any(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the silver table if present, otherwise the raw feed. Both include all current rows."""
        silver_df = self._read_silver(spark, data_dir)
        return self.read(spark, data_dir) if silver_df is None else silver_df

    def conform(self, source_df: DataFrame, path: str) -> DataFrame:
        """Select the feed's columns by case-insensitive name and cast them to the declared types.

        Extra columns are ignored, and missing ones raise `ValueError`. Malformed values become null.
        """
        source_fields = {column.name.lower(): column for column in source_df.schema}
        if missing := [name for name in self.layout if name not in source_fields]:
            raise ValueError(f"{path} lacks the column {', '.join(missing)}")

        def cast_column(name: str, dtype: str) -> Column | str:
            source_type = source_fields[name].dataType.simpleString()
            if (source_fields[name].name, source_type) == (name, dtype):
                return name
            value = source_df[source_fields[name].name]
            if (source_type, dtype) == ("string", "timestamp_ntz"):
                return parse_time(value, fractions=True).alias(name)
            if (source_type, dtype) == ("timestamp", "timestamp_ntz"):
                return to_utc_ntz(value).alias(name)
            return value.try_cast(dtype).alias(name)

        return source_df.select(
            [cast_column(*column) for column in self.layout.items()]
        )

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Parse string timestamps. Malformed timestamps, NaN and infinity become null."""
        return raw_df.withColumns(self._parsed(raw_df))

    def raw_order(self, raw_df: DataFrame) -> list[Column]:
        """Return the order `clean` uses to rank a key's versions, for rows that must stay unparsed."""
        parsed_columns = self._parsed(raw_df)
        tiebreakers = [
            parsed_columns.get(name, F.col(name))
            for name in raw_df.columns
            if name != self.key
        ]
        return [
            *self.precedence,
            *map(F.asc_nulls_last, [*tiebreakers, *parsed_columns]),
        ]

    def valid(self, raw_df: DataFrame) -> DataFrame:
        """Return every version whose key and parsed timestamps are non-null."""
        return filter_not_null(self.parse(raw_df), self.key, *self.times)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate to the current version of each key, keeping the raw column names."""
        return clean_table(self.parse(raw_df), self.key, self.times, self.precedence)

    def narrow(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Prune to the raw columns that determine the current value of the given logical columns.

        Ties are broken from left to right, so columns after the last required one cannot affect the
        result. Spark cannot infer this, and would otherwise read and shuffle them all.
        """
        return raw_df.select(self._deciding(columns))

    def narrow_schema(self, *columns: str) -> str:
        """Return the DDL schema of the output of `narrow`."""
        return ", ".join(
            f"{name} {self.layout[name]}" for name in self._deciding(columns)
        )

    def plain_columns(self, *columns: str) -> list[Column]:
        """Build expressions for the key and the given logical columns, or for all by default."""
        mapping = {name: self._column(name) for name in self._with_key(columns)}
        return [c.convert(F.col(c.source)).alias(name) for name, c in mapping.items()]

    def typed(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select `plain_columns` from raw or cleaned rows."""
        return df.select(self.plain_columns(*columns))

    def current(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Return the key and the given logical columns for the current version of each key."""
        return self.typed(self.clean(self.narrow(raw_df, *columns)), *columns)

    def leaders(
        self, raw_df: DataFrame, rank_by: str, num_candidates: int, *columns: str
    ) -> DataFrame:
        """Return the top `current` rows by `rank_by`, using two scans.

        Only the keys of the top `num_candidates` versions are deduplicated. Any current row above
        the lowest candidate must itself be a candidate; the number of such rows is not known in
        advance.
        """
        source = self._column(rank_by).source
        sorted_df = (
            self.valid(raw_df)
            .select(self.key, source)
            .orderBy(F.desc_nulls_last(source))
        )
        candidates = self.typed(sorted_df.limit(num_candidates), rank_by).collect()
        candidate_versions = raw_df.filter(
            is_in_ids(self.key, (key for key, _ in candidates))
        )
        threshold = min(
            (value for _, value in candidates if value is not None), default=None
        )
        return self.current(candidate_versions, rank_by, *columns).filter(
            F.col(rank_by) > threshold
        )

    def load(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Load the feed's `current` rows from `data_dir`."""
        if (silver_df := self._read_silver(spark, data_dir)) is not None:
            return self.typed(silver_df, *columns)
        return self.current(self.read(spark, data_dir), *columns)

    def load_versions(
        self, spark: SparkSession, data_dir: str, *columns: str
    ) -> DataFrame:
        """Like `load`, but keep every valid version and duplicate of each key. Needs no shuffle."""
        return self.typed(self.valid(self.read(spark, data_dir)), *columns)

    def load_any(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Like `load` or `load_versions`, whichever avoids a shuffle. Both return the same keys."""
        return self.typed(self.valid(self.read_any(spark, data_dir)), *columns)

    def _read_silver(self, spark: SparkSession, data_dir: str) -> DataFrame | None:
        table_dir = f"{data_dir}/{self.name}"
        if (fmt := detect_format(spark, table_dir)) is None:
            return None
        df = spark.read.load(table_dir, fmt)
        return df.select(*self.layout) if LOAD_TIMESTAMP_COLUMN in df.columns else None

    def _parsed(self, raw_df: DataFrame) -> dict[str, Column]:
        parsed_columns = {}
        for name, dtype in raw_df.dtypes:
            if dtype in ("double", "float"):
                parsed_columns[name] = finite_or_null(F.col(name))
            elif dtype == "string" and name in self.times:
                parsed_columns[name] = parse_time(F.col(name))
        return parsed_columns

    def _with_key(self, columns: tuple[str, ...]) -> list[str]:
        all_columns = list(self.plain or self.layout)
        return (
            list(dict.fromkeys([all_columns[0], *columns])) if columns else all_columns
        )

    def _deciding(self, columns: tuple[str, ...]) -> list[str]:
        raw_columns = list(self.layout)
        last_index = max(
            raw_columns.index(self._column(name).source)
            for name in self._with_key(columns)
        )
        dedup_columns = {*self.times, *self.newest, *self.earliest}
        return [
            name
            for i, name in enumerate(raw_columns)
            if i <= last_index or name in dedup_columns
        ]

    def _column(self, name: str) -> DerivedColumn:
        column = self.plain[name] if self.plain else name
        return (
            DerivedColumn(column, lambda col: col)
            if isinstance(column, str)
            else column
        )


def _build_versioned_feed(
    name: str,
    key: str,
    layout: Mapping[str, str],
    plain: Mapping[str, str | DerivedColumn],
    time_type: str = "timestamp_ntz",
) -> Feed:
    """Build a shop feed that starts with a key and creation and modification timestamps."""
    return Feed(
        name,
        layout={
            "pk": "bigint",
            "createdts": time_type,
            "modifiedts": time_type,
            **layout,
        },
        plain={
            key: "pk",
            "created_ts": "createdts",
            "modified_ts": "modifiedts",
            **plain,
        },
        times=("createdts", "modifiedts"),
        newest=("modifiedts",),
    )


CARTS = _build_versioned_feed(
    "carts",
    "cart_id",
    layout={
        "p_totalprice": "double",
        "p_user": "bigint",
        "p_site": "bigint",
        "p_deliveryaddress": "bigint",
        "p_paymentmode": "bigint",
        "p_paymentinfo": "bigint",
        "p_code": "double",
        "p_guid": "string",
        "p_statusinfo": "string",
        "p_name": "string",
        "batch_no": "int",
    },
    plain={
        "cart_total": DerivedColumn("p_totalprice", money),
        "cart_total_unrounded": "p_totalprice",
        "user_id": "p_user",
        "site_id": "p_site",
        "address_id": "p_deliveryaddress",
        "payment_mode_id": "p_paymentmode",
        "payment_info_id": "p_paymentinfo",
        "cart_code": DerivedColumn("p_code", whole),
        "guid": "p_guid",
        "status_info": "p_statusinfo",
        "cart_name": "p_name",
    },
)

ENTRIES = _build_versioned_feed(
    "cart_entries",
    "entry_id",
    layout={
        "p_order": "bigint",
        "p_product": "double",
        "p_quantity": "double",
        "p_totalprice": "double",
        "typepkstring": "bigint",
        "ownerpkstring": "bigint",
        "batch_no": "int",
    },
    plain={
        "cart_id": "p_order",
        "product_id": DerivedColumn("p_product", whole),
        "quantity": DerivedColumn("p_quantity", whole),
        "entry_total": DerivedColumn("p_totalprice", money),
        "entry_total_unrounded": "p_totalprice",
    },
)

ADDRESSES = _build_versioned_feed(
    "addresses",
    "address_id",
    layout={"p_region": "bigint", "p_postalcode": "string"},
    plain={"region_id": "p_region", "postal_code": "p_postalcode"},
)

USERS = _build_versioned_feed(
    "shop_users",
    "user_id",
    layout={"p_uid": "string"},
    plain={"uid": "p_uid"},
    time_type="string",
)

REGIONS = _build_versioned_feed(
    "regions",
    "region_id",
    layout={"p_isocodeshort": "string"},
    plain={"state_code": "p_isocodeshort"},
)

PAYMENT_MODES = _build_versioned_feed(
    "payment_modes",
    "payment_mode_id",
    layout={"p_code": "string"},
    plain={"payment_code": "p_code"},
)

PAYMENT_INFOS = Feed(
    "payment_infos",
    layout={"pk": "bigint", "p_installments": "int"},
    plain={"payment_info_id": "pk", "installments": "p_installments"},
)

SITES = Feed(
    "sites",
    layout={"itempk": "bigint", "p_name": "string"},
    plain={"site_id": "itempk", "site_name": "p_name"},
)

SHOP_FEEDS = (
    CARTS,
    ENTRIES,
    ADDRESSES,
    PAYMENT_INFOS,
    USERS,
    REGIONS,
    PAYMENT_MODES,
    SITES,
)

TEAMS = Feed("teams", layout={"team_id": "bigint", "team_name": "string"})

MATCHES = Feed(
    "league_matches",
    layout={
        "match_id": "bigint",
        "home_id": "bigint",
        "away_id": "bigint",
        "home_goals": "int",
        "away_goals": "int",
        "batch_no": "int",
    },
    earliest=("batch_no",),
)

PAYMENTS = Feed(
    "payments",
    layout={
        "payment_id": "bigint",
        "buyer": "string",
        "seller": "string",
        "paid_on": "string",
        "amount": "float",
    },
    plain={
        "payment_id": "payment_id",
        "buyer": "buyer",
        "seller": "seller",
        "paid_on": DerivedColumn("paid_on", parse_date),
        "amount": DerivedColumn("amount", cents),
    },
)

EMPLOYEES = Feed(
    "employees",
    layout={
        "employee_id": "bigint",
        "employee_name": "string",
        "salary": "int",
        "manager_id": "bigint",
    },
)

ALL_FEEDS = (*SHOP_FEEDS, TEAMS, MATCHES, PAYMENTS, EMPLOYEES)


def enforce_not_null(df: DataFrame) -> DataFrame:
    """Fail the job on the first null that is read. File readers ignore NOT NULL in a schema."""
    return df.select(
        [
            F.coalesce(c, F.raise_error(f"{c} must not be null")).alias(c)
            for c in df.columns
        ]
    )


def with_origin_salt(raw_df: DataFrame) -> DataFrame:
    """Add `origin`, a hash of each row's source file path and row index bucket.

    This salt can separate even exact duplicates, and is deterministic across retries.
    """
    row_bucket = F.floor(F.col("_metadata.row_index") / ROWS_PER_ORIGIN)
    return raw_df.withColumn("origin", F.xxhash64("_metadata.file_path", row_bucket))


def list_batch_numbers(*feeds: DataFrame) -> list[int]:
    """Return the distinct `batch_no` values across the raw feeds, in ascending order."""
    batch_rows = (feed.select("batch_no").distinct().collect() for feed in feeds)
    return sorted({row.batch_no for rows in batch_rows for row in rows})
