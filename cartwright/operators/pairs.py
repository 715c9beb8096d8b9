"""Count item co-occurrences in baskets while handling skew from large baskets.

No basket is collected into a single row, sent to a single task or truncated. When all pairs are
needed, large baskets are tiled. When only frequent or top pairs are needed, infrequent items are
pruned first, and a giant basket only pairs items that also occur in enough other giant baskets.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.numbers import zero_if_null
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import (
    SPLIT_COUNT_COLUMN,
    ROW_COUNT_COLUMN,
    compute_group_sizes,
    join_dimension,
    plan_skew_splits,
)
from cartwright.operators.ranking import top_n_per_group
from cartwright.operators.running import running_count, with_running_aggregates
from cartwright.sources.scratch import materialize

ITEMS_PER_CHUNK = 128
GIANT_BASKET_ITEMS = 1_000
MAX_GIANT_BASKETS = 63


@dataclass(frozen=True)
class Baskets:
    """Distinct (`basket`, `item`) rows and the basket sizes.

    `sizes` has a row for each basket that needs tiling, and one with a null `basket` for the rest.
    """

    items: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, items: DataFrame) -> Self:
        """Create lazily evaluated baskets for use in a single query."""
        large_basket = F.when(
            F.col(ROW_COUNT_COLUMN) > ITEMS_PER_CHUNK, F.col("basket")
        ).alias("basket")
        sizes = compute_group_sizes(items, ["basket"]).groupBy(large_basket)
        return cls(
            items,
            sizes.agg(
                F.max(ROW_COUNT_COLUMN).alias(ROW_COUNT_COLUMN),
                F.count("*").alias("baskets"),
            ),
        )

    @classmethod
    def stored(cls, items: DataFrame) -> Self:
        """Create materialized baskets for reuse across queries."""
        baskets = cls.of(materialize(items, "basket-items"))
        return replace(baskets, sizes=materialize(baskets.sizes, "basket-sizes"))

    def count(self) -> int:
        """Return the number of baskets before any filtering."""
        return self.sizes.agg(F.sum("baskets")).first()[0] or 0

    def pairs(self, *shared_cols: str) -> DataFrame:
        """Return one row per basket and pair with `item1 < item2` and matching `shared_cols`.

        Other columns appear twice, suffixed 1 and 2. Large baskets are hashed into chunks. Each
        pair of chunks forms a tile with its own join key, spreading the self-join over the cluster.
        """
        keys = ["basket", *shared_cols]
        num_chunks = F.coalesce(SPLIT_COUNT_COLUMN, F.lit(1))
        skew_splits = plan_skew_splits(self.sizes, ["basket"], ITEMS_PER_CHUNK)
        tiles = (
            self.items.join(skew_splits, "basket", "left")
            .withColumn("_chunk", F.pmod(F.hash("item"), num_chunks))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
            .withColumn("_low", F.least("_chunk", "_other"))
            .withColumn("_high", F.greatest("_chunk", "_other"))
        )
        join_keys = [*keys, "_low", "_high"]
        item_cols = [
            "_chunk",
            *(name for name in self.items.columns if name not in keys),
        ]
        left, right = (
            tiles.select(
                *join_keys, *(F.col(name).alias(name + side) for name in item_cols)
            )
            for side in "12"
        )
        belongs_to_tile = (F.col("_low") == F.col("_high")) | (
            F.col("_chunk1") != F.col("_chunk2")
        )
        return (
            left.join(right.hint("merge"), join_keys)
            .filter((F.col("item1") < F.col("item2")) & belongs_to_tile)
            .drop("_low", "_high", "_chunk1", "_chunk2")
        )

    def with_frequent_items(self, min_count: int) -> Self:
        """Keep items that occur in at least `min_count` baskets and add that count as `support`."""
        supports = self.items.groupBy("item").agg(F.count("*").alias("support"))
        frequent_items = materialize(
            supports.filter(F.col("support") >= min_count), "item-supports"
        )
        return replace(
            self,
            items=join_dimension(
                self.items, frequent_items, "item", "basket", how="inner"
            ),
        )

    def candidate_pairs(
        self, min_count: int, *shared_cols: str
    ) -> tuple[DataFrame, "Giants"]:
        """Return `pairs` with giant baskets pruned, keeping pairs in at least `min_count` baskets.

        Each item is dropped from its `min_count - 1` largest giant baskets. The smallest basket
        containing a frequent pair is not among those for either item, so it still emits the pair.
        Rows from giant baskets have `ordinary` set to 0 instead of 1; `Giants` adds their counts.
        """
        giant_sizes = filter_not_null(self.sizes, "basket").filter(
            F.col(ROW_COUNT_COLUMN) > GIANT_BASKET_ITEMS
        )
        if giant_sizes.isEmpty():
            return self.pairs(*shared_cols).withColumn("ordinary", F.lit(1)), Giants(
                None, shared_cols
            )
        items_with_size = join_dimension(
            self.items,
            giant_sizes.select("basket", ROW_COUNT_COLUMN),
            "basket",
            spread_by="item",
        )
        giant_rows = materialize(
            filter_not_null(items_with_size, ROW_COUNT_COLUMN), "giant-baskets"
        )
        largest_first = [-F.col(ROW_COUNT_COLUMN), "basket"]
        ranked = with_running_aggregates(
            giant_rows, ["item", *shared_cols], largest_first, nth=running_count()
        )
        candidate_items = ranked.filter(F.col("nth") >= min_count).drop("nth")
        candidate_items = materialize(
            candidate_items.unionByName(
                items_with_size.filter(F.isnull(ROW_COUNT_COLUMN))
            ),
            "listed-items",
        )
        pairs = replace(self, items=candidate_items).pairs(*shared_cols)
        return pairs.withColumn(
            "ordinary", F.isnull(f"{ROW_COUNT_COLUMN}1").cast("int")
        ), Giants(giant_rows, shared_cols)

    def split_off_giants(self, at_most: int) -> tuple[Self, DataFrame]:
        """Split into ordinary baskets and the rows of up to `at_most` of the largest giant baskets.

        Both gain `giants`, a bitmask of the giant baskets containing the item. A pair in more than
        `at_most` baskets also occurs in an ordinary basket and is found there. The giant baskets
        containing it can then be counted exactly with `shared_giant_basket_mask`.
        """
        giant_sizes = filter_not_null(self.sizes, "basket").filter(
            F.col(ROW_COUNT_COLUMN) > GIANT_BASKET_ITEMS
        )
        largest = giant_sizes.orderBy(F.desc(ROW_COUNT_COLUMN), "basket").take(
            min(at_most, MAX_GIANT_BASKETS)
        )
        giant_ids = [row.basket for row in largest]
        in_giant_basket = F.col("basket").isin(giant_ids)
        items_with_mask = self.items.withColumn("giants", F.lit(0).cast("bigint"))
        if giant_ids:
            bit_index = (
                F.array_position(F.lit(giant_ids), F.col("basket")).cast("int") - 1
            )
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            masks = (
                self.items.filter(in_giant_basket)
                .groupBy("item")
                .agg(F.bit_or(bit).alias("giants"))
            )
            masks = materialize(masks, "giant-baskets")
            items_with_mask = join_dimension(
                self.items, masks, "item", "basket"
            ).fillna({"giants": 0})
        return replace(
            self, items=items_with_mask.filter(~in_giant_basket)
        ), items_with_mask.filter(in_giant_basket)


@dataclass(frozen=True)
class Giants:
    """Rows of the giant baskets whose pairs were not fully enumerated, if there are any."""

    rows: DataFrame | None
    shared: tuple[str, ...]

    def add_to(self, pairs: DataFrame) -> DataFrame:
        """Add the number of giant baskets containing each distinct pair to its `baskets` count.

        Starts from the item in fewer giant baskets and probes those baskets for the other item.
        """
        if self.rows is None:
            return pairs
        pairs = materialize(pairs, "pairs")
        shared_cols = self.shared
        keys = ["item1", "item2", *shared_cols]
        item_counts = self.rows.groupBy("item", *shared_cols).count()
        lookups = pairs.select(keys)
        for side, other in ("12", "21"):
            side_counts = item_counts.toDF(f"item{side}", *shared_cols, f"count{side}")
            lookups = join_dimension(
                lookups,
                side_counts,
                [f"item{side}", *shared_cols],
                f"item{other}",
                how="inner",
            )
        lookups = lookups.selectExpr(
            *keys,
            "IF(count1 <= count2, item1, item2) AS item",
            "IF(count1 <= count2, item2, item1) AS sought",
        )
        basket_items = self.rows.select("basket", "item", *shared_cols)
        giant_counts = (
            join_dimension(
                lookups,
                basket_items,
                ["item", *shared_cols],
                spread_by="sought",
                how="inner",
            )
            .join(
                basket_items.withColumnRenamed("item", "sought"),
                ["basket", "sought", *shared_cols],
            )
            .groupBy(keys)
            .count()
        )
        joined = pairs.join(giant_counts, keys, "left")
        return joined.withColumn(
            "baskets", F.col("baskets") + zero_if_null("count")
        ).drop("count")


def shared_giant_basket_mask() -> Column:
    """Return the bitmask of the giant baskets that contain both items of a pair."""
    return F.col("giants1").bitwiseAND(F.col("giants2"))


def explode_symmetric_pair(one: str, other: str, names: tuple[str, str]) -> Column:
    """Explode two columns into two rows, one per ordering, with the columns aliased to `names`."""
    orderings = ((one, other), (other, one))
    rows = (
        F.struct(*(F.col(c).alias(name) for c, name in zip(ordering, names)))
        for ordering in orderings
    )
    return F.inline(F.array(*rows))


def count_pairs(baskets: Baskets) -> DataFrame:
    """Return each co-occurring `item1` and `item2` with the number of `baskets` containing both."""
    return baskets.pairs().groupBy("item1", "item2").agg(F.count("*").alias("baskets"))


def find_frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    """Return the pairs that occur in at least `min_count` baskets, with each item's `support`."""
    candidates, giant_baskets = baskets.with_frequent_items(min_count).candidate_pairs(
        min_count
    )
    counts = candidates.groupBy("item1", "item2", "support1", "support2").agg(
        _ordinary_basket_count()
    )
    return giant_baskets.add_to(counts).filter(F.col("baskets") >= min_count)


def find_top_cooccurring_items(baskets: Baskets, n: int) -> DataFrame:
    """Return the top `n` partners per `item` by shared `baskets`, breaking ties by lowest partner.

    Pruned pairs share exactly one giant basket, so they are all tied and only that basket's lowest
    `n + 1` items can reach any top `n`. Those items serve as fallback partners for the basket.
    """
    candidates, giant_baskets = baskets.candidate_pairs(2)
    counts = giant_baskets.add_to(
        candidates.groupBy("item1", "item2").agg(_ordinary_basket_count())
    )
    partners = counts.select(
        explode_symmetric_pair("item1", "item2", ("item", "partner")), "baskets"
    )
    if giant_baskets.rows is not None:
        lowest_items = top_n_per_group(
            giant_baskets.rows, ["basket"], [F.asc("item")], n + 1
        )
        lowest_items = lowest_items.selectExpr("basket", "item AS partner")
        fallback_pairs = join_dimension(
            giant_baskets.rows, lowest_items, "basket", spread_by="item"
        )
        fallback_pairs = fallback_pairs.filter("item != partner").select(
            "item", "partner", F.lit(1)
        )
        max_count = F.max("baskets").alias("baskets")
        partners = (
            partners.union(fallback_pairs).groupBy("item", "partner").agg(max_count)
        )
    return top_n_per_group(partners, ["item"], [F.desc("baskets"), F.asc("partner")], n)


def find_rising_pairs(baskets: Baskets, period_col: str) -> DataFrame:
    """Return the pairs whose `baskets` in a numbered period exceed a nonzero `previous_count`.

    This requires at least two baskets, so only such periods and the ones immediately before them
    need to be enumerated.
    """
    candidates, giant_baskets = baskets.candidate_pairs(2, period_col)
    if giant_baskets.rows is not None:
        stacked_periods = F.stack(
            F.lit(2), period_col, "ordinary", F.col(period_col) - 1, F.lit(0)
        )
        candidates = candidates.select(
            "item1", "item2", stacked_periods.alias(period_col, "ordinary")
        )
    counts = giant_baskets.add_to(
        candidates.groupBy("item1", "item2", period_col).agg(_ordinary_basket_count())
    )
    previous_period = (
        Window.partitionBy("item1", "item2").orderBy(period_col).rangeBetween(-1, -1)
    )
    with_previous = counts.withColumn(
        "previous_count", F.sum("baskets").over(previous_period)
    )
    return with_previous.filter(
        F.col("previous_count").between(1, F.col("baskets") - 1)
    )


def _ordinary_basket_count() -> Column:
    return F.sum("ordinary").alias("baskets")
