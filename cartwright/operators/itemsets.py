"""Level-wise mining of frequent itemsets of any size using joins."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartwright.operators.joins import join_dimension
from cartwright.operators.pairs import Baskets, shared_giant_basket_mask
from cartwright.sources.scratch import materialize, release


def find_frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return itemsets of two or more sorted `items` with support (`baskets`) of at least `min_count`.

    An itemset is represented as a prefix and a last item. It can only be frequent if it is the
    union of two frequent itemsets with the same prefix, so each level pairs the previous level's
    occurrences by basket and prefix. Unlike FP-growth, this never holds a basket or an item's
    conditional database in memory.
    """
    regular_baskets, _ = baskets.with_frequent_items(min_count).split_off_giants(
        min_count - 1
    )
    empty_prefix = F.array().cast(ArrayType(baskets.items.schema["item"].dataType))
    occurrences = regular_baskets.items.drop("support").withColumn(
        "prefix", empty_prefix
    )
    levels = []
    while True:
        pairs = replace(regular_baskets, items=occurrences).pairs("prefix")
        candidates = pairs.select(
            "basket",
            F.array_append("prefix", F.col("item1")).alias("prefix"),
            F.col("item2").alias("item"),
            shared_giant_basket_mask().alias("giants"),
        )
        support_counts = candidates.groupBy("prefix", "item").agg(
            (F.count("*") + F.bit_count(F.max("giants"))).alias("baskets")
        )
        level = materialize(
            support_counts.filter(F.col("baskets") >= min_count), "itemsets"
        )
        levels.append(level)
        if level.groupBy("prefix").count().filter(F.col("count") > 1).isEmpty():
            break
        frequent_occurrences = join_dimension(
            candidates,
            level.drop("baskets"),
            ["prefix", "item"],
            spread_by="basket",
            how="inner",
        )
        prev_occurrences = occurrences
        occurrences = materialize(frequent_occurrences, "itemset-occurrences")
        if len(levels) > 1:
            release(prev_occurrences)
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        F.array_append("prefix", F.col("item")).alias("items"), "baskets"
    )
