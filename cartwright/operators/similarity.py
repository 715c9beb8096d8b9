"""Find items that occur in mostly the same baskets, using MinHash LSH with exact verification."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.operators.joins import join_dimension
from cartwright.operators.pairs import Baskets
from cartwright.sources.scratch import materialize

HASHES_PER_BAND = 2


def find_similar_items(
    items: DataFrame,
    threshold: float,
    min_support: int,
    false_negative_rate: float = 0.001,
) -> DataFrame:
    """Return `item1`, `item2` and their exact Jaccard `similarity` if it is at least `threshold`.

    Expects distinct (`basket`, `item`) rows. Only items whose signatures match in at least one band
    are compared, so the cost does not depend on basket size. A pair exactly at the threshold is
    missed with probability `false_negative_rate`, and more similar pairs far less often.
    """
    buckets = _assign_lsh_buckets(items, threshold, false_negative_rate).filter(
        F.col("support") >= min_support
    )
    supports = F.col("support1"), F.col("support2")
    candidates = materialize(
        Baskets.stored(buckets)
        .pairs()
        .filter(F.least(*supports) / F.greatest(*supports) >= threshold)
        .select("item1", "item2", (supports[0] + supports[1]).alias("supports"))
        .distinct(),
        "candidates",
    )
    left, right = (
        items.select("basket", F.col("item").alias(f"item{side}")) for side in "12"
    )
    intersection_size = F.count("*")
    return (
        join_dimension(left, candidates, "item1", spread_by="basket", how="inner")
        .join(right, ["basket", "item2"])
        .groupBy("item1", "item2", "supports")
        .agg(
            (intersection_size / (F.col("supports") - intersection_size)).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= threshold)
        .drop("supports")
    )


def _assign_lsh_buckets(
    items: DataFrame, threshold: float, false_negative_rate: float
) -> DataFrame:
    """Return one row per item and band, with the item's `support` and the band hash as `basket`."""

    def hash_band(band_index: int) -> Column:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return F.xxhash64(*(F.min(F.xxhash64(F.lit(seed), "basket")) for seed in seeds))

    band_miss_probability = max(1 - threshold**HASHES_PER_BAND, false_negative_rate)
    bands = F.array(
        *map(
            hash_band,
            range(math.ceil(math.log(false_negative_rate, band_miss_probability))),
        )
    )
    signatures = items.groupBy("item").agg(
        F.count("*").alias("support"), bands.alias("bands")
    )
    return signatures.select(F.explode("bands").alias("basket"), "item", "support")
