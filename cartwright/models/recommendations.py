"""Product recommendations per shopper, based on clustering the products in abandoned carts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import first_per_key, top_n_per_group
from cartwright.operators.running import running_count, with_running_aggregates
from cartwright.plans.shop.model import load_cart_products, load_member_carts
from cartwright.sources.scratch import materialize, release, replace_materialized

CUTOFF_DATE = date(2023, 1, 1)


@job
def remarketing_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF_DATE,
    n: int = 10,
    passes: int = 5,
) -> DataFrame:
    """Recommend `n` unseen products to each shopper with carts before the cutoff.

    Products are clustered by `passes` iterations of label propagation over all shopper-product
    interactions, which avoids generating product pairs. A product's score is its share of all
    interactions, plus its share of its cluster times that cluster's share of the shopper's
    interactions. The result is the exact top `n`.
    """
    before_cutoff = F.to_date("created_ts") < F.lit(cutoff)
    carts = load_member_carts(spark, data_dir, "created_ts").filter(before_cutoff)
    cart_products = load_cart_products(spark, data_dir, carts).select(
        "user_id", "product_id"
    )
    interactions = materialize(cart_products.distinct(), "histories")
    num_interactions = max(interactions.count(), 1)
    products = _cluster_products(interactions, num_interactions, passes)

    # A score of -inf excludes products already in the shopper's history without an anti join.
    seen_products = interactions.withColumn("score", F.lit(float("-inf")))
    scores = (
        _generate_candidates(interactions, products, num_interactions, n)
        .unionByName(seen_products)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.min("score").alias("lowest"))
        .filter(F.col("lowest") > 0)
    )
    top_products = top_n_per_group(
        scores, ["user_id"], [F.desc("score"), F.asc("product_id")], n
    )
    return top_products.select("user_id", "position", "product_id", "score")


def _cluster_products(
    interactions: DataFrame, num_interactions: int, passes: int
) -> DataFrame:
    """Return each product's cluster label (`family`) and interaction count (`links`)."""
    products = interactions.groupBy("product_id").agg(F.count("*").alias("links"))
    shoppers = interactions.groupBy("user_id").agg(F.count("*").alias("links"))
    products = materialize(products, "products")
    shoppers = materialize(shoppers, "shoppers")
    product_labels = materialize(
        products.withColumn("family", F.col("product_id")), "families"
    )
    for _ in range(passes):
        shopper_labels = materialize(
            _propagate_labels(shoppers, product_labels, interactions, num_interactions),
            "tastes",
        )
        updated_labels = _propagate_labels(
            products, shopper_labels, interactions, num_interactions
        )
        product_labels = replace_materialized(
            product_labels, updated_labels, "families"
        )
        release(shopper_labels)
    return product_labels


def _propagate_labels(
    nodes: DataFrame,
    neighbours: DataFrame,
    interactions: DataFrame,
    num_interactions: int,
) -> DataFrame:
    """Assign each node on one side of the bipartite graph its most overrepresented neighbour label.

    Labels are ranked by observed minus expected count, rounded to whole rows. Ties are broken by
    the label's hash, which is the same for all nodes and so lets clusters grow. Subtracting the
    expected count keeps a best seller from collapsing everything into one cluster.
    """
    key = nodes.columns[0]
    neighbour_key = neighbours.columns[0]
    votes = (
        join_dimension(interactions, neighbours.drop("links"), neighbour_key, key)
        .groupBy(key, "family")
        .count()
    )
    votes = join_dimension(
        join_dimension(votes, nodes, key, "family"),
        _compute_cluster_sizes(neighbours),
        "family",
        key,
    )
    excess_votes = F.round(
        F.col("count") - F.col("links") * (F.col("family_links") / num_interactions)
    )
    best_labels = first_per_key(
        votes, [key], [excess_votes.desc(), F.xxhash64("family").asc()]
    )
    return best_labels.select(key, "links", "family")


def _compute_cluster_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("family").agg(F.sum("links").alias("family_links"))


def _generate_candidates(
    interactions: DataFrame, products: DataFrame, num_interactions: int, n: int
) -> DataFrame:
    """Score the most popular products overall and in each cluster a shopper has interacted with.

    Scores follow popularity within each list, so only its first `n` + k products can reach the
    shopper's top `n`, where k is the number of its products already in their history.
    """

    def score_top_products(
        shopper_counts: DataFrame, keys: list[str], score: Column
    ) -> DataFrame:
        ranked = with_running_aggregates(
            products, keys, [-F.col("links"), "product_id"], rank=running_count()
        )
        candidate_ranks = shopper_counts.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.col("count") + n))
        )
        candidates = join_dimension(
            candidate_ranks,
            materialize(ranked, "ranks"),
            [*keys, "rank"],
            "user_id",
            "inner",
        )
        return candidates.select("user_id", "product_id", score.alias("score"))

    history_lengths = interactions.groupBy("user_id").count()
    labelled = join_dimension(interactions, products, "product_id", "user_id")
    affinities = labelled.groupBy("user_id", "family").count()
    affinities = join_dimension(
        affinities,
        history_lengths.withColumnRenamed("count", "length"),
        "user_id",
        "family",
    )
    affinities = materialize(
        join_dimension(
            affinities, _compute_cluster_sizes(products), "family", "user_id"
        ),
        "tastes",
    )
    popularity = F.col("links") / num_interactions
    cluster_score = (
        F.col("links") / F.col("family_links") * F.col("count") / F.col("length")
    )
    return score_top_products(history_lengths, [], popularity).union(
        score_top_products(affinities, ["family"], popularity + cluster_score)
    )
