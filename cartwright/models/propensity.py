"""Propensity of a cart to reach the payment details step, used to target recovery offers."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import zero_if_null
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import join_dimension
from cartwright.plans.shop.model import is_zero_priced
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.lakehouse import MODELS, Lakehouse
from cartwright.sources.scratch import materialize

CUTOFF_DATE = date(2023, 1, 1)
NUM_HASHED_FEATURES = 2**12
REGULARIZATION = 0.005


@job
def checkout_propensity_model(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Train on carts before the cutoff and score later carts' probability of reaching payment.

    Fits a logistic regression on site, time of day, cart contents and account activity before the
    cutoff, which identifies shared accounts such as the guest account. Columns populated during
    checkout are excluded to avoid target leakage. Scoring uses the saved model.
    """
    lake = lake or Lakehouse.scratch(spark)
    carts = materialize(_load_labelled_carts(spark, data_dir), "labelled-carts")
    before_cutoff = F.to_date("created_ts") < F.lit(cutoff)
    activity = (
        filter_not_null(carts.filter(before_cutoff), "user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("account_carts"))
    )
    activity = lake.publish(activity, MODELS, "checkout_propensity/account_activity")

    model_path = lake.path(MODELS, "checkout_propensity/pipeline")
    _train_model(
        _build_examples(carts.filter(before_cutoff), activity)
    ).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(
        _build_examples(carts.filter(~before_cutoff), activity)
    )
    score = vector_to_array(F.col("probability"))[1]
    return scored.select("cart_id", "reached_payment", score.alias("score"))


def _load_labelled_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = ENTRIES.load(
        spark, data_dir, "cart_id", "quantity", "entry_total", "entry_total_unrounded"
    )
    entry_stats = entries.groupBy("cart_id").agg(
        F.count("*").alias("entries"),
        F.count_if(is_zero_priced()).alias("zero_priced"),
        F.sum("quantity").alias("quantity"),
        F.sum("entry_total").cast("double").alias("value"),
    )
    return (
        CARTS.load(
            spark, data_dir, "created_ts", "user_id", "site_id", "payment_info_id"
        )
        .withColumn("reached_payment", F.isnotnull("payment_info_id"))
        .drop("payment_info_id")
        .join(entry_stats, "cart_id", "left")
    )


def _feature_columns() -> dict[str, Column]:
    """Return low-cardinality feature columns. Strings are categorical; the rest are numeric."""

    def log_bucket(col_name: str) -> Column:
        return F.rint(2 * F.log1p(F.greatest(F.col(col_name), F.lit(0))))

    return {
        "site": F.col("site_id").cast("string"),
        "time_of_day": F.floor(F.hour("created_ts") / 3).cast("string"),
        "account_size": F.floor(F.log10(F.greatest("account_carts", F.lit(1)))).cast(
            "string"
        ),
        "has_entries": F.isnotnull("entries").cast("double"),
        "has_value": (zero_if_null("value") > 0).cast("double"),
        "has_zero_price": (zero_if_null("zero_priced") > 0).cast("double"),
        "entry_magnitude": log_bucket("entries"),
        "quantity_magnitude": log_bucket("quantity"),
        "value_magnitude": log_bucket("value"),
        "value_band": log_bucket("value").cast("string"),
    }


def _build_examples(carts: DataFrame, activity: DataFrame) -> DataFrame:
    return join_dimension(carts, activity, "user_id", spread_by="cart_id").withColumns(
        _feature_columns()
    )


def _train_model(examples: DataFrame) -> PipelineModel:
    """Fit on the distinct examples, weighted by their counts, so that carts are read only once.

    Adds one dummy example with null features per class so the model can be fit on very little data.
    """
    feature_names = list(_feature_columns())
    label = F.col("reached_payment").cast("double").alias("label")
    example_counts = examples.groupBy(*feature_names, label).count()
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "1 AS count"
    )
    stages = [
        FeatureHasher(
            inputCols=feature_names,
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="count", regParam=REGULARIZATION, maxIter=30, tol=1e-4
        ),
    ]
    training_data = materialize(
        example_counts.unionByName(prior, allowMissingColumns=True), "examples"
    )
    return Pipeline(stages=stages).fit(training_data)
