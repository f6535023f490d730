"""Low-review risk: predict whether an order's review will score 1 or 2, and score open orders.

Features are defined the same way for finished and open orders, measured at the
order's delivery or, while it is still open, at the snapshot time (the latest
purchase in the data): days elapsed since purchase and days overdue against the
promise, the promised delivery time, approval and hand-over delays, money (price,
freight and their ratio), basket size, the order's main category, customer state,
whether buyer and seller share a state, and the distance between their zip codes.  Labels come from
reviewed, delivered orders.  Training and scoring are Spark MLlib stages, so they
run distributed; the split between training and held-out orders is a hash of the
order id, so it is the same on every run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.distance import great_circle_km
from mercato.llm.tables import stored
from mercato.plans.common import DELIVERED
from mercato.plans.silver import Silver
from mercato.plans.star import Star

OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
LOW_SCORE = 2
HOLDOUT_PERCENT = 20
# L2 penalty: category and state indicators are many and sparse.
REGULARIZATION = 0.1

NUMERIC_FEATURES = [
    "elapsed_days",
    "overdue_days",
    "is_overdue",
    "promised_days",
    "approval_hours",
    "carrier_days",
    "price_total",
    "freight_total",
    "freight_ratio",
    "items",
    "sellers",
    "same_state",
    "distance_km",
]
CATEGORICAL_FEATURES = ["main_category", "customer_state"]


def order_features(star: Star, silver: Silver) -> DataFrame:
    """One row per order with the model's features (missing numbers as 0, text as 'unknown')."""
    snapshot = silver.orders.agg(F.max("order_purchase_timestamp")).scalar()
    end = F.to_date(F.coalesce(F.col("order_delivered_customer_date"), snapshot))
    o = silver.orders.select(
        "order_id",
        F.datediff(end, F.to_date("order_purchase_timestamp")).alias("elapsed_days"),
        F.greatest(F.datediff(end, F.to_date("order_estimated_delivery_date")), F.lit(0)).alias("overdue_days"),
        "customer_id",
        "order_status",
        (F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date("order_purchase_timestamp"))).alias("promised_days"),
        (F.timestamp_diff("MINUTE", F.col("order_purchase_timestamp"), F.col("order_approved_at")) / 60.0).alias("approval_hours"),
        F.datediff(F.to_date("order_delivered_carrier_date"), F.to_date("order_approved_at")).alias("carrier_days"),
    )
    cust = star.dim_customer.select("customer_id", "customer_state", F.col("geolocation_lat").alias("c_lat"), F.col("geolocation_lng").alias("c_lng"))
    lines = star.fact_order_items.join(
        star.dim_product.select("product_key", "product_category_name_en"), "product_key", "left"
    ).join(
        star.dim_seller.select("seller_key", "seller_state", F.col("geolocation_lat").alias("s_lat"), F.col("geolocation_lng").alias("s_lng")),
        "seller_key",
        "left",
    )
    basket = lines.groupBy("order_id").agg(
        F.sum("price").cast("double").alias("price_total"),
        F.sum("freight_value").cast("double").alias("freight_total"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_key").alias("sellers"),
        F.mode("product_category_name_en", deterministic=True).alias("main_category"),
        F.min("seller_state").alias("seller_state"),
        F.avg("s_lat").alias("s_lat"),
        F.avg("s_lng").alias("s_lng"),
    )
    f = o.join(cust, "customer_id", "left").join(basket, "order_id", "left")
    return f.select(
        "order_id",
        "order_status",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ["elapsed_days", "overdue_days", "promised_days", "approval_hours", "carrier_days", "price_total", "freight_total", "items", "sellers"]],
        F.when(F.col("overdue_days") > 0, 1.0).otherwise(0.0).alias("is_overdue"),
        F.coalesce(F.try_divide(F.col("freight_total"), F.col("price_total")), F.lit(0.0)).alias("freight_ratio"),
        F.when(F.upper(F.col("seller_state")) == F.upper(F.col("customer_state")), 1.0).otherwise(0.0).alias("same_state"),
        F.coalesce(great_circle_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.col("main_category"), F.lit("unknown")).alias("main_category"),
        F.coalesce(F.col("customer_state"), F.lit("unknown")).alias("customer_state"),
    )


def with_scores(star: Star, features: DataFrame) -> DataFrame:
    """The features with each order's number of reviews and mean review score."""
    scores = star.fact_reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("_reviews"), F.avg("review_score").alias("_score"))
    return features.join(scores, "order_id", "left")


def labelled(scored: DataFrame) -> DataFrame:
    """Delivered, reviewed orders with label 1 when the (mean) review score is 1 or 2."""
    return (
        scored.where((F.col("order_status") == DELIVERED) & (F.col("_reviews") > 0))
        .withColumn("label", F.when(F.col("_score") <= LOW_SCORE, 1.0).otherwise(0.0))
        .drop("_reviews", "_score")
    )


def holdout(df: DataFrame) -> Column:
    """Deterministic held-out flag from a hash of the order id."""
    return F.pmod(F.xxhash64("order_id"), F.lit(100)) < HOLDOUT_PERCENT


def pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES], outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES])
    numeric = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True)
    assembler = VectorAssembler(inputCols=["numeric_scaled", *[f"{c}_oh" for c in CATEGORICAL_FEATURES]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=REGULARIZATION)
    return Pipeline(stages=[*indexers, encoder, numeric, scaler, assembler, model])


def _balanced(df: DataFrame) -> DataFrame:
    """Weight the rare low-score class up so both classes count equally."""
    positive_share = df.agg(F.avg("label")).scalar()
    return df.withColumn(
        "weight",
        F.when(F.col("label") == 1.0, F.lit(0.5) / positive_share).otherwise(F.lit(0.5) / (F.lit(1.0) - positive_share)),
    )


@dataclass
class RiskModel:
    model: PipelineModel
    holdout_auc: float | None


def train(star: Star, silver: Silver) -> tuple[RiskModel, DataFrame]:
    """Fit on the non-held-out labelled orders; report the held-out area under ROC."""
    # Every step of the fit reads features and labels again.
    feats = stored(with_scores(star, order_features(star, silver)), "risk-features")
    data = labelled(feats)
    train_df = _balanced(data.where(~holdout(data)))
    fitted = pipeline().fit(train_df)
    test_df = data.where(holdout(data)).withColumn("weight", F.lit(1.0))
    auc = None
    scored_test = fitted.transform(test_df)
    if test_df.limit(1).count() and test_df.agg(F.count_distinct("label")).first()[0] == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored_test)
    return RiskModel(fitted, auc), feats


def score(model: RiskModel, features: DataFrame) -> DataFrame:
    """Probability of a low review for each order in ``features``."""
    scored = model.model.transform(features.withColumn("weight", F.lit(1.0)))
    return scored.select(
        "order_id",
        "order_status",
        vector_to_array("probability")[1].alias("low_review_probability"),
        F.col("prediction").cast("int").alias("predicted_low_review"),
    )


def low_review_risk(star: Star, silver: Silver) -> DataFrame:
    """Train on delivered, reviewed orders and score the open ones."""
    model, feats = train(star, silver)
    open_orders = feats.where(F.col("order_status").isin(*OPEN_STATUSES))
    return score(model, open_orders).withColumn("holdout_auc", F.lit(model.holdout_auc).cast("double"))
