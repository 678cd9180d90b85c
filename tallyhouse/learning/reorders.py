"""Predict reorder probability using logistic regression on order recency and frequency."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    sqrt,
    when,
)

from tallyhouse import sales
from tallyhouse.workspace import checkpoint

HORIZON_DAYS = 90
# Four 90-day horizons give the training data coverage of every season.
TRAINING_CUTOFFS = 4
_REGULARIZATION = 1e-3
_MAX_ITERATIONS = 20


def predict_reorders(
    orders: DataFrame,
    horizon: int = HORIZON_DAYS,
    held_out_days: int = HORIZON_DAYS,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict each customer's ``probability`` of ordering within ``horizon`` days after the cutoff.

    The cutoff is ``held_out_days`` before the latest order. Later data is excluded from training,
    and ``reordered`` holds the observed outcome. Pass 0 to predict from the latest order onward.

    ``training_cutoffs`` limits the training set size: each customer contributes up to one labeled
    row per earlier cutoff, with cutoffs spaced ``horizon`` days apart. Features always use the
    full history up to their cutoff.
    """
    cutoffs = [held_out_days + step * horizon for step in range(training_cutoffs + 1)]
    snapshots = checkpoint(_build_snapshots(orders, horizon, cutoffs))
    probability = _fit_model(snapshots.filter(col("cutoff") > held_out_days))
    return snapshots.filter(col("cutoff") == held_out_days).select(
        "customer_id", "recency_days", "reordered", probability.alias("probability")
    )


def _fit_model(training_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``features``."""
    num_examples, num_positives = training_df.select(
        count("*"), count_if("reordered")
    ).first()
    if num_positives in (0, num_examples):
        # Fitting needs both classes; fall back to the Laplace-smoothed positive rate.
        return lit((num_positives + 1) / (num_examples + 2))
    labeled_df = training_df.select(
        array_to_vector("features"), col("reordered").cast("double")
    )
    estimator = LogisticRegression(regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS)
    model = estimator.fit(labeled_df.toDF("features", "label"))
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_snapshots(orders: DataFrame, horizon: int, cutoffs: list[int]) -> DataFrame:
    """Build point-in-time ``features`` and labels per customer and ``cutoff`` (an age in days)."""
    order_days = sales.with_age(orders).select("customer_id", "age").distinct()
    days_before_cutoff = col("age") - col("cutoff")
    age_at_cutoff = when(days_before_cutoff >= 0, days_before_cutoff)
    snapshots = (
        order_days.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(age_at_cutoff).alias("recency_days"),
            F.max(age_at_cutoff).alias("tenure_days"),
            count(age_at_cutoff).alias("order_days"),
            count_if(age_at_cutoff < horizon).alias("days_in_horizon"),
            count_if(age_at_cutoff < 365).alias("days_in_year"),
            bool_or(days_before_cutoff.between(-horizon, -1)).alias("reordered"),
        )
    )
    return snapshots.filter(col("order_days") > 0).withColumn(
        "features", _build_features()
    )


def _build_features() -> Column:
    recency = col("recency_days")
    daily_rate = (col("order_days") - 1) / (col("tenure_days") - recency + 30)
    missed_orders = recency * daily_rate
    count_cols = [
        "recency_days",
        "tenure_days",
        "order_days",
        "days_in_horizon",
        "days_in_year",
    ]
    has_one_order_day = (col("order_days") == 1).cast("double")
    return array(
        *map(log1p, [*count_cols, missed_orders]), sqrt(recency), has_one_order_day
    )
