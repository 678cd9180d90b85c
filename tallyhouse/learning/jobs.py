"""Jobs that train and apply models on the tables stored in a folder.

By default, prediction jobs hold out the most recent days for comparison with actual outcomes.
With ``held_out_days=0`` they train on all data and predict beyond the latest order.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import categories, demand, recommendations, reorders, segments
from tallyhouse.sources.tables import open_tables


def customer_segments(
    spark: SparkSession, folder: str, k: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers into k segments by the categories they buy from."""
    return segments.segment_customers(open_tables(spark, folder), k)


def product_recommendations(
    spark: SparkSession,
    folder: str,
    k: int = recommendations.NUM_RECOMMENDATIONS,
    held_out_days: int = recommendations.HELD_OUT_DAYS,
) -> DataFrame:
    """Recommend k products to each customer, excluding previous purchases."""
    return recommendations.recommend_products(
        open_tables(spark, folder), k, held_out_days
    )


def reorder_prediction(
    spark: SparkSession,
    folder: str,
    horizon: int = reorders.HORIZON_DAYS,
    held_out_days: int = reorders.HORIZON_DAYS,
    training_cutoffs: int = reorders.TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict each customer's probability of reordering within the horizon."""
    orders = open_tables(spark, folder).orders
    return reorders.predict_reorders(orders, horizon, held_out_days, training_cutoffs)


def category_demand_forecast(
    spark: SparkSession,
    folder: str,
    horizon: int = demand.HORIZON_DAYS,
    held_out_days: int = demand.HORIZON_DAYS,
) -> DataFrame:
    """Forecast each category's daily units over the horizon."""
    return demand.forecast_category_demand(
        open_tables(spark, folder), horizon, held_out_days
    )


def product_category_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for every product from its name alone."""
    return categories.suggest_categories(open_tables(spark, folder))
