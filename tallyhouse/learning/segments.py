"""Segment customers using k-means on their product category distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import checkpoint, stage

NUM_SEGMENTS = 6
_MAX_ITERATIONS = 20


def segment_customers(
    tables: SalesTables, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return the ``segment`` and ``distance`` to its centroid for each customer with orders.

    A customer's feature vector holds the share of their order lines in each category.
    """
    counts = (
        tables.orders.join(tables.products, "product_id")
        .groupBy("customer_id", col("product_category_id").alias("category"))
        .count()
    )
    line_count = F.sum("count").over(Window.partitionBy("customer_id"))
    shares = checkpoint(
        counts.withColumns(
            {"line_count": line_count, "share": col("count") / line_count}
        )
    )
    return _with_centroid_distances(
        checkpoint(
            shares.join(_cluster_customers(shares, num_segments, seed), "customer_id")
        )
    )


def _cluster_customers(shares: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Fit k-means and return the ``segment`` for each ``customer_id``."""
    category_index = stage(
        number_rows(shares.select("category").distinct(), ["category"], "axis", start=0)
    )
    if not (num_features := category_index.count()):
        return shares.select("customer_id", lit(0).cast("long").alias("segment"))
    entries = sort_array(collect_list(struct("axis", "share")))
    vector = _sparse_vector(num_features, entries["axis"], entries["share"])
    features_df = (
        shares.join(category_index, "category")
        .groupBy("customer_id")
        .agg(vector.alias("features"))
    )
    # Seeded centroid initialization depends on row order, which is nondeterministic after a shuffle.
    features_df = checkpoint(features_df.sortWithinPartitions("customer_id"))
    # The block solver fails when there are fewer distinct feature vectors than segments.
    model = KMeans(
        k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, solver="row"
    ).fit(features_df)
    segment = col("prediction").cast("long").alias("segment")
    return model.transform(features_df).select("customer_id", segment)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector by parsing its serialized form, the only way to stay in the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct)), schema)["vector"]


def _with_centroid_distances(shares: DataFrame) -> DataFrame:
    """Compute each customer's Euclidean distance to their segment centroid over all categories."""
    segment_sizes = shares.groupBy("segment").agg(
        count_distinct("customer_id").alias("members")
    )
    share_sums = shares.groupBy("segment", "category").agg(
        F.sum("share").alias("share")
    )
    mean_share = (col("share") / col("members")).alias("mean")
    centroids = stage(
        join_lookup(share_sums, segment_sizes, "segment").select(
            "segment", "category", mean_share
        )
    )
    squared_norm = F.sum(col("mean") ** 2)
    centroid_stats = centroids.groupBy("segment").agg(
        squared_norm.alias("whole_mean"), count("*").alias("all_categories")
    )
    customer_stats = (
        shares.join(centroids, ["segment", "category"])
        .groupBy("customer_id", "line_count", "segment")
        .agg(
            F.sum((col("share") - col("mean")) ** 2).alias("bought"),
            squared_norm.alias("bought_mean"),
            count("*").alias("categories"),
        )
    )
    # Each category the customer never purchased from contributes its squared mean share.
    unpurchased_sq_distance = when(
        col("categories") < col("all_categories"),
        F.abs(col("whole_mean") - col("bought_mean")),
    ).otherwise(0.0)
    distance = sqrt(col("bought") + unpurchased_sq_distance).alias("distance")
    return join_lookup(customer_stats, centroid_stats, "segment").select(
        "customer_id", "line_count", "segment", distance
    )
