"""Classify products into categories based on the words in their names.

Each word has one vote, split across categories in proportion to its frequency in each. Words
spread evenly across categories have no net effect, while category-specific words dominate.

Names are hashed into folds and classified using out-of-fold counts only. This prevents leakage of
a product's own label, so a mismatch suggests that the product is mislabeled. The model is a
DataFrame applied through a join, so the vocabulary can scale with the catalog.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    upper,
    xxhash64,
)

from tallyhouse.functions.text import strip
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import checkpoint, stage

NUM_FOLDS = 10
# Smoothing pseudocount added to each word's total count to downweight rare words.
DOUBT = 1

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def suggest_categories(tables: SalesTables) -> DataFrame:
    """Return ``stored_category_id`` (null if unknown) and ``suggested_category_id`` per product."""
    known_categories = tables.categories.select(
        "product_category_id", col("product_category_id").alias("category")
    )
    normalized_name = lower(upper(strip("product_name")))
    products = checkpoint(
        tables.products.join(known_categories, "product_category_id", "left").select(
            "product_id",
            "category",
            pmod(xxhash64(normalized_name), lit(NUM_FOLDS)).alias("fold"),
            array_distinct(
                regexp_extract_all(normalized_name, lit(_WORD_PATTERN), 0)
            ).alias("words"),
        )
    )
    words = products.withColumn("word", explode("words"))
    word_count = F.sum("uses").over(Window.partitionBy("fold", "word"))
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    vote = (col("uses") / (word_count + DOUBT)).cast("decimal(8,7)")
    votes = stage(_count_out_of_fold(words, "uses", "word").withColumn("vote", vote))
    scores = (
        words.select("product_id", "fold", "word")
        .join(votes, ["fold", "word"])
        .groupBy("product_id", col("category").alias("by_words"))
        .agg(F.sum("vote").alias("score"))
    )

    # Fall back to the largest category when a name has no words in the vocabulary.
    category_sizes = _count_out_of_fold(products, "size")
    top_by_score = last_per_key(scores, ["product_id"], ["score", "by_words"])
    top_by_size = last_per_key(
        category_sizes.withColumnRenamed("category", "by_size"), ["fold"], ["size"]
    )
    default_category = known_categories.select(F.min("category")).scalar()
    suggestions = join_lookup(products, top_by_size, "fold", "left").join(
        top_by_score, "product_id", "left"
    )
    return suggestions.select(
        "product_id",
        col("category").alias("stored_category_id"),
        coalesce("by_words", "by_size", default_category).alias(
            "suggested_category_id"
        ),
    )


def _count_out_of_fold(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
    """Count labeled rows in all other folds, per ``fold``, ``category`` and ``keys``."""
    labeled_df = df.filter(col("category").isNotNull())
    in_fold_counts = array(
        *(count_if(col("fold") == fold) for fold in range(NUM_FOLDS))
    )
    counts = labeled_df.groupBy("category", *keys).agg(
        count("*").alias("overall"), in_fold_counts.alias("by_fold")
    )
    folds = counts.select("*", posexplode("by_fold").alias("fold", "inside"))
    out_of_fold_count = (col("overall") - col("inside")).alias(output_col)
    return folds.select("fold", "category", *keys, out_of_fold_count).filter(
        col(output_col) > 0
    )
