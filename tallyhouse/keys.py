"""Name-to-ID lookup tables.

Names are not unique, and duplicates resolve to the highest ID. Each lookup has one row per name,
so joining to it never causes fan-out. Names are matched exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key


def build_region_lookup(regions: DataFrame) -> DataFrame:
    """Map ``region_name`` to ``region_id``."""
    return _get_max_id_by_name(regions, "region_name", "region_id")


def build_country_lookup(countries: DataFrame) -> DataFrame:
    """Map ``country_name`` to ``country_id``, regardless of region."""
    return _get_max_id_by_name(countries, "country_name", "country_id")


def build_customer_lookup(customers: DataFrame) -> DataFrame:
    """Map ``name``, built from the trimmed first and last name, to ``customer_id``."""
    return _get_max_id_by_name(customers, name_key().alias("name"), "customer_id")


def build_category_lookup(categories: DataFrame) -> DataFrame:
    """Map ``product_category`` to ``product_category_id``."""
    return _get_max_id_by_name(categories, "product_category", "product_category_id")


def build_product_lookup(products: DataFrame) -> DataFrame:
    """Map ``product_name`` to ``product_id``, regardless of category."""
    return _get_max_id_by_name(products, "product_name", "product_id")


def _get_max_id_by_name(
    df: DataFrame, name_col: Column | str, id_col: str
) -> DataFrame:
    return df.groupBy(name_col).agg(F.max(id_col).alias(id_col))
