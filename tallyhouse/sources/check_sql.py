"""DuckDB reference queries that give the expected results of the table jobs in tests."""

from tallyhouse.check_sql import LOOKUP_NAME
from tallyhouse.schema import SALES_TABLES

ALL_ORDER_LINES = "SELECT * FROM order_detail"

ALL_CUSTOMERS = "SELECT * FROM dim_customer"

FIRST_ORDER_LINES = "SELECT * FROM order_detail ORDER BY order_id LIMIT 10"

CATALOG_SUMMARY = (
    "\nUNION ALL\n".join(f"""
        SELECT '{table.name}' AS table_name, string_agg(column_name, ', ') AS column_names,
               count(*) AS column_count, (SELECT count(*) FROM {table.name}) AS row_count
        FROM (DESCRIBE {table.name})""" for table in SALES_TABLES)
    + "\nORDER BY table_name"
)

TABLE_PREVIEWS = "\nUNION ALL\n".join(
    f"""
    SELECT '{table.name}' AS table_name, {table.key} AS row_id, '{column}' AS column_name,
           CAST({column} AS VARCHAR) AS cell_text
    FROM (SELECT * FROM {table.name} ORDER BY {table.key} LIMIT 10)"""
    for table in SALES_TABLES
    for column in table.columns
)

REGION_IDS = (
    "SELECT region_name, max(region_id) AS region_id FROM dim_region GROUP BY ALL"
)

COUNTRY_IDS = (
    "SELECT country_name, max(country_id) AS country_id FROM dim_country GROUP BY ALL"
)

CUSTOMER_IDS = f"""
SELECT {LOOKUP_NAME} AS name, max(customer_id) AS customer_id FROM dim_customer GROUP BY ALL
"""

CATEGORY_IDS = """
SELECT product_category, max(product_category_id) AS product_category_id
FROM dim_category
GROUP BY ALL
"""

PRODUCT_IDS = (
    "SELECT product_name, max(product_id) AS product_id FROM dim_product GROUP BY ALL"
)

SMALL_TABLE_IDS = f"""
SELECT 'dim_region' AS table_name, region_name AS name, region_id AS id FROM ({REGION_IDS})
UNION ALL SELECT 'dim_country', * FROM ({COUNTRY_IDS})
UNION ALL SELECT 'dim_category', * FROM ({CATEGORY_IDS})
"""
