"""DuckDB reference queries that tests use to verify the saved queries."""

from tallyhouse.check_sql import (
    CATEGORY_LINES,
    CUSTOMER_LINES,
    FULL_NAME,
    REGION_LINES,
    TOTAL,
)

YEARLY_CATEGORY_SALES = f"""
SELECT product_category, year(order_date) AS year, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count, {TOTAL}
FROM {CATEGORY_LINES}
WHERE quantity_ordered >= 1
GROUP BY ALL
"""

CUSTOMERS_ABOVE_COUNTRY_MEAN = f"""
SELECT customer_id, country_id, {TOTAL}, avg(sum(amount)) OVER country AS country_mean
FROM {CUSTOMER_LINES}
GROUP BY customer_id, country_id
WINDOW country AS (PARTITION BY country_id)
QUALIFY sum(amount) * count(*) OVER country > sum(sum(amount)) OVER country
"""

FIRST_DAY_PURCHASES = """
SELECT * FROM order_detail QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
"""

CUSTOMER_CATEGORY_SPENDING = f"""
SELECT customer_id, {FULL_NAME} AS name, country_name, region_name, product_category_id,
       product_category, max(order_date) AS last_order_date, {TOTAL}
FROM {REGION_LINES} JOIN dim_category USING (product_category_id)
GROUP BY ALL
"""
