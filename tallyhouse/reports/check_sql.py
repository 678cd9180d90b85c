"""DuckDB reference queries used in tests to verify the reports."""

from tallyhouse.check_sql import (
    COUNTRY_LINES,
    CUSTOMER_LINES,
    FULL_NAME,
    PRICED_LINES,
    QUARTER_AND_YEAR,
    REGION_LINES,
    TOTAL,
    round_to_cents,
    round_to_whole,
)

_DEFAULT_CUSTOMER = f"(SELECT customer_id FROM dim_customer ORDER BY {FULL_NAME}, customer_id DESC LIMIT 1)"

CUSTOMER_NAMES = f"SELECT DISTINCT {FULL_NAME} AS name FROM dim_customer ORDER BY name"

CUSTOMER_ORDER_LINES = f"""
SELECT {FULL_NAME} AS name, product_name, order_date,
       CAST(product_unit_price AS DOUBLE) AS product_unit_price, quantity_ordered,
       {round_to_cents("amount")} AS total
FROM {CUSTOMER_LINES}
WHERE customer_id = {_DEFAULT_CUSTOMER}
ORDER BY order_id
"""

CUSTOMER_TOTAL = f"""
SELECT {FULL_NAME} AS name, {TOTAL}
FROM {CUSTOMER_LINES}
WHERE customer_id = {_DEFAULT_CUSTOMER}
GROUP BY name
"""

SALES_BY_CUSTOMER = f"""
SELECT {FULL_NAME} AS name, {TOTAL}
FROM {CUSTOMER_LINES}
GROUP BY customer_id, name
ORDER BY total DESC, customer_id
"""

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY total DESC, customer_id) AS position, *
FROM (SELECT customer_id, {FULL_NAME} AS name, {TOTAL} FROM {CUSTOMER_LINES} GROUP BY ALL)
ORDER BY position
LIMIT 10
"""

LONGEST_ORDER_GAP = """
SELECT customer_id, first_name, last_name, country_name AS country, order_date, previous_order_date,
       CAST(order_date - previous_order_date AS DOUBLE) AS max_days_without_order
FROM (
    SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
              AS previous_order_date
    FROM order_detail JOIN dim_customer USING (customer_id) JOIN dim_country USING (country_id)
)
WHERE previous_order_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY max_days_without_order DESC, order_date) = 1
ORDER BY max_days_without_order DESC, customer_id DESC
"""

SALES_BY_REGION = f"""
SELECT region_name AS region, {TOTAL} FROM {REGION_LINES} GROUP BY ALL ORDER BY total DESC, region
"""

SALES_BY_COUNTRY = f"""
SELECT country_name AS country, {round_to_whole("sum(amount)")} AS total
FROM {COUNTRY_LINES}
GROUP BY ALL
ORDER BY total DESC, country
"""

COUNTRY_RANK_IN_REGION = f"""
SELECT region_name AS region, country_name AS country, {round_to_whole("sum(amount)")} AS country_total,
       rank() OVER (PARTITION BY region_name ORDER BY sum(amount) DESC) AS total_rank
FROM {REGION_LINES}
GROUP BY region_name, country_name
ORDER BY region, total_rank, country
"""

TOP_COUNTRY_PER_REGION = f"""
SELECT region, country, country_total, total_rank AS country_regional_rank
FROM ({COUNTRY_RANK_IN_REGION})
WHERE total_rank = 1
ORDER BY region, country
"""

CUSTOMER_SALES_BY_QUARTER = f"""
SELECT {QUARTER_AND_YEAR}, customer_id, {round_to_whole("sum(amount)")} AS total
FROM {PRICED_LINES}
GROUP BY ALL
ORDER BY year, quarter, customer_id
"""

TOP_CUSTOMERS_PER_QUARTER = f"""
SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY total DESC) AS customer_rank
FROM ({CUSTOMER_SALES_BY_QUARTER})
QUALIFY customer_rank <= 5
ORDER BY year, quarter, customer_rank, customer_id
"""

MONTH_SALES_RANK = f"""
SELECT *, rank() OVER (ORDER BY total DESC) AS total_rank
FROM (
    SELECT monthname(order_date) AS month, CAST(sum(round(amount, 0)) AS DOUBLE) AS total
    FROM {PRICED_LINES}
    GROUP BY ALL
)
ORDER BY total_rank, month
"""

REPORT_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{key}' AS report, count(*) AS row_count, fsum({value_col}) AS value_sum FROM ({sql})"
    for key, value_col, sql in (
        ("customer_order_lines", "total", CUSTOMER_ORDER_LINES),
        ("customer_total", "total", CUSTOMER_TOTAL),
        ("sales_by_customer", "total", SALES_BY_CUSTOMER),
        ("sales_by_region", "total", SALES_BY_REGION),
        ("sales_by_country", "total", SALES_BY_COUNTRY),
        ("country_rank_in_region", "country_total", COUNTRY_RANK_IN_REGION),
        ("top_country_per_region", "country_total", TOP_COUNTRY_PER_REGION),
        ("customer_sales_by_quarter", "total", CUSTOMER_SALES_BY_QUARTER),
        ("top_customers_per_quarter", "total", TOP_CUSTOMERS_PER_QUARTER),
        ("month_sales_rank", "total", MONTH_SALES_RANK),
        ("longest_order_gap", "max_days_without_order", LONGEST_ORDER_GAP),
    )
)
