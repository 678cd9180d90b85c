"""DuckDB reference queries that tests use to verify the exploratory queries."""

from collections.abc import Callable

from tallyhouse.check_sql import (
    CATEGORY_LINES,
    COUNTRY_LINES,
    FEED,
    FULL_NAME,
    LOOKUP_NAME,
    ORDER_DAYS,
    PRICED_LINES,
    REGION_LINES,
    TOTAL,
    round_to_cents,
    strip_whitespace,
    valid_date,
    valid_price,
    valid_quantity,
    round_to_whole,
)
from tallyhouse.plans.check_sql import ORDER_ITEMS
from tallyhouse.sources.check_sql import COUNTRY_IDS

STRIPPED_LINES = f"""
SELECT line_id, {strip_whitespace("line_text")} AS stripped_text,
       length(line_text) - length(stripped_text) AS removed
FROM feed_lines
"""

LINES_PER_TABLE = f"""
WITH {FEED}
SELECT table_name, (SELECT count(*) FROM lines WHERE field_count >= needed) AS long_enough,
       (SELECT count(*) FROM lines WHERE field_count < needed) AS too_short
FROM (VALUES ('dim_region', 5), ('dim_country', 5), ('dim_customer', 4), ('dim_category', 8),
             ('dim_product', 9), ('order_detail', 11)) AS steps (table_name, needed)
"""

FEED_CONTACTS = f"""
WITH {FEED}
SELECT line_id, f[1] AS customer_name,
       concat_ws(', ', nullif(f[2], ''), nullif(f[3], ''), nullif(f[4], '')) AS postal_address
FROM lines
WHERE field_count >= 4
"""

SPLIT_NAMES = f"""
WITH {FEED}
SELECT line_id, f[1] AS name, {strip_whitespace("split_part(f[1], ' ', 1)")} AS first_name,
       {strip_whitespace("substr(f[1], nullif(strpos(f[1], ' '), 0))")} AS last_name
FROM lines
"""

LATEST_ADDRESSES = f"""
WITH {FEED}
SELECT f[1] AS name, line_id, f[2] AS address, f[3] AS city, f[4] AS country
FROM lines
WHERE field_count >= 4
QUALIFY line_id = max(line_id) OVER (PARTITION BY f[1])
"""

FEED_PLACES = f"""
WITH {FEED} SELECT DISTINCT f[4] AS country_name, f[5] AS region_name FROM lines WHERE f[5] <> ''
"""

LABEL_COUNTS = f"""
WITH {FEED}
SELECT 'region' AS kind, f[5] AS label, count(*) AS mentions FROM lines WHERE f[5] <> '' GROUP BY 2
UNION ALL
SELECT 'category', category, count(*)
FROM items
WHERE category <> ''
GROUP BY 2
"""

CUSTOMERS_IN_STORED_COUNTRIES = f"""
WITH {FEED}
SELECT line_id, first_name, last_name, country_id
FROM named_lines JOIN ({COUNTRY_IDS}) USING (country_name)
"""

LISTED_PRODUCTS = f"""
WITH {FEED} SELECT line_id, position, product_name FROM items WHERE product_name IS NOT NULL
"""


def _build_raw_value_counts_sql(column: str, parse: Callable[[str], str]) -> str:
    return f"""
    WITH {FEED}
    SELECT {column} AS text, count(*) AS items, {parse(column)} AS value
    FROM items
    WHERE {column} IS NOT NULL
    GROUP BY {column}"""


PRICE_SPELLINGS = _build_raw_value_counts_sql("price_text", valid_price)

QUANTITY_SPELLINGS = _build_raw_value_counts_sql("quantity_text", valid_quantity)

DATE_SPELLINGS = _build_raw_value_counts_sql("date_text", valid_date)

FIRST_PRICES = f"""
WITH {FEED}
SELECT product_name, category AS product_category, line_id, position,
       unit_price AS product_unit_price
FROM first_priced
"""

CLEAN_ITEMS = f"""
SELECT * FROM ({ORDER_ITEMS})
WHERE unit_price IS NOT NULL AND quantity_ordered IS NOT NULL AND order_date IS NOT NULL
"""

NUMBERED_ITEMS = f"""
SELECT row_number() OVER (ORDER BY line_id, position) AS item_no, line_id, position, product_name
FROM ({CLEAN_ITEMS})
"""

LINES_WITH_PRICES = """
SELECT order_detail.*, product_name, product_unit_price
FROM order_detail JOIN dim_product USING (product_id)
"""

LINE_TOTALS = f"""
SELECT order_id, {round_to_cents("amount")} AS total, {round_to_whole("amount")} AS whole_total FROM {PRICED_LINES}
"""

LOCATED_LINES = f"""
SELECT order_id, city, country_name, region_name, {round_to_cents("amount")} AS total FROM {REGION_LINES}
"""

RETURNS_AND_VOIDS = """
SELECT *, CASE WHEN quantity_ordered < 0 THEN 'return' ELSE 'void' END AS kind
FROM order_detail
WHERE quantity_ordered < 1
"""

SEASON_LINES = "SELECT * FROM order_detail WHERE quarter(order_date) = 4"

LARGEST_LINES = """
SELECT * FROM order_detail
QUALIFY quantity_ordered = max(quantity_ordered) OVER (PARTITION BY customer_id)
"""

PREVIOUS_LINE_DATES = """
SELECT order_id, customer_id, order_date,
       lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
       AS previous_order_date
FROM order_detail
"""

REPEAT_VISITS = f"SELECT * FROM {ORDER_DAYS} WHERE gap_days > 0"

CUSTOMER_FULL_NAMES = f"""
SELECT customer_id, {FULL_NAME} AS name, {LOOKUP_NAME} AS lookup_name FROM dim_customer
"""

CUSTOMER_DIRECTORY = """
SELECT row_number() OVER (ORDER BY last_name, first_name, customer_id) AS entry_no,
       last_name, first_name, customer_id
FROM dim_customer
"""

PRICE_LIST = """
SELECT product_category, product_unit_price, product_name, product_id
FROM dim_product JOIN dim_category USING (product_category_id)
ORDER BY product_category, product_unit_price DESC, product_name, product_id
"""

ORDER_LINE_COUNT = "SELECT count(*) AS line_count FROM order_detail"

LINES_PER_MONTH = """
SELECT year(order_date) AS year, month(order_date) AS month, count(*) AS line_count
FROM order_detail
GROUP BY ALL
"""

UNITS_BY_SEASON = """
SELECT 'Q' || quarter(order_date) AS quarter, CAST(sum(quantity_ordered) AS BIGINT) AS units
FROM order_detail
GROUP BY ALL
"""

RETURNS_BY_MONTH = """
SELECT monthname(order_date) AS month, count(*) AS line_count,
       count(*) FILTER (quantity_ordered < 0) AS return_count
FROM order_detail
GROUP BY ALL
"""

FIRST_PURCHASE_DATES = """
SELECT customer_id, min(order_date) AS first_purchase_date
FROM order_detail
WHERE quantity_ordered > 0
GROUP BY ALL
"""

LONGEST_PAUSES = f"""
SELECT customer_id, max(gap_days) AS longest_pause_days FROM {ORDER_DAYS} GROUP BY ALL
"""

INBOX_DELAYS = """
SELECT CAST(received_at AS DATE) - order_date AS delay_days, count(*) AS message_count
FROM (SELECT DISTINCT * FROM order_inbox)
GROUP BY ALL
"""

SALES_BY_CATEGORY = (
    f"SELECT product_category, {TOTAL} FROM {CATEGORY_LINES} GROUP BY ALL"
)

SALES_BY_QUARTER = f"""
SELECT year(order_date) AS year, 'Q' || quarter(order_date) AS quarter, {TOTAL}
FROM {PRICED_LINES}
GROUP BY ALL
"""

ROUNDING_DRIFT = f"""
SELECT year(order_date) AS year, {round_to_whole("sum(round(amount, 0))")} AS rounded_per_line,
       {round_to_whole("sum(amount)")} AS rounded_once
FROM {PRICED_LINES}
GROUP BY ALL
"""

WEEKDAY_SALES_RANK = f"""
SELECT isodow(order_date) AS weekday, {TOTAL}, rank() OVER (ORDER BY sum(amount) DESC) AS total_rank
FROM {PRICED_LINES}
GROUP BY 1
"""

CATEGORY_RANK_IN_YEAR = f"""
SELECT year(order_date) AS year, product_category, {TOTAL},
       rank() OVER (PARTITION BY year(order_date) ORDER BY sum(amount) DESC) AS total_rank
FROM {CATEGORY_LINES}
GROUP BY year(order_date), product_category
"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY total DESC, product_id) AS position, *
FROM (SELECT product_id, product_name, {TOTAL} FROM {PRICED_LINES} GROUP BY ALL)
ORDER BY position
LIMIT 10
"""

TOP_CUSTOMERS_PER_COUNTRY = f"""
SELECT country_name, customer_id, {TOTAL},
       rank() OVER (PARTITION BY country_name ORDER BY sum(amount) DESC) AS customer_rank
FROM {COUNTRY_LINES}
GROUP BY country_name, customer_id
QUALIFY customer_rank <= 3
"""
