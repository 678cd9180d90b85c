"""DuckDB SQL fragments shared by each package's ``check_sql`` module.

Those modules define the expected output of each job as simple reference queries, not tuned for
scale, over views named after the stored tables. They are used only by tests, never by the jobs.
"""

_WHITESPACE_PATTERN = r"[\x09-\x0D\x{85}\p{Z}]+"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def valid_price(text: str) -> str:
    """Return SQL that parses ``text`` as a price, yielding null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS DECIMAL(18,4)), NULL)"


def valid_quantity(text: str) -> str:
    """Return SQL that parses ``text`` as a quantity, yielding null if invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS BIGINT) END"


def valid_date(text: str) -> str:
    """Return SQL that parses ``text`` as a date, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{8}}') AND {text} >= '0001'
                     THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END"""


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds ``amount`` to 2 decimal places and casts it to double."""
    return f"CAST(round({amount}, 2) AS DOUBLE)"


def round_to_whole(amount: str) -> str:
    """Return SQL that rounds ``amount`` to whole currency units and casts it to double."""
    return f"CAST(round({amount}, 0) AS DOUBLE)"


FULL_NAME = "first_name || ' ' || last_name"
LOOKUP_NAME = (
    f"{strip_whitespace('first_name')} || ' ' || {strip_whitespace('last_name')}"
)
TOTAL = f"{round_to_cents('sum(amount)')} AS total"
QUARTER_AND_YEAR = "'Q' || quarter(order_date) AS quarter, year(order_date) AS year"

PRICED_LINES = """(
    SELECT *, product_unit_price * quantity_ordered AS amount
    FROM order_detail JOIN dim_product USING (product_id)
) AS priced"""
CUSTOMER_LINES = f"{PRICED_LINES} JOIN dim_customer USING (customer_id)"
COUNTRY_LINES = f"{CUSTOMER_LINES} JOIN dim_country USING (country_id)"
REGION_LINES = f"{COUNTRY_LINES} JOIN dim_region USING (region_id)"
CATEGORY_LINES = f"{PRICED_LINES} JOIN dim_category USING (product_category_id)"

ORDER_DAYS = """(
    SELECT *, order_date - previous_order_date AS gap_days
    FROM (
        SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                  AS previous_order_date
        FROM (SELECT DISTINCT customer_id, order_date FROM order_detail)
    )
) AS days"""

# CTEs that parse the feed. "items" has one row per position, up to each line's longest list.
FEED = f"""
lines AS MATERIALIZED (
    SELECT *, len(f) AS field_count
    FROM (
        SELECT *, [{strip_whitespace("x")} FOR x IN string_split({strip_whitespace("line_text")}, chr(9))] AS f
        FROM feed_lines
        WHERE line_no > 1
    )
), named_lines AS (
    SELECT line_id, file_id, f[2] AS address, f[3] AS city, f[4] AS country_name,
           {strip_whitespace("substr(f[1], 1, strpos(f[1], ' '))")} AS first_name,
           {strip_whitespace("substr(f[1], strpos(f[1], ' '))")} AS last_name
    FROM lines
    WHERE field_count >= 4 AND contains(f[1], ' ')
), lists AS (
    SELECT line_id, file_id, f[1] AS customer_name, [string_split(x, ';') FOR x IN f[6:11]] AS l
    FROM lines
    WHERE field_count >= 6
), item_texts AS (
    SELECT line_id, file_id, customer_name,
           unnest(generate_series(1, list_max([len(x) FOR x IN l]))) AS position,
           {strip_whitespace("unnest(l[1])")} AS product_name,
           {strip_whitespace("unnest(l[2])")} AS category,
           {strip_whitespace("unnest(l[3])")} AS description,
           {strip_whitespace("unnest(l[4])")} AS price_text,
           {strip_whitespace("unnest(l[5])")} AS quantity_text,
           {strip_whitespace("unnest(l[6])")} AS date_text
    FROM lists
), items AS MATERIALIZED (
    SELECT *, {valid_price("price_text")} AS unit_price,
           {valid_quantity("quantity_text")} AS quantity_ordered,
           {valid_date("date_text")} AS order_date
    FROM item_texts
), order_items AS (
    SELECT * FROM items
    WHERE product_name IS NOT NULL AND quantity_text IS NOT NULL AND date_text IS NOT NULL
), priced_items AS (
    SELECT * FROM items WHERE product_name IS NOT NULL AND category <> '' AND unit_price IS NOT NULL
), first_priced AS (
    SELECT * FROM priced_items
    QUALIFY row_number() OVER (PARTITION BY product_name, category ORDER BY line_id, position) = 1
)"""

# CTEs for the six tables produced by loading the feed.
LOADED_FEED = f"""{FEED},
regions AS (
    SELECT row_number() OVER (ORDER BY region_name) AS region_id, region_name
    FROM (SELECT DISTINCT f[5] AS region_name FROM lines WHERE f[5] <> '')
), countries AS (
    SELECT row_number() OVER (ORDER BY country_name, region_name) AS country_id,
           country_name, region_id
    FROM (SELECT DISTINCT f[4] AS country_name, f[5] AS region_name FROM lines)
    JOIN regions USING (region_name)
), customers AS (
    SELECT row_number() OVER (ORDER BY first_name, last_name, line_id) AS customer_id, *
    FROM named_lines
    JOIN (SELECT country_name, max(country_id) AS country_id FROM countries GROUP BY ALL)
    USING (country_name)
), categories AS (
    SELECT row_number() OVER (ORDER BY category) AS product_category_id, category,
           first(description ORDER BY line_id, position) AS description
    FROM items
    WHERE category <> '' AND description IS NOT NULL
    GROUP BY category
), products AS (
    SELECT row_number() OVER (ORDER BY product_name, line_id, position) AS product_id,
           product_name, unit_price AS product_unit_price, product_category_id, category
    FROM first_priced JOIN categories USING (category)
), resolved_items AS (
    SELECT order_items.*, customer_id, product_id
    FROM order_items
    LEFT JOIN named_lines USING (line_id)
    LEFT JOIN (
        SELECT first_name, last_name, max(customer_id) AS customer_id FROM customers GROUP BY ALL
    ) USING (first_name, last_name)
    LEFT JOIN (SELECT product_name, max(product_id) AS product_id FROM products GROUP BY ALL)
    USING (product_name)
), screened_items AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'unknown_customer'
                   WHEN product_id IS NULL THEN 'unknown_product'
                   WHEN quantity_ordered IS NULL THEN 'bad_quantity'
                   WHEN order_date IS NULL THEN 'bad_date' END AS reason
    FROM resolved_items
)"""

# CTE for the latest valid inbox message per order line.
LATEST_MESSAGES = """
latest AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS version_count
    FROM (SELECT DISTINCT * FROM order_inbox)
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM dim_customer)
      AND product_id IN (SELECT product_id FROM dim_product)
    WINDOW latest_first AS (PARTITION BY order_id ORDER BY received_at DESC, delivery_id DESC)
    QUALIFY row_number() OVER latest_first = 1
)"""
