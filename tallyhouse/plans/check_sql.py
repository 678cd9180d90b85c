"""DuckDB reference queries that give the expected test results for loads, merges and extracts."""

from tallyhouse.check_sql import (
    COUNTRY_LINES,
    CUSTOMER_LINES,
    FEED,
    FULL_NAME,
    LATEST_MESSAGES,
    LOADED_FEED,
    LOOKUP_NAME,
    PRICED_LINES,
    QUARTER_AND_YEAR,
    TOTAL,
    round_to_cents,
    strip_whitespace,
    round_to_whole,
)
from tallyhouse.reports.check_sql import (
    COUNTRY_RANK_IN_REGION,
    CUSTOMER_SALES_BY_QUARTER,
)
from tallyhouse.sources.check_sql import (
    CATEGORY_IDS,
    COUNTRY_IDS,
    CUSTOMER_IDS,
    PRODUCT_IDS,
)

_ORDER_VALUES = "customer_id, product_id, order_date, quantity_ordered"
_NUMBERED_ORDER = (
    f"row_number() OVER (ORDER BY line_id, position) AS order_id, {_ORDER_VALUES}"
)

FEED_REGIONS = f"WITH {LOADED_FEED} SELECT * FROM regions"

FEED_COUNTRIES = f"WITH {LOADED_FEED} SELECT * FROM countries"

FEED_CUSTOMERS = f"""
WITH {LOADED_FEED}
SELECT customer_id, first_name, last_name, address, city, country_id FROM customers
"""

FEED_CATEGORIES = f"""
WITH {LOADED_FEED}
SELECT product_category_id, category AS product_category,
       description AS product_category_description
FROM categories
"""

FEED_PRODUCTS = f"WITH {LOADED_FEED} SELECT * EXCLUDE (category) FROM products"

FEED_ORDER_LINES = f"""
WITH {LOADED_FEED} SELECT {_NUMBERED_ORDER} FROM screened_items WHERE reason IS NULL
"""


def _items_with_ids_sql(customers_sql: str, products_sql: str) -> str:
    return f"""
    WITH {FEED}
    SELECT line_id, position, {_ORDER_VALUES}
    FROM order_items
    JOIN named_lines USING (line_id)
    JOIN ({CUSTOMER_IDS.replace("dim_customer", customers_sql)}) ON name = {FULL_NAME}
    JOIN ({PRODUCT_IDS.replace("dim_product", products_sql)}) USING (product_name)
    WHERE quantity_ordered IS NOT NULL AND order_date IS NOT NULL"""


ITEMS_WITH_STORED_IDS = _items_with_ids_sql("dim_customer", "dim_product")

RELOADED_ORDER_LINES = f"SELECT {_NUMBERED_ORDER} FROM ({ITEMS_WITH_STORED_IDS})"

FEED_COUNTRY_RANKING = f"""
WITH {LOADED_FEED},
dim_region AS (FROM regions),
dim_country AS (FROM countries),
dim_customer AS (SELECT customer_id, country_id FROM customers),
dim_product AS (FROM products),
order_detail AS (SELECT {_ORDER_VALUES} FROM screened_items WHERE reason IS NULL)
{COUNTRY_RANK_IN_REGION}
"""

ORDER_ITEMS = f"""
WITH {FEED}
SELECT line_id, position, customer_name, product_name, category, unit_price, quantity_ordered,
       order_date
FROM order_items
"""

MERGED_CUSTOMERS = f"""
WITH {FEED},
incoming AS (
    SELECT * FROM named_lines JOIN ({COUNTRY_IDS}) USING (country_name)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY first_name, last_name)
), matched AS (
    SELECT * FROM incoming LEFT JOIN (
        SELECT {strip_whitespace("first_name")} AS first_name, {strip_whitespace("last_name")} AS last_name,
               max(customer_id) AS customer_id
        FROM dim_customer
        GROUP BY 1, 2
    ) USING (first_name, last_name)
)
SELECT customer_id, s.first_name, s.last_name, coalesce(m.address, s.address) AS address,
       coalesce(m.city, s.city) AS city, coalesce(m.country_id, s.country_id) AS country_id,
       CASE WHEN m.address <> s.address OR m.city <> s.city OR m.country_id <> s.country_id
            THEN 'updated' ELSE 'unchanged' END AS action
FROM dim_customer s LEFT JOIN matched m USING (customer_id)
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM dim_customer)
       + row_number() OVER (ORDER BY first_name, last_name),
       first_name, last_name, address, city, country_id, 'inserted'
FROM matched
WHERE customer_id IS NULL
"""

MERGED_PRODUCTS = f"""
WITH {LOADED_FEED},
matched AS (
    SELECT * FROM (SELECT product_name, product_unit_price AS new_price, category FROM products)
    JOIN ({CATEGORY_IDS}) ON category = product_category
    LEFT JOIN (
        SELECT product_name, product_category_id, max(product_id) AS product_id
        FROM dim_product
        GROUP BY ALL
    ) USING (product_name, product_category_id)
)
SELECT product_id, s.product_name, coalesce(new_price, s.product_unit_price) AS product_unit_price,
       s.product_category_id,
       CASE WHEN new_price <> s.product_unit_price THEN 'updated' ELSE 'unchanged' END AS action
FROM dim_product s LEFT JOIN matched USING (product_id)
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM dim_product)
       + row_number() OVER (ORDER BY product_name, product_category_id),
       product_name, new_price, product_category_id, 'inserted'
FROM matched
WHERE product_id IS NULL
"""

APPENDED_ORDER_LINES = f"""
WITH dim_country AS (
    WITH {LOADED_FEED} FROM main.dim_country UNION ALL FROM countries
), dim_category AS (
    WITH {LOADED_FEED}
    FROM main.dim_category
    UNION ALL
    SELECT (SELECT coalesce(max(product_category_id), 0) FROM main.dim_category)
           + row_number() OVER (ORDER BY category), category, description
    FROM categories ANTI JOIN main.dim_category ON category = product_category
)
SELECT (SELECT coalesce(max(order_id), 0) FROM order_detail) + {_NUMBERED_ORDER}
FROM ({_items_with_ids_sql(f"({MERGED_CUSTOMERS})", f"({MERGED_PRODUCTS})")})
"""

PRICE_HISTORY = f"""
WITH prices AS (
    SELECT product_id, order_date AS valid_from,
           first(unit_price ORDER BY line_id, position) AS product_unit_price
    FROM ({ORDER_ITEMS})
    JOIN ({CATEGORY_IDS}) ON category = product_category
    JOIN (
        SELECT product_name, product_category_id, max(product_id) AS product_id
        FROM ({MERGED_PRODUCTS})
        GROUP BY ALL
    ) USING (product_name, product_category_id)
    WHERE unit_price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, order_date
    UNION ALL
    SELECT product_id, NULL, product_unit_price FROM dim_product
), changes AS (
    FROM prices
    QUALIFY product_unit_price IS DISTINCT FROM
            lag(product_unit_price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, row_number() OVER by_date AS version, product_unit_price, valid_from,
       lead(valid_from) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
"""

LINES_AT_DATED_PRICES = f"""
WITH periods AS (
    SELECT *, arg_max(product_unit_price, version) OVER (PARTITION BY product_id) AS latest
    FROM ({PRICE_HISTORY}) SEMI JOIN dim_product USING (product_id)
)
SELECT order_id, o.product_id, order_date, quantity_ordered, version, product_unit_price,
       {round_to_cents("product_unit_price * quantity_ordered")} AS total,
       {round_to_cents("latest * quantity_ordered - product_unit_price * quantity_ordered")} AS restatement
FROM order_detail o
LEFT JOIN periods p ON o.product_id = p.product_id AND coalesce(valid_from <= order_date, true)
                   AND coalesce(order_date < valid_to, true)
"""


def _name_summary_sql(
    table_name: str,
    key_col: str,
    name_expr: str,
    details_sql: str,
    parent_join: str,
    lines_sql: str,
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, {name_expr} AS name, max({key_col}) AS id,
           arg_max(CAST([{details_sql}] AS VARCHAR[]), {key_col}) AS details, {TOTAL}
    FROM {table_name} {parent_join} LEFT JOIN (SELECT {key_col}, amount FROM {lines_sql}) USING ({key_col})
    GROUP BY 2"""


_NAME_SUMMARIES = " UNION ALL ".join(
    [
        _name_summary_sql(
            "dim_region", "region_id", "region_name", "", "", COUNTRY_LINES
        ),
        _name_summary_sql(
            "dim_country",
            "country_id",
            "country_name",
            "region_name",
            "LEFT JOIN dim_region USING (region_id)",
            CUSTOMER_LINES,
        ),
        _name_summary_sql(
            "dim_customer",
            "customer_id",
            LOOKUP_NAME,
            "address, city, country_name",
            "LEFT JOIN dim_country USING (country_id)",
            PRICED_LINES,
        ),
        _name_summary_sql(
            "dim_category",
            "product_category_id",
            "product_category",
            "product_category_description",
            "",
            PRICED_LINES,
        ),
        _name_summary_sql(
            "dim_product",
            "product_id",
            "product_name",
            "product_unit_price::VARCHAR, product_category",
            "LEFT JOIN dim_category USING (product_category_id)",
            PRICED_LINES,
        ),
    ]
)

RELOAD_COMPARISON = f"""
SELECT table_name, name, old.id AS old_id, new.id AS new_id,
       CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'dropped'
            WHEN old.details IS DISTINCT FROM new.details THEN 'changed' ELSE 'same' END AS status,
       old.total AS old_total, new.total AS new_total
FROM ({_NAME_SUMMARIES}) old
FULL JOIN (
    WITH {LOADED_FEED},
    dim_region AS (FROM regions),
    dim_country AS (FROM countries),
    dim_customer AS (SELECT * EXCLUDE (country_name) FROM customers),
    dim_category(product_category_id, product_category, product_category_description) AS (
        FROM categories
    ),
    dim_product AS (FROM products),
    order_detail AS (SELECT {_ORDER_VALUES} FROM screened_items WHERE reason IS NULL)
    {_NAME_SUMMARIES}
) new USING (table_name, name)
"""

REPRICING_IMPACT = f"""
SELECT old.product_category_id, year(order_date) AS year,
       count(*) FILTER (old.product_unit_price <> new.product_unit_price) AS repriced_lines,
       {round_to_cents("sum(old.product_unit_price * quantity_ordered)")} AS old_total,
       {round_to_cents("sum(new.product_unit_price * quantity_ordered)")} AS new_total
FROM order_detail
JOIN dim_product old USING (product_id)
JOIN ({MERGED_PRODUCTS}) new USING (product_id)
GROUP BY ALL
"""

UPSERTED_ORDER_LINES = f"""
WITH {LATEST_MESSAGES},
changed AS (SELECT order_id, {_ORDER_VALUES} FROM latest EXCEPT SELECT * FROM order_detail)
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM order_detail)
               THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM order_detail WHERE order_id NOT IN (SELECT order_id FROM changed)
"""

CHANGED_QUARTER_TOTALS = f"""
SELECT quarter, year, customer_id, old.total AS old_total, new.total AS new_total
FROM ({CUSTOMER_SALES_BY_QUARTER}) old
FULL JOIN (
    SELECT {QUARTER_AND_YEAR}, customer_id,
           {round_to_whole("sum(product_unit_price * quantity_ordered)")} AS total
    FROM ({UPSERTED_ORDER_LINES}) JOIN dim_product USING (product_id)
    GROUP BY ALL
) new USING (quarter, year, customer_id)
WHERE old.total IS DISTINCT FROM new.total
"""


def _sanitize_field_sql(expr: str) -> str:
    return rf"regexp_replace(coalesce({expr}, ''), '[\t\r\n]', ' ', 'g')"


def _aggregate_list_sql(expr: str) -> str:
    return f"string_agg(replace({_sanitize_field_sql(expr)}, ';', ','), ';' ORDER BY order_id)"


EXPORTED_FEED = f"""
WITH pieces AS (
    SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY order_id) - 1) // 10000 AS cut
    FROM order_detail
    JOIN dim_product USING (product_id)
    LEFT JOIN dim_category USING (product_category_id)
)
SELECT customer_id, coalesce(cut, 0) + 1 AS piece,
       concat_ws(
           chr(9), {_sanitize_field_sql(FULL_NAME)}, {_sanitize_field_sql("address")}, {_sanitize_field_sql("city")},
           {_sanitize_field_sql("country_name")}, {_sanitize_field_sql("region_name")},
           {_aggregate_list_sql("product_name")}, {_aggregate_list_sql("product_category")},
           {_aggregate_list_sql("product_category_description")}, {_aggregate_list_sql("product_unit_price::VARCHAR")},
           {_aggregate_list_sql("quantity_ordered::VARCHAR")}, {_aggregate_list_sql("replace(order_date::VARCHAR, '-', '')")}
       ) AS line_text
FROM dim_customer
LEFT JOIN dim_country USING (country_id)
LEFT JOIN dim_region USING (region_id)
LEFT JOIN pieces USING (customer_id)
GROUP BY customer_id, cut, first_name, last_name, address, city, country_name, region_name
"""

WIDE_TABLE = f"""
SELECT order_id, order_date, year(order_date) AS year, 'Q' || quarter(order_date) AS quarter,
       customer_id, {FULL_NAME} AS name, city, country_name, region_name,
       product_id, product_name, product_category, product_unit_price, quantity_ordered,
       {round_to_cents("product_unit_price * quantity_ordered")} AS total
FROM order_detail
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_country USING (country_id)
LEFT JOIN dim_region USING (region_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_category USING (product_category_id)
"""
