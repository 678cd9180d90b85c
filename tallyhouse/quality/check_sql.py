"""DuckDB reference queries used in tests to verify the data quality checks."""

from tallyhouse.check_sql import (
    FEED,
    LOADED_FEED,
    LOOKUP_NAME,
    round_to_cents,
    strip_whitespace,
)
from tallyhouse.schema import ORDER_DETAIL, SALES_TABLES
from tallyhouse.sources.check_sql import REGION_IDS

_RULES = {table.name: table for table in SALES_TABLES} | {"order_inbox": ORDER_DETAIL}

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
               {violations} AS violations FROM {name}"""
    for name, table in _RULES.items()
    for rule, column, violations in (
        ("primary_key", table.key, f"count({table.key}) - count(DISTINCT {table.key})"),
        *(
            ("not_null", column, f"count(*) FILTER ({column} IS NULL)")
            for column in table.columns
        ),
        *(
            (
                "foreign_key",
                parent.key,
                f"count({parent.key}) FILTER ({parent.key} NOT IN (SELECT {parent.key} FROM {parent.name}))",
            )
            for parent in table.parents
        ),
    )
)

REJECTED_LINES = f"""
WITH {LOADED_FEED}
SELECT line_id, file_id, field_count,
       CASE WHEN {strip_whitespace("line_text")} = '' THEN 'blank'
            WHEN field_count < 4 THEN 'too_few_fields'
            WHEN NOT contains(f[1], ' ') THEN 'one_word_name'
            WHEN f[4] NOT IN (SELECT country_name FROM countries) THEN 'unknown_country'
            WHEN field_count < 11 THEN 'no_order_fields' END AS reason,
       line_text
FROM lines
WHERE field_count < 11 OR line_id NOT IN (SELECT line_id FROM customers)
"""

REJECTED_ITEMS = f"""
WITH {LOADED_FEED}
SELECT line_id, position, product_name, quantity_text, date_text, reason
FROM screened_items
WHERE reason IS NOT NULL
"""

LIST_MISMATCHES = f"""
WITH {FEED}
SELECT line_id, n[1] AS product_count, n[2] AS category_count, n[3] AS description_count,
       n[4] AS price_count, n[5] AS quantity_count, n[6] AS date_count,
       greatest(n[1], n[5], n[6]) - least(n[1], n[5], n[6]) AS items_cut
FROM (SELECT line_id, [len(x) FOR x IN l] AS n FROM lists)
WHERE len(n) = 6 AND list_min(n) < list_max(n)
"""

LOAD_RECONCILIATION = f"""
WITH {LOADED_FEED}
SELECT file_id,
       (SELECT count(*) FROM lines WHERE lines.file_id = files.file_id) AS data_lines,
       (SELECT count(*) FROM customers WHERE customers.file_id = files.file_id) AS customers_loaded,
       count(position) AS items_read,
       count(position) - count(reason) AS items_loaded,
       count(reason) AS items_rejected,
       coalesce({round_to_cents("sum(product_unit_price * quantity_ordered) FILTER (reason IS NULL)")}, 0)
       AS loaded_total
FROM (SELECT DISTINCT file_id FROM feed_lines) files
LEFT JOIN screened_items USING (file_id)
LEFT JOIN products USING (product_id)
GROUP BY file_id
"""

PRICE_CONFLICTS = f"""
WITH {FEED}
SELECT product_name, category, count(DISTINCT i.unit_price) AS price_count,
       kept.unit_price AS first_price,
       last(i.unit_price ORDER BY i.line_id, i.position) AS last_price,
       min(i.unit_price) AS min_price, max(i.unit_price) AS max_price,
       count(*) FILTER (i.unit_price <> kept.unit_price) AS overridden_items
FROM priced_items i JOIN first_priced kept USING (product_name, category)
GROUP BY product_name, category, kept.unit_price
HAVING price_count > 1
"""

RESOLVED_REGIONS = f"""
WITH {FEED}
SELECT f[4] AS country_name, f[5] AS region_name, region_id, count(*) AS line_count,
       min(line_id) AS first_line_id
FROM lines LEFT JOIN ({REGION_IDS}) stored ON stored.region_name = f[5]
WHERE field_count >= 5
GROUP BY 1, 2, 3
"""

INBOX_VERDICTS = """
SELECT delivery_id, order_id, copies,
       CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                 OR order_date IS NULL OR quantity_ordered IS NULL THEN 'null_value'
            WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product'
            ELSE 'accepted' END AS verdict
FROM (SELECT *, count(*) AS copies FROM order_inbox GROUP BY ALL)
"""

SHADOWED_NAMES = "\nUNION ALL\n".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS shadowed_id, {name} AS name,
           max({key}) OVER (PARTITION BY {name}) AS winning_id,
           (SELECT count(*) FROM {child} c WHERE c.{key} = t.{key}) AS referring_rows
    FROM {table} t
    QUALIFY shadowed_id < winning_id"""
    for table, key, name, child in (
        ("dim_customer", "customer_id", LOOKUP_NAME, "order_detail"),
        ("dim_product", "product_id", "product_name", "order_detail"),
        ("dim_country", "country_id", "country_name", "dim_customer"),
    )
)

ORPHAN_ORDER_LINES = f"""
SELECT order_id, o.customer_id, o.product_id,
       CASE WHEN p.product_id IS NULL THEN 'no_product'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN n.country_id IS NULL THEN 'no_country'
            ELSE 'no_region' END AS reason,
       {round_to_cents("product_unit_price * quantity_ordered")} AS total
FROM order_detail o
LEFT JOIN dim_product p ON p.product_id = o.product_id
LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
LEFT JOIN dim_country n ON n.country_id = c.country_id
LEFT JOIN dim_region r ON r.region_id = n.region_id
WHERE p.product_id IS NULL OR r.region_id IS NULL
"""

REPEATED_ORDER_LINES = """
SELECT customer_id, product_id, order_date, quantity_ordered, count(*) AS line_count,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM order_detail
GROUP BY ALL
HAVING line_count > 1
"""

QUANTITY_OUTLIERS = """
WITH bought AS (SELECT * FROM order_detail WHERE quantity_ordered > 0)
SELECT order_id, product_id, quantity_ordered, median_quantity
FROM bought JOIN (
    SELECT product_id, list_sort(list(quantity_ordered))[(count(*) + 1) // 2] AS median_quantity
    FROM bought
    GROUP BY product_id
) USING (product_id)
WHERE quantity_ordered > 10 * CAST(median_quantity AS HUGEINT)
"""

RESENT_LINES = f"""
WITH {LOADED_FEED},
resent AS (
    SELECT line_id, file_id, first_value(line_id) OVER copies AS first_line_id,
           first_value(file_id) OVER copies AS first_file_id
    FROM (SELECT *, {strip_whitespace("line_text")} AS text FROM feed_lines WHERE line_no > 1)
    WHERE text <> ''
    WINDOW copies AS (PARTITION BY text ORDER BY line_id)
    QUALIFY line_id > first_line_id
), loaded AS (
    SELECT line_id, product_unit_price * quantity_ordered AS amount
    FROM screened_items JOIN products USING (product_id)
    WHERE reason IS NULL
)
SELECT line_id, file_id, first_line_id, first_file_id, count(amount) AS doubled_items,
       {round_to_cents("coalesce(sum(amount), 0)")} AS doubled_total
FROM resent LEFT JOIN loaded USING (line_id)
GROUP BY ALL
"""
