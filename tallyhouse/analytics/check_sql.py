"""DuckDB reference queries that the tests use to verify the exact (non-approximate) analytics."""

from tallyhouse.check_sql import (
    CATEGORY_LINES,
    COUNTRY_LINES,
    CUSTOMER_LINES,
    FULL_NAME,
    ORDER_DAYS,
    PRICED_LINES,
    REGION_LINES,
    TOTAL,
    round_to_cents,
)
from tallyhouse.reports.check_sql import CUSTOMER_SALES_BY_QUARTER

CUSTOMER_STATEMENTS = f"""
SELECT order_id, customer_id, {FULL_NAME} AS name, order_date, product_name,
       {round_to_cents("amount")} AS total,
       {round_to_cents("sum(amount) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)")}
       AS running_total,
       {round_to_cents("sum(amount) OVER (PARTITION BY customer_id)")} AS customer_total
FROM {CUSTOMER_LINES}
"""

SALES_CONCENTRATION = f"""
SELECT customer_id, CAST(spent AS DOUBLE) AS total, rank() OVER best_first AS total_rank,
       CAST(sum(spent) OVER best_first AS DOUBLE) / nullif(sum(spent) OVER (), 0)
       AS cumulative_share
FROM (SELECT customer_id, round(sum(amount), 2) AS spent FROM {PRICED_LINES} GROUP BY ALL)
WINDOW best_first AS (ORDER BY spent DESC)
"""

RANK_MOVEMENT = f"""
WITH ranked AS (
    SELECT *, year * 4 + CAST(quarter[2] AS INTEGER) AS period,
           rank() OVER (PARTITION BY year, quarter ORDER BY total DESC) AS customer_rank
    FROM ({CUSTOMER_SALES_BY_QUARTER})
)
SELECT r.* EXCLUDE (period), p.customer_rank AS previous_rank,
       p.customer_rank - r.customer_rank AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.customer_id = r.customer_id AND p.period = r.period - 1
"""

RFM_SCORES = f"""
SELECT customer_id, recency_days, order_days, CAST(spent AS DOUBLE) AS total,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS money_score
FROM (
    SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
           count(DISTINCT order_date) AS order_days, round(sum(amount), 2) AS spent
    FROM {PRICED_LINES}
    GROUP BY customer_id
)
"""

COHORT_RETENTION = """
WITH members AS (
    SELECT customer_id, CAST(date_trunc('quarter', min(order_date)) AS DATE) AS cohort_start
    FROM order_detail
    GROUP BY customer_id
), activity AS (
    SELECT cohort_start, date_diff('quarter', cohort_start, order_date) AS quarters_since,
           count(DISTINCT customer_id) AS active
    FROM order_detail JOIN members USING (customer_id)
    GROUP BY ALL
), grid AS (
    SELECT cohort_start, count(*) AS cohort_size, unnest(generate_series(
        0, date_diff('quarter', cohort_start, (SELECT max(order_date) FROM order_detail))
    )) AS quarters_since
    FROM members
    GROUP BY cohort_start
)
SELECT cohort_start, quarters_since, cohort_size, coalesce(active, 0) AS active_customers,
       coalesce(active, 0) / cohort_size AS retention
FROM grid LEFT JOIN activity USING (cohort_start, quarters_since)
"""

ORDER_GAP_DISTRIBUTION = f"""
SELECT country_name AS country, count(*) AS gap_count, avg(gap_days) AS mean_days,
       list_sort(list(gap_days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(gap_days))[(9 * count(*) + 9) // 10] AS p90_days, max(gap_days) AS max_days
FROM {ORDER_DAYS} JOIN dim_customer USING (customer_id) JOIN dim_country USING (country_id)
WHERE gap_days IS NOT NULL
GROUP BY country_name
"""

PURCHASE_SESSIONS = f"""
SELECT customer_id, spell_no, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT order_date) AS order_days, count(*) AS line_count,
       CAST(sum(quantity_ordered) AS BIGINT) AS units
FROM order_detail JOIN (
    SELECT *, count(*) FILTER (gap_days IS NULL OR gap_days > 30)
              OVER (PARTITION BY customer_id ORDER BY order_date) AS spell_no
    FROM {ORDER_DAYS}
) USING (customer_id, order_date)
GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT * EXCLUDE (product_category_id),
       rank() OVER (PARTITION BY product_category_id, year ORDER BY total DESC) AS product_rank
FROM (
    SELECT product_category_id, product_category, year(order_date) AS year, product_id,
           product_name, CAST(sum(quantity_ordered) AS BIGINT) AS units, {TOTAL}
    FROM {CATEGORY_LINES}
    GROUP BY ALL
)
QUALIFY product_rank <= 5
"""

SALES_CUBE = f"""
SELECT region_name, product_category, year(order_date) AS year, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count, {TOTAL}
FROM {REGION_LINES} JOIN dim_category USING (product_category_id)
GROUP BY CUBE (region_name, product_category, year(order_date))
HAVING line_count > 0
"""

MONTHLY_SALES_GROWTH = f"""
WITH sold AS (
    SELECT country_name AS country, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           {TOTAL}
    FROM {COUNTRY_LINES}
    GROUP BY ALL
), months AS (
    SELECT country, month_start, coalesce(total, 0) AS total
    FROM (
        SELECT country, CAST(
            unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE
        ) AS month_start
        FROM sold
        GROUP BY country
    ) LEFT JOIN sold USING (country, month_start)
)
SELECT *, lag(total, 1) OVER timeline AS previous_month_total,
       lag(total, 12) OVER timeline AS previous_year_total,
       CASE WHEN previous_year_total > 0 THEN total / previous_year_total END AS yearly_ratio
FROM months
WINDOW timeline AS (PARTITION BY country ORDER BY month_start)
"""

TRAILING_PRODUCT_DEMAND = """
SELECT *, CAST(sum(units) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS units_7d,
       CAST(sum(units) OVER (days RANGE INTERVAL 27 DAYS PRECEDING) AS BIGINT) AS units_28d
FROM (
    SELECT product_id, order_date, CAST(sum(quantity_ordered) AS BIGINT) AS units
    FROM order_detail
    GROUP BY ALL
)
WINDOW days AS (PARTITION BY product_id ORDER BY order_date)
"""

_BASKETS = """
baskets AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
    FROM order_detail
    WHERE quantity_ordered > 0
), contents AS (
    SELECT *, max(basket) OVER () AS n, count(*) OVER (PARTITION BY product_id) AS product_baskets
    FROM baskets
)"""

PRODUCT_PAIRS = f"""
WITH {_BASKETS}
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS basket_count,
       count(*) / a.product_baskets AS confidence,
       count(*) / a.product_baskets / (b.product_baskets / n) AS lift
FROM contents a JOIN contents b USING (basket, n)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.product_baskets, b.product_baskets, n
HAVING basket_count >= 3 AND basket_count * 10000 >= n
"""


def _extend_itemsets(itemsets_cte: str) -> str:
    return f"""
    SELECT basket, n, s.ids || ',' || c.product_id AS ids, c.product_id
    FROM {itemsets_cte} s JOIN singles c USING (basket, n)
    WHERE c.product_id > s.product_id
    QUALIFY count(*) OVER (PARTITION BY s.ids, c.product_id) * 1000 >= greatest(5000, n)"""


FREQUENT_ITEMSETS = f"""
WITH {_BASKETS},
singles AS (
    SELECT *, CAST(product_id AS VARCHAR) AS ids
    FROM contents
    WHERE product_baskets * 1000 >= greatest(5000, n)
),
pairs AS ({_extend_itemsets("singles")}), triples AS ({_extend_itemsets("pairs")}), fours AS ({_extend_itemsets("triples")})
SELECT ids AS product_ids, len(string_split(ids, ',')) AS set_size, count(*) AS basket_count
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM fours)
GROUP BY ids
"""

PRODUCT_PAGERANK = """
WITH RECURSIVE steps AS (
    SELECT product_id AS target,
           lag(product_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS source
    FROM order_detail
    WHERE quantity_ordered > 0
), edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps
    WHERE source <> target
    GROUP BY source, target
), nodes AS MATERIALIZED (
    SELECT target AS product_id, count(*) OVER () AS n FROM steps GROUP BY target
), scores AS (
    SELECT 0 AS step, product_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, product_id, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores
        WHERE product_id NOT IN (SELECT source FROM edges)
    ) / n)
    FROM scores LEFT JOIN (
        SELECT target AS product_id, sum(score * share) AS inflow
        FROM scores JOIN edges ON source = product_id
        GROUP BY target
    ) USING (product_id)
    WHERE step < 20
)
SELECT product_id, score FROM scores WHERE step = 20
"""

SIMILAR_CUSTOMER_NAMES = f"""
WITH names AS (
    SELECT DISTINCT country_id, city, {FULL_NAME} AS name FROM dim_customer WHERE city <> ''
)
SELECT country_id, city, a.name AS name_a, b.name AS name_b
FROM names a JOIN names b USING (country_id, city)
WHERE a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or([
    left(a.name, i - 1) = left(b.name, i - 1)
    AND substr(a.name, i + CAST(length(a.name) >= length(b.name) AS INTEGER))
        = substr(b.name, i + CAST(length(b.name) >= length(a.name) AS INTEGER))
    FOR i IN generate_series(1, length(a.name) + 1)
])
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM dim_customer a JOIN dim_customer b USING (country_id, city)
    WHERE (a.first_name = b.first_name AND a.last_name = b.last_name)
       OR (a.address = b.address AND a.address <> '')
), reach AS (
    SELECT one AS customer_id, other FROM links
    UNION
    SELECT customer_id, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT customer_id, group_id, count(*) OVER members AS group_size,
       coalesce({round_to_cents("sum(spent) OVER members")}, 0) AS group_total
FROM (SELECT customer_id, max(other) AS group_id FROM reach GROUP BY ALL)
LEFT JOIN (SELECT customer_id, sum(amount) AS spent FROM {PRICED_LINES} GROUP BY ALL)
USING (customer_id)
WINDOW members AS (PARTITION BY group_id)
"""

HEAVY_HITTERS = """
SELECT key_column, key_value, count(*) AS line_estimate
FROM order_detail UNPIVOT (key_value FOR key_column IN (customer_id, product_id))
GROUP BY ALL
HAVING line_estimate * 100 >= (SELECT count(*) FROM order_detail)
"""
