"""Saved Spark SQL queries that analysts run frequently."""

YEARLY_CATEGORY_SALES = """
SELECT k.product_category,
       CAST(year(o.order_date) AS BIGINT) AS year,
       count(*) AS line_count,
       count(DISTINCT o.customer_id) AS customer_count,
       CAST(round(sum(p.product_unit_price * o.quantity_ordered), 2) AS DOUBLE) AS total
FROM order_detail o
JOIN dim_product p USING (product_id)
JOIN dim_category k USING (product_category_id)
WHERE o.quantity_ordered >= :min_quantity
GROUP BY k.product_category, year(o.order_date);
"""

CUSTOMERS_ABOVE_COUNTRY_MEAN = """
WITH spending AS (
    SELECT o.customer_id, sum(p.product_unit_price * o.quantity_ordered) AS spent
    FROM order_detail o JOIN dim_product p USING (product_id)
    GROUP BY o.customer_id
), buyers AS (
    SELECT customer_id, c.country_id, s.spent
    FROM spending s JOIN dim_customer c USING (customer_id)
), countries AS (
    SELECT country_id, sum(spent) AS spent, count(*) AS buyer_count
    FROM buyers
    GROUP BY country_id
)
SELECT b.customer_id,
       b.country_id,
       CAST(round(b.spent, 2) AS DOUBLE) AS total,
       CAST(c.spent AS DOUBLE) / c.buyer_count AS country_mean
-- greatest() makes Spark shuffle the countries anew, which lets it split a hot one.
FROM buyers b JOIN countries c ON b.country_id = greatest(c.country_id, c.country_id)
-- Multiplying instead of dividing keeps the comparison exact.
WHERE b.spent * c.buyer_count > c.spent
"""

FIRST_DAY_PURCHASES = """
SELECT o.*
FROM order_detail o
WHERE o.order_date = (
    SELECT min(earlier.order_date)
    FROM order_detail earlier
    WHERE earlier.customer_id = o.customer_id
)
"""

# The remaining queries use the camel-case views.
SAMPLE_CUSTOMERS = "SELECT * FROM Customer LIMIT 5;"

CUSTOMER_CATEGORY_SPENDING = """
WITH spending AS (
    SELECT CustomerID, ProductCategoryID, max(OrderDate) AS last_order_date,
           CAST(round(sum(ProductUnitPrice * QuantityOrdered), 2) AS DOUBLE) AS total
    FROM OrderDetail JOIN Product USING (ProductID)
    GROUP BY CustomerID, ProductCategoryID
)
SELECT CustomerID AS customer_id, FirstName || ' ' || LastName AS name,
       CountryName AS country_name, Region AS region_name,
       ProductCategoryID AS product_category_id, ProductCategory AS product_category,
       last_order_date, total
FROM spending
JOIN ProductCategory USING (ProductCategoryID)
JOIN Customer USING (CustomerID)
JOIN Country USING (CountryID)
JOIN Region USING (RegionID);
"""
