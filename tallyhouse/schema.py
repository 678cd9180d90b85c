"""Table definitions for the sales model: columns, keys and parent tables.

dim_region <- dim_country <- dim_customer <- order_detail -> dim_product -> dim_category
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table's declared schema.

    The first column is the primary key. A foreign key has the same name as the key it references.
    """

    name: str
    types: Mapping[str, str]
    parents: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


PRICE_TYPE = "decimal(18,4)"

REGION = Table("dim_region", {"region_id": "bigint", "region_name": "string"})

COUNTRY = Table(
    "dim_country",
    {"country_id": "bigint", "country_name": "string", "region_id": "bigint"},
    parents=(REGION,),
)

CUSTOMER = Table(
    "dim_customer",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "address": "string",
        "city": "string",
        "country_id": "bigint",
    },
    parents=(COUNTRY,),
)

CATEGORY = Table(
    "dim_category",
    {
        "product_category_id": "bigint",
        "product_category": "string",
        "product_category_description": "string",
    },
)

PRODUCT = Table(
    "dim_product",
    {
        "product_id": "bigint",
        "product_name": "string",
        "product_unit_price": PRICE_TYPE,
        "product_category_id": "bigint",
    },
    parents=(CATEGORY,),
)

ORDER_DETAIL = Table(
    "order_detail",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "order_date": "date",
        "quantity_ordered": "bigint",
    },
    parents=(CUSTOMER, PRODUCT),
)

# In dependency order: parents come before their children.
SALES_TABLES = (REGION, COUNTRY, CUSTOMER, CATEGORY, PRODUCT, ORDER_DETAIL)

FEED_LINES = Table(
    "feed_lines",
    {
        "line_id": "bigint",
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
)

ORDER_INBOX = Table(
    "order_inbox",
    {"delivery_id": "bigint", "received_at": "timestamp_ntz", **ORDER_DETAIL.types},
)

SQL_REQUESTS = Table(
    "sql_requests",
    {"request_id": "bigint", "origin": "string", "request_text": "string"},
)


def get_sales_table(name: str) -> Table:
    """Look up one of the six sales tables by its exact name."""
    tables = {table.name: table for table in SALES_TABLES}
    if name not in tables:
        raise KeyError(f"unknown table {name!r}; choose from {', '.join(tables)}")
    return tables[name]
