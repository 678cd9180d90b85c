"""Entity resolution: find customer records that likely refer to the same buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse import sales
from tallyhouse.functions.money import to_cents
from tallyhouse.functions.text import full_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.similarity import find_one_edit_pairs
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import checkpoint

_LOCATION_KEY = ["country_id", "city"]


def find_similar_customer_names(customers: DataFrame) -> DataFrame:
    """Return pairs of full names at edit distance 1 within a city, skipping empty city values."""
    names = (
        customers.filter(col("city") != "")
        .groupBy(*_LOCATION_KEY, full_name().alias("name"))
        .agg(F.min("customer_id").alias("name_id"))
    )
    return find_one_edit_pairs(checkpoint(names), _LOCATION_KEY, "name", "name_id")


def resolve_identity_groups(tables: SalesTables) -> DataFrame:
    """Return each customer's identity group, with the group's size and total sales.

    Records in the same country and city are linked if they share a name or a non-empty address.
    Links are transitive, and ``group_id`` is the highest customer ID in the group.
    """
    members = checkpoint(_assign_group_ids(tables.customers))
    member_sales = members.join(sales.customer_amounts(tables), "customer_id", "left")
    groups = member_sales.groupBy("group_id").agg(
        count("*").alias("group_size"),
        coalesce(to_cents(F.sum("amount")), lit(0.0)).alias("group_total"),
    )
    return join_lookup(members, groups, "group_id").select(
        "customer_id", *groups.columns
    )


def _assign_group_ids(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to a ``group_id`` using connected components.

    Records with the same name and location form one node, and nodes sharing an address link to
    its highest node ID. A common name or address thus adds at most one edge per record, not pair.
    """
    name_key = [*_LOCATION_KEY, "first_name", "last_name"]
    address_key = [*_LOCATION_KEY, "address"]
    name_nodes = customers.groupBy(*name_key).agg(F.max("customer_id").alias("node"))
    nodes = checkpoint(
        join_lookup(customers, name_nodes, name_key).select(
            "customer_id", "node", *address_key
        )
    )

    node_addresses = nodes.filter(col("address") != "").drop("customer_id").distinct()
    hubs = node_addresses.groupBy(*address_key).agg(F.max("node").alias("hub"))
    edges = join_lookup(node_addresses, hubs, address_key).filter(
        col("node") != col("hub")
    )
    # Edges never cross cities. Sorting co-locates a city's edges but still splits a skewed city.
    components = connected_components(
        edges.orderBy(*_LOCATION_KEY, "node").select("node", "hub")
    )
    with_components = nodes.join(components, "node", "left")
    return with_components.select(
        "customer_id", coalesce("component", "node").alias("group_id")
    )
