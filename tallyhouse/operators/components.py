"""Connected components of a graph whose nodes are 64-bit ids."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, when

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import checkpoint, stage

# Maximum number of Arrow batches (10,000 edges each by default) that a task holds in memory.
BATCHES_IN_MEMORY = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the highest node id reachable from it.

    ``edges`` has two id columns. The highest node of each component has no output row.

    Each task first merges its own edges locally, so this is cheapest when related edges share a
    partition. The rest are merged with the alternating large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), whose iteration count is
    polylogarithmic in the path length. Converged components are excluded from later iterations.
    """
    converged = []
    links = checkpoint(_link_within_partitions(edges))
    while not (non_star_nodes := checkpoint(_find_non_star_nodes(links))).isEmpty():
        active_centers = stage(_find_incident_star_centers(links, non_star_nodes))
        converged.append(links.join(active_centers, "high", "left_anti"))
        active_links = links.join(active_centers, "high", "left_semi")
        links = checkpoint(
            _link_within_partitions(_small_star(stage(_large_star(active_links))))
        )
    stars = union_all([*converged, links])
    return stars.select(col("low").alias("node"), col("high").alias("component"))


def _link_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with links from a node (``low``) to its local root (``high``).

    The local root is the highest node reachable through the edges held in memory together.
    """

    def link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_IN_MEMORY)):
            endpoints = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, positions = np.unique(np.concatenate(endpoints), return_inverse=True)
            left, right = np.split(positions, 2)
            root = np.arange(len(nodes))
            while not np.array_equal(left, right):
                np.maximum.at(root, np.minimum(left, right), np.maximum(left, right))
                while not np.array_equal(root, root[root]):
                    root = root[root]
                left, right = root[left], root[right]
            is_non_root = nodes != nodes[root]
            yield pa.record_batch(
                {"low": nodes[is_non_root], "high": nodes[root][is_non_root]}
            )

    return edges.mapInArrow(link_to_roots, "low bigint, high bigint")


def _find_non_star_nodes(links: DataFrame) -> DataFrame:
    """Return the ``low`` endpoints with degree above 1, which cannot occur in disjoint stars."""
    stats = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.max("neighbour").alias("highest"))
    )
    return stats.filter((col("degree") > 1) & (col("highest") > col("node"))).select(
        "node"
    )


def _find_incident_star_centers(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct ``high`` endpoints of the links incident to ``nodes``."""
    incident = _symmetrize_edges(links).join(nodes, "node", "left_semi")
    return incident.select(greatest("node", "neighbour").alias("high")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's lower neighbours to the highest of that node and its neighbours."""
    max_neighbours = links.groupBy("low").agg(F.max("high")).toDF("high", "highest")
    joined = join_lookup(links, max_neighbours, "high", "left")
    return joined.select("low", coalesce("highest", "high").alias("high")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its higher neighbours to the highest of them."""
    max_neighbours = links.groupBy("low").agg(F.max("high").alias("highest"))
    low = when(col("high") == col("highest"), col("low")).otherwise(col("high"))
    return (
        join_lookup(links, max_neighbours, "low")
        .select(low, "highest")
        .toDF("low", "high")
        .distinct()
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return (
        links.select("low", "high")
        .union(links.select("high", "low"))
        .toDF("node", "neighbour")
    )
