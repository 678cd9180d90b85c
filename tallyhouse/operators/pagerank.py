"""Weighted PageRank on a graph whose nodes are 64-bit ids."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    nvl2,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.sizing import limit_task_size
from tallyhouse.workspace import checkpoint, stage

# Nodes with a higher out-degree have their edges sharded across several tasks.
EDGES_PER_SHARD = 100_000
# Smaller tasks would use less memory, but each task shuffles a sum per target in every iteration.
ROUTES_PER_TASK = 3_000_000
_STEPS_PER_CHECKPOINT = 2


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each ``node``'s ``score`` after a fixed number of iterations from uniform scores.

    ``edges_df`` has one row per ``source`` and ``target``, with a ``weight``. A node distributes a
    ``damping`` fraction of its score over its outgoing edges in proportion to their weight. The
    remainder, including the score of dangling nodes, is distributed uniformly, so scores sum to 1.

    The uniform share is routed through a synthetic *teleport node*. Each iteration is then a single
    join and aggregation that needs no global total, and only scores are shuffled: the transitions
    are partitioned once and cached.
    """
    teleport_id = next(
        node_id
        for node_id in count(-(2**63))
        if nodes_df.filter(col("node") == node_id).isEmpty()
    )
    with limit_task_size(edges_df):
        transitions_df = stage(
            _build_transitions(nodes_df, edges_df, damping, teleport_id)
        )
    to_teleport_df = transitions_df.filter(col("target") == teleport_id).select(
        "target", "shards", lit(1.0)
    )
    scores_df = to_teleport_df.distinct().toDF("node", "shards", "score")

    shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    new_score = F.sum(col("score") * col("fraction")).alias("score")
    num_partitions = max(
        transitions_df.rdd.getNumPartitions(),
        math.ceil(transitions_df.count() / ROUTES_PER_TASK),
    )
    partitioned_df = transitions_df.repartition(num_partitions, "node", "shard")
    partitioned_df = partitioned_df.sortWithinPartitions("node", "shard").persist()
    try:
        # The teleport node starts with a score of 1, so iteration 0 yields uniform scores.
        for iteration in range(iterations + 1):
            replicated_scores_df = scores_df.select("node", shard, "score")
            contributions_df = partitioned_df.join(
                replicated_scores_df.hint("merge"), ["node", "shard"]
            )
            scores_df = contributions_df.groupBy(
                col("target").alias("node"), "shards"
            ).agg(new_score)
            if (iterations - iteration) % _STEPS_PER_CHECKPOINT == 0:
                scores_df = checkpoint(scores_df)
    finally:
        partitioned_df.unpersist()
    return scores_df.filter(col("node") != teleport_id).drop("shards")


def _build_transitions(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float, teleport_id: int
) -> DataFrame:
    """Compute the ``fraction`` of a ``node``'s score sent to each ``target`` per iteration.

    Each transition belongs to one ``shard`` of its source node and holds its target's shard count
    in ``shards``.
    """
    outgoing_df = edges_df.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        ceil(F.count("*") / EDGES_PER_SHARD).alias("shards"),
    )
    node_stats_df = stage(nodes_df.join(outgoing_df, "node", "left"))
    num_nodes = max(node_stats_df.count(), 1)
    teleport_shards = lit(math.ceil(num_nodes / EDGES_PER_SHARD))

    fraction = (damping * col("weight") / col("out_weight")).alias("fraction")
    enriched_edges_df = edges_df.withColumnRenamed("source", "node").join(
        node_stats_df, "node"
    )
    from_teleport_df = node_stats_df.select(
        lit(teleport_id), teleport_shards, "node", lit(1 / num_nodes)
    )
    to_nodes_df = (
        enriched_edges_df.select("node", "shards", "target", fraction)
        .union(from_teleport_df)
        .select(
            "node",
            pmod(xxhash64("target"), "shards").alias("shard"),
            "target",
            "fraction",
        )
        .join(node_stats_df.select(col("node").alias("target"), "shards"), "target")
    )
    # Credit the teleport node one iteration early with the share that each target won't propagate.
    teleport_fraction = col("fraction") * nvl2("shards", lit(1 - damping), lit(1.0))
    to_teleport_df = to_nodes_df.groupBy("node", "shard").agg(
        F.sum(teleport_fraction).alias("fraction")
    )
    return to_nodes_df.unionByName(
        to_teleport_df.withColumns(
            {"target": lit(teleport_id), "shards": teleport_shards}
        )
    )
