"""Score propagation over a bipartite graph by iterative averaging."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lit

from tillscope.operators.partitioning import estimate_num_partitions, allow_skew_split
from tillscope.scratch import materialize, stored_step

# Maximum number of hub scores to broadcast; each takes under 100 bytes.
MAX_BROADCAST_HUBS = 500_000

# Takes hub scores and returns the links, each with the mean score of its node's hubs.
_LinkScorer = Callable[[DataFrame], DataFrame]


@stored_step
def propagate_scores(
    links: DataFrame,
    seeds: DataFrame,
    iterations: int,
    start: float,
    max_broadcast_hubs: int = MAX_BROADCAST_HUBS,
) -> DataFrame:
    """Return ``node, is_seed, score`` for every node in the distinct ``links`` (``node``, ``hub``).

    Nodes in ``seeds`` (``node``, ``score``) keep their score and the others are initialized to
    ``start``. Each iteration sets every hub to the mean score of its nodes, then every non-seed
    node to the mean score of its hubs.

    The seeds' contribution to a hub is constant, so it is summed once and only non-seed links are
    iterated over. Hub scores are materialized after each iteration.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    graph = materialize(links.join(allow_skew_split(seeds), "node", "left"))
    non_seed_links = graph.where(col("score").isNull()).select("node", "hub")
    hubs = materialize(
        graph.groupBy("hub").agg(
            count("*").alias("degree"),
            F.sum("score").alias("seed_sum"),
            avg(coalesce("score", lit(start))).alias("score"),
        )
    )
    seed_sums = hubs.select("hub", "degree", col("seed_sum").alias("score"))

    hub_scores = hubs.select("hub", "score")
    strategy = (
        _broadcast_scorer if hubs.count() <= max_broadcast_hubs else _shuffle_scorer
    )
    with strategy(non_seed_links) as score_links:
        for _ in range(iterations - 1):
            hub_scores = materialize(
                score_links(hub_scores)
                .unionByName(seed_sums, allowMissingColumns=True)
                .groupBy("hub")
                .agg((F.sum("score") / F.max("degree")).alias("score"))
            )

    linked_seeds = (
        graph.where(col("score").isNotNull()).select("node", "score").distinct()
    )
    return (
        linked_seeds.withColumn("is_seed", lit(True))
        .unionByName(
            _compute_node_scores(non_seed_links, hub_scores).withColumn(
                "is_seed", lit(False)
            )
        )
        .select("node", "is_seed", "score")
    )


def _compute_node_scores(links: DataFrame, hub_scores: DataFrame) -> DataFrame:
    return (
        links.join(hub_scores, "hub").groupBy("node").agg(avg("score").alias("score"))
    )


@contextmanager
def _broadcast_scorer(links: DataFrame) -> Iterator[_LinkScorer]:
    """Yield a broadcast-join scorer for few hubs. Links are shuffled by node once and cached.

    No node has more links than there are hubs, so the hub limit also bounds the window size.
    """
    partitioned_links = links.repartition(estimate_num_partitions(links), "node")
    cached_links = partitioned_links.sortWithinPartitions("node").persist()
    node_mean = avg("score").over(Window.partitionBy("node"))
    try:
        yield lambda hubs: cached_links.join(broadcast(hubs), "hub").withColumn(
            "score", node_mean
        )
    finally:
        cached_links.unpersist()


@contextmanager
def _shuffle_scorer(links: DataFrame) -> Iterator[_LinkScorer]:
    """Yield a scorer for any number of hubs: two joins per iteration, with AQE handling skew."""
    yield lambda hubs: links.join(
        allow_skew_split(_compute_node_scores(links, hubs)), "node"
    )
