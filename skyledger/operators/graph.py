"""Graph algorithms implemented as iterative joins. Node ids may be of any orderable type, including structs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.dedup import keep_first
from skyledger.operators.frames import explode_variants, union_all
from skyledger.operators.joins import lookup, null_safe_join
from skyledger.storage.scratch import Scratch, materialize

# Iterations that read their state only once can be chained; this many run between checkpoints.
_CHECKPOINT_INTERVAL = 5


def iterate(state: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `step` until no row of the state is `active`, with no iteration limit.

    Each state is checkpointed to shared storage, so query plans stay short and losing an executor
    costs at most one iteration. Only the latest checkpoint is kept.
    """
    previous_scratch = None
    while True:
        scratch = Scratch(state.sparkSession)
        checkpoint = scratch.save(state, active=F.count_if("active"))
        if previous_scratch:
            previous_scratch.discard()
        if not checkpoint.metrics["active"]:
            return checkpoint.rows.drop("active")
        state = step(checkpoint.rows)
        previous_scratch = scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with the minimum node id in its `component`.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): the edge count never grows, and a chain of n nodes converges in
    about log n iterations. Self-loops are not allowed.
    """
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = iterate(
        edges.select(*endpoints).distinct().withColumn("active", F.lit(True)),
        _contract_edges,
    )
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = stars.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return members.unionByName(roots)


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    large_star = lookup(edges, parents, ["low"], "high").select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.col("lower").isNotNull().alias("active"),
    )
    min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_relink = F.col("low") != F.col("lowest")
    small_star = lookup(large_star, min_neighbours, ["high"], "low", "inner").select(
        F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (needs_relink | F.col("active")).alias("active"),
    )
    return small_star.groupBy("high", "low").agg(F.max("active").alias("active"))


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes` over the directed edges `(source, target)`.

    `steps` is the node's distance, and `previous` its smallest predecessor on a shortest path. The
    edges are read repeatedly, so they should be materialized.
    """
    node, distance = F.col("node"), F.col("steps")
    self_and_neighbour = explode_variants(
        {
            "node": node,
            "steps": distance,
            "previous": F.col("previous"),
            "active": F.lit(False),
        },
        {
            "node": F.col("target"),
            "steps": distance + 1,
            "previous": node,
            "active": F.lit(True),
        },
    )

    def keep_shortest_paths(paths: DataFrame) -> DataFrame:
        return keep_first(paths, ["node"], F.struct("steps", "previous"))

    def expand_frontier(visited: DataFrame) -> DataFrame:
        frontier = visited.where("active")
        for _ in range(_CHECKPOINT_INTERVAL):
            out_edges = frontier.join(
                edges, (node == F.col("source")) & F.col("active"), "left"
            )
            frontier = keep_shortest_paths(
                out_edges.select(self_and_neighbour).where(node.isNotNull())
            )
        return keep_shortest_paths(
            visited.where(~F.col("active")).unionByName(frontier)
        )

    null_node = F.lit(None).cast(start_nodes.schema["node"].dataType)
    initial_state = start_nodes.withColumns(
        {"steps": F.lit(0), "previous": null_node, "active": F.lit(True)}
    )
    return iterate(initial_state, expand_frontier)


def find_tree_roots(parent_links: DataFrame) -> DataFrame:
    """Add `root` and `depth` to every `(node, parent)` row of a forest; a root's parent is null.

    Uses pointer jumping, so a chain of n nodes takes log n iterations.
    """

    def jump_pointers(state: DataFrame) -> DataFrame:
        ancestor_state = F.struct("root", "depth", "active").alias("above")
        ancestors = state.select(F.col("node").alias("root"), ancestor_state)
        updated = lookup(
            state.where("active"), ancestors, ["root"], "node", "inner"
        ).select(
            "node",
            "parent",
            "above.root",
            (F.col("depth") + F.col("above.depth")).alias("depth"),
            "above.active",
        )
        return state.where(~F.col("active")).unionByName(updated).hint("rebalance")

    has_parent = F.col("parent").isNotNull()
    initial_cols = {
        "root": F.coalesce("parent", "node"),
        "depth": has_parent.cast("int"),
        "active": has_parent,
    }
    return iterate(
        parent_links.select("node", "parent").withColumns(initial_cols), jump_pointers
    )


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct directed edges `(source, target, weight)`.

    Returns each `node` with its `outgoing` and `incoming` weight and its `score` after exactly
    `iterations` iterations from a uniform distribution. The score of a dangling node (one without
    outgoing edges) is redistributed to all nodes.

    The uniformly distributed part of each iteration is routed through a virtual node with a null id.
    An iteration is then a single join and sum, with nothing to collect to the driver in between.
    """
    edges = materialize(edges)
    endpoints = [
        edges.select(F.col("source").alias("node"), F.col("weight").alias("outgoing")),
        edges.select(F.col("target").alias("node"), F.col("weight").alias("incoming")),
    ]
    weight_sums = [
        F.zeroifnull(F.sum(direction)).alias(direction)
        for direction in ("outgoing", "incoming")
    ]
    nodes = Scratch(edges.sparkSession).save(
        union_all(endpoints).groupBy("node").agg(*weight_sums),
        dead_ends=F.count_if(F.col("outgoing") == 0),
    )
    uniform_share = 1 / max(nodes.count, 1)
    virtual_self_weight = damping * nodes.metrics["dead_ends"] * uniform_share
    virtual_node = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).alias("node")
    )

    transitions = union_all(
        [
            _build_transition_weights(edges, nodes.rows, damping),
            nodes.rows.select(
                F.col("node").alias("target"), F.lit(uniform_share).alias("share")
            ),
            virtual_node.withColumn("share", F.lit(virtual_self_weight)),
        ]
    )
    transitions = materialize(transitions.hint("rebalance"))
    scores = nodes.rows.select("node", F.lit(uniform_share).alias("score")).unionByName(
        virtual_node.withColumn("score", F.lit(1 - damping + virtual_self_weight))
    )
    for iteration in range(1, iterations + 1):
        scores = (
            null_safe_join(scores, transitions, ["node"], "left")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.rows.join(scores, "node")


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return the `share` of its score that each `node` sends to each `target`, including the virtual node.

    The virtual node is computed one iteration ahead: it receives the teleport part of every score,
    plus what dangling nodes will redistribute from the score they receive in this iteration.
    """
    sources = nodes.select(F.col("node").alias("source"), "outgoing")
    targets = nodes.select(
        F.col("node").alias("target"), (F.col("outgoing") == 0).alias("dead_end")
    )
    share = damping * F.col("weight") / F.col("outgoing")
    edge_transitions = lookup(edges, sources, ["source"], "target").select(
        F.col("source").alias("node"), "target", share.alias("share")
    )
    dangling_transitions = lookup(
        edge_transitions, targets.where("dead_end"), ["target"], "node", "inner"
    )
    return union_all(
        [
            edge_transitions,
            dangling_transitions.groupBy("node").agg(
                (damping * F.sum("share")).alias("share")
            ),
            nodes.select("node", F.lit(1 - damping).alias("share")),
        ]
    )
