"""Graph algorithms that traverse paths of any length in a logarithmic number of passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import union_all
from quayside.operators.joins import join_skewed
from quayside.operators.union_find import link_to_least
from quayside.storage.scratch import materialize

_JUMPS_PER_PASS = 8


def connected_components(edges: DataFrame, *, jvm_only: bool = False) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with ``component``, its smallest reachable node.

    Nodes with only self-loops are omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min
    aggregation and a join, so a node's neighbours are never collected in a single task.
    Before each pass, every task compresses the paths within its own partition of the edges. That
    step runs in Python; ``jvm_only`` skips it, at the cost of more passes over long chains.
    """
    a = F.col("a")
    b = F.col("b")
    min_node = F.col("least")
    edges = edges.where(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    )
    while True:
        edges = edges.distinct()
        edges = materialize(
            edges if jvm_only else edges.mapInArrow(link_to_least, edges.schema)
        )
        reversed_edges = edges.select(b.alias("a"), a.alias("b"))
        nodes = materialize(
            edges.unionByName(reversed_edges)
            .groupBy("a")
            .agg(F.min(F.least(a, b)).alias("least"), F.count("*").alias("degree"))
        )
        if nodes.where((min_node < a) & (F.col("degree") > 1)).isEmpty():
            return nodes.select(a.alias("node"), min_node.alias("component"))
        large_star = join_skewed(reversed_edges, nodes, "a").select(
            b.alias("a"), min_node.alias("b")
        )
        min_neighbours = large_star.groupBy("a").agg(F.min(b).alias("least"))
        edges = (
            join_skewed(large_star, min_neighbours, "a")
            .select(F.explode(F.array(a, b)).alias("a"), min_node.alias("b"))
            .where(a != b)
        )


def walk_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``start``, with its distance in ``hops``.

    ``edges`` maps each ``node`` to at most one ``target``. Chains may merge or contain cycles.
    This uses pointer jumping: each pass multiplies the distance covered and the jump length by
    eight, and only unfinished walks continue to the next pass.
    """
    walks = start_nodes.select(
        "start", F.col("start").alias("node"), F.lit(0).alias("hops")
    )
    jumps = edges.select("node", "target")
    jump_length = 1
    pass_results = []
    while True:
        jump_table = _expand_jumps(jumps.dropna())
        path_nodes = F.array("node", *jump_table.columns[1:-1])
        walks = materialize(
            join_skewed(walks, jump_table, "node")
            .select("start", "hops", F.posexplode(path_nodes).alias("n_jumps", "node"))
            .dropna(subset="node")
            .groupBy("start", "node")
            .agg(F.min(F.col("hops") + F.col("n_jumps") * jump_length).alias("hops"))
        )
        pass_results.append(walks)
        jump_length *= _JUMPS_PER_PASS
        unfinished = walks.where(F.col("hops") == jump_length - 1).select("start")
        if unfinished.isEmpty():
            return union_all(pass_results).distinct()
        # Prune nodes on finished walks: everything reachable from them is less than one jump away.
        finished = (
            join_skewed(walks, unfinished, "start", "left_anti")
            .select("node")
            .distinct()
        )
        jumps = jump_table.select("node", jump_table.columns[-1]).join(
            finished, "node", "left_anti"
        )
        walks = join_skewed(walks, unfinished, "start", "left_semi")


def _expand_jumps(jumps: DataFrame) -> DataFrame:
    """Return each ``node`` and its successors after 1, 2, ... jumps; null once its chain ends."""
    jump_table, n_jumps = jumps.toDF("node", "after_1"), 1
    while n_jumps < _JUMPS_PER_PASS:
        next_jumps = jump_table.toDF(
            *(f"after_{n_jumps + i}" for i in range(n_jumps + 1))
        )
        jump_table = materialize(
            join_skewed(jump_table, next_jumps, f"after_{n_jumps}")
        )
        n_jumps *= 2
    return jump_table
