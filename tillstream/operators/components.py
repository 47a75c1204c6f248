"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillstream.plans.scratch import materialize

# Reuse each seed: a high-degree node only absorbs its neighbours if its priority is stable across iterations.
_STEPS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with a representative node of its `component`.

    Each iteration merges a node into its lowest-hash neighbour, which shrinks the graph by a
    constant factor in expectation, so even a long path converges in O(log n) iterations. Each
    iteration is materialized to shared storage, so executor loss only recomputes part of one.
    """
    mappings = []
    while True:
        leaders = materialize(
            _choose_representatives(edges, len(mappings) // _STEPS_PER_SEED), "leaders"
        )
        mappings.append(leaders)
        edges = materialize(_edges_between_leaders(edges, leaders), "contracted")
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for leaders in reversed(mappings):
        final_leaders = labels.toDF("leader", "last_leader")
        labels = leaders.join(final_leaders, "leader", "left").select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its `leader`, the lowest-hash node among itself and its neighbours."""

    def priority_key(col_name: str):
        return struct(
            xxhash64(lit(seed), col_name).alias("priority"), col(col_name).alias("node")
        )

    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    min_key = least(F.min(priority_key("b")), priority_key("a"))
    return symmetric_edges.groupBy("a").agg(min_key["node"]).toDF("node", "leader")


def _edges_between_leaders(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    relabelled = edges.join(leaders.toDF("a", "x"), "a").join(
        leaders.toDF("b", "y"), "b"
    )
    contracted = relabelled.filter(col("x") != col("y"))
    return contracted.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()
