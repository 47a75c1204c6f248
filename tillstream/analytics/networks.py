"""Fraud analytics on the card-merchant graph, without generating all pairs of cards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillstream.functions.moments import month_number
from tillstream.functions.text import non_empty
from tillstream.operators.components import connected_components
from tillstream.operators.filters import keep_fraud
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import join_lookup
from tillstream.schema import CARD_KEYS, FRAUD
from tillstream.sources.tables import load_transactions

EDGES_PER_SHARD = 100_000
_STEPS_PER_TABLE = 5
_NODE_TYPES = ("card", "merchant")


def find_rings(transactions: DataFrame) -> DataFrame:
    """Assign each defrauded card to a fraud ring, identified by the ring's minimum card key.

    Cards are linked by fraud at the same merchant in the same month. Linking each card to its
    group's minimum card key connects the whole group with only one edge per card.
    """
    fraud_txns = with_parsed(
        keep_fraud(transactions).filter(non_empty(*CARD_KEYS, "merchant_name")),
        "txn_date",
    )
    group_keys = ["merchant_name", "month"]
    fraud_events = fraud_txns.filter(col("txn_date").isNotNull()).select(
        struct(*CARD_KEYS).alias("node"),
        "merchant_name",
        month_number(col("txn_date")).alias("month"),
    )
    distinct_events = materialize(fraud_events.distinct(), "abuses")
    hubs = distinct_events.groupBy(*group_keys).agg(F.min("node").alias("hub"))
    edges = join_lookup(distinct_events, hubs, group_keys).select(
        col("node").alias("a"), col("hub").alias("b")
    )
    members = materialize(connected_components(edges), "ring-members")

    merchants = (
        distinct_events.join(members, "node")
        .select("component", "merchant_name")
        .distinct()
    )
    rings = (
        members.unionByName(merchants, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("node").alias("least"),
            count("node").alias("ring_cards"),
            count("merchant_name").alias("ring_merchants"),
        )
    )
    return join_lookup(members, rings, ["component"]).select(
        "node.*",
        col("least.user_id").alias("ring_user_id"),
        col("least.card").alias("ring_card"),
        "ring_cards",
        "ring_merchants",
    )


def _assign_node_ids(links: DataFrame, *key_cols: str) -> DataFrame:
    """Build one node per distinct key, materialized immediately so task retries cannot change the IDs."""
    nodes = links.groupBy(*key_cols).agg(
        count("*").alias("degree"), bool_or("has_fraud").alias("has_fraud")
    )
    return materialize(nodes.withColumn("id", monotonically_increasing_id()), "nodes")


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, step: int, restart: float, edges_per_shard: int
) -> DataFrame:
    """Propagate scores one step to the opposite side of the bipartite graph.

    The join is salted to handle skew: a node's edges are sharded according to its degree and its
    score is replicated to each shard, so even a merchant with a third of all edges is spread
    across enough tasks.
    """
    src_type = _NODE_TYPES[step % 2]
    dst_type = _NODE_TYPES[1 - step % 2]

    def get_shard_count(degree: Column) -> Column:
        return ceil(degree / edges_per_shard)

    sharded_edges = edges.select(
        col(f"{src_type}.id").alias("id"),
        pmod(
            xxhash64(f"{dst_type}.id"), get_shard_count(col(f"{src_type}.degree"))
        ).alias("shard"),
        *(
            col(f"{dst_type}.{field}").alias(f"to_{field}")
            for field in ("id", "degree", "base")
        ),
    )
    contributions = scores.select(
        "id",
        explode(sequence(lit(0), get_shard_count(col("degree")) - 1)).alias("shard"),
        *((col(name) / col("degree")).alias(name) for name in ("score", "next_score")),
    )
    score_aggs = [
        (restart * col("to_base") + (1 - restart) * F.sum(name)).alias(name)
        for name in ("score", "next_score")
    ]
    dst_scores = (
        sharded_edges.join(contributions, ["id", "shard"])
        .groupBy("to_id", "to_degree", "to_base")
        .agg(*score_aggs)
    )
    return dst_scores.select(
        col("to_id").alias("id"),
        col("to_degree").alias("degree"),
        "score",
        "next_score",
    )


def spread_risk(
    transactions: DataFrame,
    steps: int = 10,
    restart: float = 0.15,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Score every card and merchant with personalised PageRank seeded from the defrauded cards.

    The graph is bipartite, so one side's scores at two consecutive steps determine the other
    side's scores one step after each. Each join therefore traverses the edges in one direction
    instead of both.
    """
    if steps < 1:
        raise ValueError("risk needs at least one step to spread")
    valid_txns = transactions.filter(non_empty(*CARD_KEYS, "merchant_name"))
    has_fraud = bool_or(col("is_fraud").eqNullSafe(FRAUD)).alias("has_fraud")
    links = materialize(
        valid_txns.groupBy(*CARD_KEYS, "merchant_name").agg(has_fraud), "links"
    )
    cards = _assign_node_ids(links, *CARD_KEYS)
    merchants = _assign_node_ids(links, "merchant_name")
    seed_score = col("has_fraud").cast("double") / max(
        cards.filter("has_fraud").count(), 1
    )

    card_nodes = cards.select(
        *CARD_KEYS, struct("id", "degree", seed_score.alias("base")).alias("card_end")
    )
    merchant_struct = struct("id", "degree", lit(0.0).alias("base")).alias(
        "merchant_end"
    )
    endpoints = links.join(card_nodes, list(CARD_KEYS)).join(
        merchants.select("merchant_name", merchant_struct), "merchant_name"
    )
    edges = materialize(
        endpoints.select("card_end", "merchant_end").toDF(*_NODE_TYPES), "edges"
    )

    scores = cards.select(
        "id",
        "degree",
        seed_score.alias("score"),
        (restart * seed_score).alias("next_score"),
    )
    for step in range(steps - 1):
        scores = _propagate_scores(scores, edges, step, restart, edges_per_shard)
        if (steps - 2 - step) % _STEPS_PER_TABLE == 0:
            scores = materialize(scores, "scores")
    final_scores = {
        _NODE_TYPES[(steps - 1) % 2]: scores.select(
            "id", col("next_score").alias("score")
        ),
        _NODE_TYPES[steps % 2]: _propagate_scores(
            scores, edges, steps - 1, restart, edges_per_shard
        ).select("id", "score"),
    }

    def join_scores(
        node_type: str, nodes: DataFrame, name_col: str, card: Column
    ) -> DataFrame:
        key_cols = [
            lit(node_type).alias("node_kind"),
            col(name_col).alias("node_name"),
            card.alias("card"),
        ]
        return nodes.join(final_scores[node_type], "id").select(
            *key_cols, "degree", "score"
        )

    card_scores = join_scores("card", cards, "user_id", col("card"))
    return card_scores.union(
        join_scores("merchant", merchants, "merchant_name", lit(""))
    )


def fraud_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fraud rings among the source table's defrauded cards."""
    return find_rings(load_transactions(spark, sf_dir))


def fraud_risk_propagation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the source table's cards and merchants by graph proximity to known fraud."""
    return spread_risk(load_transactions(spark, sf_dir))
