"""The k-core of the rating graph, in which every node has enough ratings for its features."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.graph.bipartite import to_nodes, opposite_side
from starmill.operators.entities import entity_row_counts
from starmill.operators.joins import lookup_join
from starmill.operators.tables import union_all, upsert
from starmill.schemas import ENTITIES, Entity
from starmill.storage.scratch import materialize, release

logger = logging.getLogger(__name__)

NODE_KEY = ["entity", "entity_id"]
EDGE_PRUNE_THRESHOLD = 0.25


def find_k_core(edges: DataFrame, min_degree: int = 10) -> DataFrame:
    """Return the nodes of the maximal subgraph in which every degree is at least ``min_degree``.

    In each step, only newly removed nodes message their neighbours, and only changed degrees are
    written. Once a quarter of the edges have been removed, the rest are materialized again.
    """
    edges = materialize(edges)
    full_degrees = degrees = materialize(entity_row_counts(edges))
    while True:
        updates, converged = _peel(edges, degrees, min_degree)
        current_degrees = upsert([degrees, updates.select(*NODE_KEY, "n")], NODE_KEY)
        core = materialize(current_degrees.filter(F.col("n") >= min_degree))
        if converged:
            release(edges, updates)
            return core.toDF(*NODE_KEY, "core_degree").join(
                full_degrees.toDF(*NODE_KEY, "full_degree"), NODE_KEY
            )
        stale_tables = [
            edges,
            updates,
            core,
            *([] if degrees is full_degrees else [degrees]),
        ]
        for side in ENTITIES:
            edges = _get_incident_edges(core, side, edges)
        edges = materialize(edges)
        degrees = materialize(entity_row_counts(edges))
        release(*stale_tables)


def _peel(
    edges: DataFrame, degrees: DataFrame, min_degree: int
) -> tuple[DataFrame, bool]:
    """Remove low-degree nodes iteratively; return the changed degrees and a convergence flag."""
    edges_until_prune = EDGE_PRUNE_THRESHOLD * edges.count()
    removed, updates = degrees.filter(F.col("n") < min_degree), degrees.limit(0)
    is_newly_removed = F.col("n").between(min_degree - F.col("lost"), min_degree - 1)
    while True:
        neighbours = union_all(
            to_nodes(
                _get_incident_edges(removed, side, edges).drop(side.id_column),
                opposite_side(side),
            )
            for side in ENTITIES
        )
        decrements = (
            neighbours.groupBy(*NODE_KEY)
            .agg(F.count("*").alias("lost"))
            .join(degrees, NODE_KEY)
        )
        total_decrement = F.zeroifnull(F.sum("lost"))
        grouped = union_all([decrements, updates.select(*NODE_KEY, "n")]).groupBy(
            *NODE_KEY
        )
        previous_updates = updates
        updates = materialize(
            grouped.agg(
                (F.min("n") - total_decrement).alias("n"), total_decrement.alias("lost")
            )
        )
        release(previous_updates)

        num_messages, num_removed = updates.agg(
            total_decrement, F.count_if(is_newly_removed)
        ).head()
        logger.info(
            "A step sent %d messages, and %d nodes dropped out",
            num_messages,
            num_removed,
        )
        edges_until_prune -= num_messages
        if not num_removed or edges_until_prune <= 0:
            return updates, not num_removed
        removed = updates.filter(is_newly_removed)


def _get_incident_edges(nodes: DataFrame, side: Entity, edges: DataFrame) -> DataFrame:
    ids = nodes.filter(F.col("entity") == side.name).select(
        F.col("entity_id").alias(side.id_column)
    )
    return lookup_join(edges, ids, side.id_column, "left_semi")
