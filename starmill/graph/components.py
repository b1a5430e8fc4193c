"""Connected components of the rating graph, computed by randomized contraction.

Each step merges nodes that select the same representative and keeps only the edges between
different groups. Reseeding the selection hash shrinks the graph by a constant factor per step, so
even a long path takes a logarithmic number of steps (Bögeholz, Brand and Todor, 2020).
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.graph.bipartite import to_nodes
from starmill.operators.joins import lookup_join
from starmill.schemas import MOVIE, USER
from starmill.storage.scratch import materialize, release

logger = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its component's minimum movie id, user count and movie count."""
    edges = materialize(edges)
    # Users only connect movies, so contract each into an adjacent movie to get a movie-only graph.
    users = materialize(edges.groupBy("user_id").agg(F.min("movie_id").alias("root")))
    movies = edges.select("movie_id", F.col("movie_id").alias("root")).distinct()
    movie_edges = _deduplicate_edges(
        lookup_join(edges, users, "user_id"), "movie_id", "root"
    )
    roots = find_component_roots(movie_edges)
    nodes = materialize(
        _remap_roots(to_nodes(users, USER).union(to_nodes(movies, MOVIE)), roots)
    )

    is_movie = F.col("entity") == MOVIE.name
    components = nodes.groupBy("root").agg(
        F.min(F.when(is_movie, F.col("entity_id"))).alias("component_id"),
        F.count_if(~is_movie).alias("n_users"),
        F.count_if(is_movie).alias("n_movies"),
    )
    return lookup_join(nodes, components, "root").drop("root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to a ``root`` that uniquely identifies its component.

    ``edges`` must be a materialized table of 64-bit node ids ``a`` and ``b``, without self-loops.
    """
    contractions = []
    while not edges.isEmpty():
        logger.info("Contraction step %d", len(contractions) + 1)
        representatives = _select_representatives(edges, seed=len(contractions))
        contractions.append(representatives)
        remapped = edges
        for endpoint in ("a", "b"):
            remapped = lookup_join(
                remapped,
                representatives.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                keys_from=edges,
            )
        previous_edges = edges
        edges = _deduplicate_edges(remapped, "new_a", "new_b")
        if len(contractions) > 1:
            release(previous_edges)

    roots = contractions.pop() if contractions else edges.toDF("node", "root")
    for representatives in reversed(contractions):
        previous_edges = roots
        roots = materialize(_remap_roots(representatives, roots))
        release(previous_edges, representatives)
    return roots


def _deduplicate_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    return materialize(
        edges.select(*endpoints).filter(F.col("a") != F.col("b")).distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to itself or a neighbour, by highest log2 degree bucket and then by hash."""
    directed = edges.toDF("node", "root").union(edges.select("b", "a"))
    weights = directed.groupBy("root").agg(
        F.floor(F.log2(F.count("*"))).alias("weight")
    )
    candidates = lookup_join(directed, weights, "root").unionByName(
        weights.withColumn("node", F.col("root"))
    )
    priority = F.shiftleft("weight", 56) + F.shiftrightunsigned(
        F.xxhash64("root", F.lit(seed)), 8
    )
    return materialize(
        candidates.groupBy("node").agg(F.max_by("root", priority).alias("root"))
    )


def _remap_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Remap each ``root`` through ``roots``, leaving unmatched values unchanged."""
    joined = lookup_join(nodes, roots.toDF("root", "next_root"), "root")
    return joined.withColumn("root", F.coalesce("next_root", "root")).select(
        *nodes.columns
    )
