"""PageRank centrality of movies in the graph of user-movie likes."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.graph.blocks import BlockEdges, alternate
from starmill.operators.arrays import register_pickle_by_value
from starmill.operators.entities import entity_row_counts
from starmill.schemas import MOVIE, USER
from starmill.storage.scratch import materialize, release


def compute_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each movie's ``degree`` and PageRank ``score`` after a fixed number of iterations.

    Movie scores depend only on the previous iteration's user scores, and vice versa. Each
    iteration therefore updates only one side of the graph, which halves the work.
    """
    edges = materialize(edges.select("user_id", "movie_id"))
    update_rule = _PageRankStep(1 / max(entity_row_counts(edges).count(), 1), damping)
    sides = (USER, MOVIE) if iterations % 2 else (MOVIE, USER)
    movies = alternate(edges, sides, update_rule, iterations + 1)[iterations % 2]
    release(edges)
    values = F.col("values")
    return movies.select(
        "movie_id", values[1].cast("long").alias("degree"), values[2].alias("score")
    )


class _PageRankStep(NamedTuple):
    """Computes a node's per-neighbour contribution, degree and score. Scores start uniform."""

    even_share: float
    damping: float
    width: int = 1
    needs_gram: bool = False

    def start(self, ids: np.ndarray) -> np.ndarray:
        return np.zeros((len(ids), 1))

    def sums(
        self, edges: BlockEdges, neighbour_values: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        incoming_rank = np.add.reduceat(
            neighbour_values[edges.partners, 0], edges.firsts
        )
        return [
            (
                np.arange(len(incoming_rank)),
                np.column_stack([incoming_rank, edges.counts]),
            )
        ]

    def finish(self, sums: np.ndarray, step: int, gram: np.ndarray) -> np.ndarray:
        incoming_rank, degree = sums.T
        damping = self.damping if step else 0.0
        score = (1 - damping) * self.even_share + damping * incoming_rank
        return np.column_stack([score / degree, degree, score])


register_pickle_by_value(__name__)
