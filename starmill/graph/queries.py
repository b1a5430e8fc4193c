"""Graph jobs over the ratings table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from starmill.graph.bipartite import to_nodes, build_rating_edges
from starmill.graph.components import connected_components
from starmill.graph.core import find_k_core
from starmill.graph.walks import compute_pagerank
from starmill.schemas import MOVIE, USER
from starmill.sources.tables import read_table


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the user-movie rating graph."""
    return connected_components(
        build_rating_edges(read_table(spark, data_dir, "ratings"))
    )


def rating_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies in the k-core of the rating graph, with k = 10."""
    return find_k_core(build_rating_edges(read_table(spark, data_dir, "ratings")))
