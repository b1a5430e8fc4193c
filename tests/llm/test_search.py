import math
import random

import pytest
from pyspark.sql import functions as F

from starmill.llm import queries
from starmill.llm.search import MAX_SCORE, TilingConfig, quantize, search_top_k
from starmill.llm.tables import read_table
from tests.llm.support import with_conflicting_columns
from tests.support import get_data_dir

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def clamped_dot_product(left, right):
    return max(-MAX_SCORE, min(MAX_SCORE, sum(a * b for a, b in zip(left, right))))


def search_brute_force(rows, query_stride, k):
    results = []
    for query_index, (query_id, query) in enumerate(rows):
        if query_id % query_stride == 0:
            scored = sorted(
                (-clamped_dot_product(query, vector), vec_id)
                for candidate_index, (vec_id, vector) in enumerate(rows)
                if candidate_index != query_index
            )
            results += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
            ]
    return sorted(results)


@pytest.mark.parametrize("magnitude", [1, 10**5, 10**9, 10**12])
def test_tiled_search_with_tree_merge_matches_brute_force(cluster, magnitude):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-magnitude, magnitude) for _ in range(4)])
        for n in range(-20, 80)
    ]
    rows += [(n, [magnitude] * 4) for n in range(80, 130)]
    rows += [rows[0], (5, [1, 0, 0, 1]), (200, [1]), (205, [])]
    df = cluster.createDataFrame(
        [*rows, (None, [9]), (210, None), (215, [1, None])], VECTOR_SCHEMA
    )
    df = with_conflicting_columns(df)
    tiling = TilingConfig(block_values=80, tile_queries=4, tile_candidates=9, fan_in=2)
    top_k_df = search_top_k(
        df.filter("vec_id % 5 = 0"), df, 7, skip_own_row=True, tiling=tiling
    )
    assert sorted(map(tuple, top_k_df.collect())) == search_brute_force(rows, 5, 7)


def test_external_query_returns_all_candidates_when_fewer_than_k(spark):
    query_df = spark.createDataFrame([(1, [1, 2])], VECTOR_SCHEMA)
    candidates_df = spark.createDataFrame([(1, [1, 2]), (2, [-1, 0])], VECTOR_SCHEMA)
    assert sorted(search_top_k(query_df, candidates_df, 5).collect()) == [
        (1, 1, 1, 5),
        (1, 2, 2, -1),
    ]
    assert search_top_k(query_df, candidates_df.limit(0), 5).isEmpty()
    assert search_top_k(query_df.limit(0), candidates_df, 5).isEmpty()


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None, []]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    quantized = [row[0] for row in df.select(quantize(F.col("v"), 64)).collect()]
    assert quantized == [[32, -1], None, None, None, None, []]


def test_report_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    embeddings = read_table(spark, data_dir, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in embeddings
    ]
    report_df = queries.nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, report_df.collect())) == search_brute_force(rows, 20, 20)
