"""Tests that sketch estimates stay within their documented error bounds."""

from collections import defaultdict

import pytest

from starmill.functions.sql import utc_date
from starmill.profiling import queries, sketches
from starmill.profiling.sql import ENTITY_ROW_COUNTS, MOVIE_GENRES
from starmill.sources.tables import read_tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import get_data_dir, run_sql, collect_tuples, write_data_dir


@pytest.fixture(scope="module", params=["large", "odd"])
def data_dir(request, tmp_path_factory):
    if request.param == "large":
        return get_data_dir("sf0.1")
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="module")
def exact_counts(data_dir):
    counts = defaultdict(dict)
    for entity, entity_id, n in collect_tuples(
        run_sql(data_dir, f"FROM {ENTITY_ROW_COUNTS}")
    ):
        counts[entity][entity_id] = n
    return counts


def assert_audience_estimates_close(estimates_df, data_dir):
    query = f"""
        SELECT genre, coalesce(rating_year, -1), count(*), count(DISTINCT user_id)
        FROM (SELECT *, year({utc_date("ts")}) AS rating_year FROM ratings)
        JOIN {MOVIE_GENRES} USING (movie_id) WHERE user_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY genre, ROLLUP (rating_year)"""
    exact_rows = sorted(collect_tuples(run_sql(data_dir, query)))
    for estimate, exact in zip(
        sorted(collect_tuples(estimates_df)), exact_rows, strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_genre_audience(spark, data_dir):
    assert_audience_estimates_close(
        queries.approx_genre_audience(spark, data_dir), data_dir
    )


def test_audience_sketches_merge_across_batches(spark, data_dir):
    ratings_df, movies_df = read_tables(spark, data_dir, "ratings", "movies")
    even_df, odd_df = (
        sketches.audience_sketches(
            ratings_df.filter(f"pmod(ts, 2) = {parity}"), movies_df
        )
        for parity in (0, 1)
    )
    assert_audience_estimates_close(
        sketches.estimate_distinct_raters(even_df.union(odd_df)), data_dir
    )


def test_activity_quantiles(spark, data_dir, exact_counts):
    rows = collect_tuples(queries.approx_activity_quantiles(spark, data_dir))
    assert len(rows) == 12
    for entity, permille, n_ids, estimate in rows:
        sorted_counts = sorted(exact_counts[entity].values())
        ranks = [rank for rank, n in enumerate(sorted_counts, 1) if n == estimate]
        assert n_ids == len(sorted_counts)
        assert (
            min(abs(rank - n_ids * permille / 1000) for rank in ranks)
            <= n_ids / 1000 + 1
        )


def test_heavy_hitters(spark, data_dir, exact_counts):
    rows = collect_tuples(queries.approx_heavy_hitters(spark, data_dir))
    for entity, counts in exact_counts.items():
        total = sum(counts.values())
        heavy_hitters = {row[1]: row[2:] for row in rows if row[0] == entity}
        assert heavy_hitters.keys() >= {
            key for key, n in counts.items() if n >= 0.002 * total
        }
        for key, (estimate, total_rows) in heavy_hitters.items():
            assert total_rows == total
            assert counts[key] >= 0.001 * total >= abs(estimate - counts[key])
