"""Model tests covering holdout accuracy, data leakage and edge cases."""

from collections import defaultdict

import numpy as np
import pytest

from starmill.features.queries import user_features
from starmill.models import queries
from starmill.schemas import GENRES
from starmill.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    DAY,
    assert_rows_equal,
    get_data_dir,
    run_sql,
    collect_tuples,
    write_data_dir,
)


@pytest.fixture(scope="module")
def sample():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def sample_ratings(sample):
    query = "FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"
    return collect_tuples(run_sql(sample, query))


def get_valid_examples(ratings):
    return {
        (u, m, ts, r)
        for u, m, r, ts in ratings
        if None not in (u, m, r, ts) and 0.5 <= r <= 5
    }


def is_like(rating):
    return rating is not None and 4 <= rating <= 5


def parse_genre_labels(genres):
    return set((genres or "").split("|")) & set(GENRES)


def group_recommendations_by_user(recommendations):
    recs_by_user = defaultdict(list)
    for user, rank, movie, score in sorted(collect_tuples(recommendations)):
        recs_by_user[user].append((movie, score))
        assert rank == len(recs_by_user[user]) and np.isfinite(score)
        assert rank == 1 or score <= recs_by_user[user][-2][1]
    return {user: {movie for movie, _ in recs} for user, recs in recs_by_user.items()}


def test_genre_effects_match_numpy_ridge_regression(cluster, tmp_path):
    tables = generate_edge_case_tables()
    labels = {
        movie: parse_genre_labels(genres) for movie, _, genres in tables["movies"]
    }
    examples = [
        (m, r)
        for _, m, r, _ in tables["ratings"]
        if m in labels and r and 0.5 <= r <= 5
    ]
    design = np.array(
        [[*(label in labels[movie] for label in GENRES), 1] for movie, _ in examples]
    )
    penalties = np.eye(20)[:19]
    targets = [rating for _, rating in examples] + [0] * 19
    expected = np.linalg.lstsq(np.vstack([design, penalties]), targets)[0]

    assert_rows_equal(
        queries.genre_rating_effects(cluster, write_data_dir(tmp_path, **tables)),
        list(
            zip([*GENRES, "intercept"], design.sum(axis=0).tolist(), expected.tolist())
        ),
    )


def validate_and_count_segments(spark, data_dir):
    """Validate cluster assignments, centroid distances and inertia, then return segment sizes."""
    features = sorted(collect_tuples(user_features(spark, data_dir).dropna()))
    users, segments, distances = zip(
        *sorted(collect_tuples(queries.user_segments(spark, data_dir)))
    )
    assert list(users) == [row[0] for row in features]

    points, segments = np.array([row[1:] for row in features], dtype=float), np.array(
        segments
    )
    points[:, 2] = np.log1p(points[:, 2])
    has_variance = np.ptp(points, axis=0) > 0
    points = np.where(has_variance, points - points.mean(axis=0), 0) / np.where(
        has_variance, points.std(0), 1
    )
    centroids = np.array(
        [points[segments == s].mean(axis=0) for s in range(segments.max() + 1)]
    )
    centroid_dists = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_dists[np.arange(len(points)), segments], abs=1e-9
    )
    assert np.mean(centroid_dists.argmin(axis=1) == segments) >= 0.95
    assert np.square(distances).sum() <= 0.45 * np.square(points).sum() + 1e-9
    return np.bincount(segments).tolist()


def test_users_cluster_into_eight_compact_segments(spark, sample):
    sizes = validate_and_count_segments(spark, sample)
    assert len(sizes) == 8 and sizes == sorted(sizes, reverse=True)


@pytest.mark.parametrize("others", [0, 2, 7])
def test_segments_of_mostly_identical_users(spark, tmp_path, others):
    ratings = [(user, 1, 3.0, 0) for user in range(300)]
    ratings += [(1_000 + i, 1, 3.0, 10**i * DAY) for i in range(others)]
    data_dir = write_data_dir(tmp_path, ratings=ratings)
    assert validate_and_count_segments(spark, data_dir) == [300] + [1] * others


def test_single_user_produces_one_segment(spark, tmp_path):
    assert validate_and_count_segments(
        spark, write_data_dir(tmp_path, ratings=[(1, 1, 3.0, 0)])
    ) == [1]
