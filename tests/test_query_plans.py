"""Query plan regression tests that guard the scalability of the core jobs."""

import re

import pytest

from starmill import registry
from tests.support import get_data_dir, get_final_plan, get_physical_plan


@pytest.fixture
def plan_of(spark):
    return lambda name: get_physical_plan(
        registry.jobs()[name](spark, get_data_dir("sf0.001"))
    )


@pytest.fixture
def final_plan_of(spark):
    """Return a function that gets a job's executed plan, where a reused shuffle is one line."""

    def get_executed_plan(name):
        result = registry.jobs()[name](spark, get_data_dir("sf0.001"))
        result.collect()
        return get_final_plan(result)

    return get_executed_plan


@pytest.mark.parametrize("name", ["user_features", "movie_features"])
def test_feature_table_shuffles_once_after_partial_aggregation(final_plan_of, name):
    plan = final_plan_of(name)
    _, pre_shuffle_plan = plan.split("- Exchange hashpartitioning")
    assert "partial_avg" in pre_shuffle_plan
    assert not any(
        node in plan for node in ("Python", "NestedLoop", "Cartesian", "Window")
    )


@pytest.mark.parametrize("name", ["user_features", "rating_histogram"])
def test_global_aggregate_avoids_second_scan(final_plan_of, name):
    assert len(set(re.findall(r"FileScan parquet \[.*?\]", final_plan_of(name)))) == 1


def test_row_count_reads_only_id_column(plan_of):
    assert "ReadSchema: struct<user_id:bigint>" in plan_of("user_activity")


def test_id_filter_is_pushed_down(plan_of):
    plan = plan_of("filter_by_entity")
    assert "EqualTo(user_id,3)" in plan and "EqualTo(movie_id,1)" in plan


def test_loading_flags_prunes_unused_columns(plan_of):
    assert "title" not in plan_of("offline_load_movies")


@pytest.mark.parametrize(
    "name", ["distinct_entities", "approx_heavy_hitters", "popularity_deciles"]
)
def test_users_and_movies_share_one_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1
