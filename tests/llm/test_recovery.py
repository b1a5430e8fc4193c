"""Check that results are unchanged when shuffle output is lost, as after an executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from starmill.llm import queries
from starmill.llm.tables import read_table
from tests.support import assert_rows_equal, get_data_dir


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map outputs once per job, forcing Spark to rerun completed map tasks."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = set()
    spark_env = sc._jsc.sc().env()

    def drop_map_outputs():
        while not stop_event.wait(0.02):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert affected_job_ids


def chat_digests(spark, folder):
    return queries.chat_digests(read_table(spark, folder, "conversations"))


def test_shuffle_loss_reruns_completed_tasks(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    df = spark.range(100, numPartitions=2).mapInArrow(count_rows, "id long")
    with losing_shuffle_output(spark):
        df.groupBy(df.id % 7).count().groupBy("count").count().collect()
    assert rows_processed.value > 100


@pytest.mark.parametrize(
    "job",
    [
        chat_digests,
        queries.nearest_embeddings,
        queries.token_dataset,
        corpus_pipeline.run,
    ],
)
def test_shuffle_loss_does_not_change_result(spark, job):
    data_dir = get_data_dir("sf0.001")
    with losing_shuffle_output(spark):
        recovered = job(spark, data_dir).toArrow()
    assert_rows_equal(recovered, job(spark, data_dir))
