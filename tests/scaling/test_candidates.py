"""Check that candidate ranking keeps disk usage low."""

import time
from pathlib import Path

from pyspark.sql import functions as F
from starmill.storage.scratch import materialize
from tests.support import table


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    materialized_df = materialize(
        spark.range(1_000).groupBy((F.col("id") % 7).alias("rest")).count()
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before and spark.conf.getAll == conf_before
    assert len(materialized_df.collect()) == 7
