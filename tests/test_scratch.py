"""Tests for shuffle file cleanup between materialized pipeline steps."""

from pathlib import Path

from pyspark import SparkFiles

from tests.support import rows
from tillroll.storage.scratch import spool, spool_with_cleanup


def test_shuffle_files_are_cleaned_up_between_steps(spark):
    def list_shuffle_files():
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*")
        )

    def run_step_and_list_new_files():
        files_before = list_shuffle_files()
        spooled_dfs.append(spool(spark.range(1_000).repartition(4, "id")))
        return list_shuffle_files() - files_before

    def run_pipeline():
        assert not run_step_and_list_new_files()
        return spooled_dfs[-1].selectExpr("sum(id) AS total")

    spooled_dfs = []
    assert run_step_and_list_new_files()
    assert rows(spool_with_cleanup(spark, run_pipeline)) == [(499_500,)]
