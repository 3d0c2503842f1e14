"""Tests that shuffle files are cleaned up after each job step."""

import time
from pathlib import Path

from exospark.plans.outputs import RunFolder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_step_shuffle_files_are_removed_before_job_ends(spark, tmp_path):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with RunFolder(spark, str(tmp_path)) as run:
        repartitioned_df = run.table(
            "dealt", lambda: spark.range(1000).repartition(3, "id")
        )
        deadline = time.monotonic() + 10
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - existing_files
        assert sorted(row.id for row in repartitioned_df.collect()) == list(range(1000))
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
