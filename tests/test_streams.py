"""Streaming results are unaffected by batch boundaries, arrival order, cross-batch duplicates, restarts and replays."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from exospark import cli
from exospark.queries import arrivals_sql, reads_sql
from exospark.runtime import create_local_table
from exospark.session import ROCKSDB_STATE_SETTINGS
from exospark.sources.tables import StudyTables
from exospark.streaming import monitors, upserts
from tests.comparison import assert_same_rows, rows, run_sql


def deliver_with_restart(monitor, source_path: str, input_dir):
    """Stream a table as two shuffled, overlapping files and return the monitor's result.

    Fail once after a batch is written but before it is checkpointed, so the restart replays it.
    """
    table = pq.read_table(source_path)
    order = np.random.default_rng(17).permutation(len(table))
    input_dir.mkdir()
    pq.write_table(
        table.take(order[: 2 * len(order) // 3]), input_dir / "first.parquet"
    )
    monitor.catch_up(input_dir)

    def store_then_fail(batch_df, batch_id):
        type(monitor).store(monitor, batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    pq.write_table(table.take(order[len(order) // 3 :]), input_dir / "second.parquet")
    monitor.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        monitor.catch_up(input_dir)
    del monitor.store
    return monitor.catch_up(input_dir)


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (monitors.CurrentCalls, "sample_calls", arrivals_sql.CURRENT_CALLS),
        (monitors.DailyFilterCounts, "sample_calls", arrivals_sql.DAILY_FILTER_COUNTS),
        (monitors.CoverageBins, "alignments", arrivals_sql.COVERAGE_BINS),
    ],
    ids=["calls", "filters", "coverage"],
)
def test_streaming_result_matches_batch_result(
    spark, tiny_folder, tmp_path, kind, table, sql
):
    monitor = kind(spark, str(tmp_path / "output"))
    result_df = deliver_with_restart(
        monitor, f"{tiny_folder}/{table}.parquet", tmp_path / "inbox"
    )
    assert_same_rows(result_df, run_sql(tiny_folder, sql))


def test_each_pair_is_cleaned_or_quarantined_exactly_once(spark, tiny_folder, tmp_path):
    tables = StudyTables(spark, tiny_folder)
    output_dir = str(tmp_path / "output")
    monitor = monitors.TrimTotals(spark, output_dir, tables["contaminants"])
    totals_df = deliver_with_restart(
        monitor, tables.path("read_pairs"), tmp_path / "inbox"
    )
    assert_same_rows(totals_df, run_sql(tiny_folder, arrivals_sql.TRIM_TOTALS))
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/cleaned").drop("batch"),
        run_sql(tiny_folder, reads_sql.CLEANED_PAIRS),
    )
    invalid = run_sql(
        tiny_folder,
        f"SELECT read_name, status FROM ({reads_sql.PAIR_STATUS}) WHERE status <> 'valid'",
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select("read_name", "status"),
        invalid,
    )


def test_upsert_is_atomic_and_compacts_and_expires_old_layers(
    spark, tmp_path, monkeypatch
):
    schema = "key int, n bigint"

    def open_table():
        return upserts.UpsertTable(
            spark, str(tmp_path), schema, upserts.make_sum_merge("key"), keep_versions=1
        )

    def fail_commit(*_):
        raise OSError("stopped for the test")

    (initial_layer,) = (
        open_table()
        .upsert(create_local_table(spark, [(key, 1) for key in range(5)], schema))
        .layers
    )
    table = open_table()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(upserts, "write_note", fail_commit)
        table.upsert(create_local_table(spark, [(3, 50)], schema))
    assert rows(table.read()) == [(key, 1) for key in range(5)]

    layer_sizes = [
        list(
            table.upsert(create_local_table(spark, [(key, 5)], schema)).layers.values()
        )
        for key in range(3, 7)
    ]
    assert layer_sizes == [[5, 1], [5, 2], [5, 2, 1], [7]]
    assert rows(table.read()) == [(key, (key < 5) + 5 * (key >= 3)) for key in range(7)]
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        initial_layer
    ]


def test_small_batch_across_all_samples_has_low_write_amplification(
    spark, folder, tmp_path
):
    calls_df = StudyTables(spark, folder)["sample_calls"]
    monitor = monitors.CurrentCalls(spark, str(tmp_path))

    def store_and_measure_bytes(batch_df, batch_id):
        monitor.store(batch_df, batch_id)
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    initial_bytes = store_and_measure_bytes(calls_df, 0)
    assert (
        store_and_measure_bytes(calls_df.dropDuplicates(["sample_id"]), 1)
        < 1.06 * initial_bytes
    )


def test_watch_command_processes_files_with_rocksdb_state_store(
    spark, tiny_folder, tmp_path
):
    for setting in ROCKSDB_STATE_SETTINGS:
        spark.conf.unset(setting)
    cli.main(
        [
            "watch",
            "coverage",
            "--source",
            f"{tiny_folder}/align*.parquet",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    result_df = monitors.CoverageBins(spark, str(tmp_path)).result()
    assert_same_rows(result_df, run_sql(tiny_folder, arrivals_sql.COVERAGE_BINS))
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
