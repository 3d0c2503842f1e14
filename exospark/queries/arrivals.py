"""Incremental queries that read the tables as file streams or merge in calls made after a data freeze."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from exospark.operators.merging import SITE
from exospark.queries.calls import GENOTYPE_LIST
from exospark.runtime import new_scratch_path
from exospark.sources.tables import StudyTables
from exospark.streaming.cohort import IncrementalCohort
from exospark.streaming.monitors import (
    CoverageBins,
    CurrentCalls,
    DailyFilterCounts,
    TrimTotals,
)

FIRST_FREEZE = datetime(2024, 3, 4, tzinfo=UTC)


def _table_glob(folder: str, table: str) -> str:
    """Build a glob matching the table as a file or a directory, since a stream can't watch a single file path."""
    return f"{folder}/{{{table}}}.parquet"


def trim_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the read-cleaning yield per sample and run day."""
    monitor = TrimTotals(
        spark,
        new_scratch_path(spark, "trim-totals"),
        StudyTables(spark, folder)["contaminants"],
    )
    return monitor.catch_up(_table_glob(folder, "read_pairs"))


def current_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record and the number of call versions per sample and site."""
    return CurrentCalls(spark, new_scratch_path(spark, "current-calls")).catch_up(
        _table_glob(folder, "sample_calls")
    )


def daily_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count SNP records and samples per day and hard-filter label."""
    return DailyFilterCounts(spark, new_scratch_path(spark, "filter-counts")).catch_up(
        _table_glob(folder, "sample_calls")
    )


def coverage_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Count reads and aligned bases per sample and 1 kb bin."""
    return CoverageBins(spark, new_scratch_path(spark, "coverage-bins")).catch_up(
        _table_glob(folder, "alignments")
    )


def cohort_changes(
    spark: SparkSession, folder: str, freeze: datetime = FIRST_FREEZE
) -> DataFrame:
    """Snapshot the cohort as of ``freeze``, merge in the later calls, and return the change at each site."""
    calls = StudyTables(spark, folder)["sample_calls"]
    before_freeze = f"called_at < TIMESTAMP '{freeze.isoformat()}'"
    cohort = IncrementalCohort(spark, new_scratch_path(spark, "cohort"))
    baseline = cohort.add(calls.where(before_freeze))
    cohort.add(calls.where(f"NOT {before_freeze}"))
    return cohort.changes_since(baseline).selectExpr(
        *SITE, "alt", "qual", "dp", "filters", GENOTYPE_LIST, "change"
    )
