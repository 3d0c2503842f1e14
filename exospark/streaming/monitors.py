"""Structured Streaming jobs over incoming Parquet files.

Rows may be duplicated or arrive arbitrarily late, so they are deduplicated by key without a watermark. Each
micro-batch is written under its batch ID, which makes replays idempotent: results do not depend on batch
boundaries, arrival order or restarts.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from exospark import schemas
from exospark.functions.alignments import IS_MAPPED
from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.operators.alignments import PAIR_KEY, READ_KEY
from exospark.operators.contaminants import ContaminantScreen
from exospark.operators.coverage import coverage_bins
from exospark.operators.filtering import (
    CALL_KEY,
    SNP_RULES,
    Rules,
    label_snps,
    select_variant_type,
)
from exospark.operators.trimming import (
    TrimSettings,
    select_rejected_pairs,
    select_passing_pairs,
    validate_and_trim_pairs,
)
from exospark.runtime import run_concurrently, store
from exospark.session import ROCKSDB_STATE_SETTINGS
from exospark.sources.files import prepare_output_path
from exospark.streaming.upserts import UpsertTable, make_sum_merge


def utc_day(timestamp: str) -> str:
    """Return a SQL expression for a timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


class Monitor(ABC):
    """A streaming job that maintains one table under ``output`` and resumes from its checkpoint on restart."""

    input_schema: str
    table_schema: str
    table_key: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self.table = UpsertTable(
            spark, f"{output}/table", self.table_schema, self.merge
        )

    def merge(self, older: DataFrame, newer: DataFrame) -> DataFrame:
        """Merge stored and newer rows into one row per key, summing the non-key columns by default."""
        return make_sum_merge(*self.table_key)(older, newer)

    @abstractmethod
    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        """Filter the input stream to relevant rows and deduplicate them."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables."""

    def result(self) -> DataFrame:
        """Return the result over all batches committed so far."""
        return self.table.read()

    def start(
        self,
        source: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Poll ``source`` at ``trigger_interval`` (e.g. '5 minutes'), or by default process available files and stop.

        Deduplication state is never evicted, so it uses the RocksDB state store unless the session configures another.
        """
        for name, value in ROCKSDB_STATE_SETTINGS.items():
            self.spark.conf.set(name, self.spark.conf.get(name, value))
        reader = self.spark.readStream.schema(self.input_schema)
        stream_df = (
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        ).parquet(str(source))
        writer = self.new_rows(stream_df).writeStream.foreachBatch(self.store)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def catch_up(self, source: str, max_files: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(source, max_files=max_files).awaitTermination()
        return self.result()


class TrimTotals(Monitor):
    """Trims incoming read pairs, writes ``cleaned`` and ``quarantine`` tables, and tracks yield per sample and day."""

    input_schema = schemas.READ_PAIRS
    table_schema = """
        sample_id string, run_day date, pairs_seen bigint, pairs_invalid bigint, pairs_out bigint, bases_out bigint"""
    table_key = ("sample_id", "run_day")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        contaminants: DataFrame,
        settings: TrimSettings = TrimSettings(),
    ):
        super().__init__(spark, output)
        self._screen = ContaminantScreen(contaminants, settings.kmers)
        self._settings = settings

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(list(PAIR_KEY))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        trimmed_pairs = store(
            validate_and_trim_pairs(
                with_sql_columns(batch_df, run_day=utc_day("sequenced_at")),
                self._screen,
                self._settings,
            )
        )
        invalid_pairs = select_rejected_pairs(trimmed_pairs, "sequenced_at", "run_day")
        totals = aggregate_by(
            trimmed_pairs,
            self.table_key,
            pairs_seen="count(*)",
            pairs_invalid="count_if(status != 'valid')",
            pairs_out="count_if(pair_kept)",
            bases_out="sum(IF(pair_kept, bases_left, 0))",
        )
        cleaned_path, quarantine_path = (
            f"{self.output}/{name}/batch={batch_id}"
            for name in ("cleaned", "quarantine")
        )
        run_concurrently(
            self.spark,
            lambda: select_passing_pairs(trimmed_pairs).write.parquet(
                prepare_output_path(self.spark, cleaned_path), "append"
            ),
            lambda: invalid_pairs.write.parquet(
                prepare_output_path(self.spark, quarantine_path), "append"
            ),
            lambda: self.table.upsert(totals, batch_id),
        )


class CurrentCalls(Monitor):
    """Maintains the full latest record for each sample and site, with a count of its versions."""

    _FIELDS = ("alt", "gt", "qual", "dp", "info", "called_at")

    input_schema = schemas.SAMPLE_CALLS
    table_schema = """
        sample_id string, contig string, pos bigint, ref string, alt string, gt string, qual double, dp int,
        info string, called_at timestamp, n_versions bigint"""
    table_key = CALL_KEY

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*CALL_KEY, *self._FIELDS).dropDuplicates(
            [*CALL_KEY, "called_at"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            self._latest(with_sql_columns(batch_df, n_versions="1L")), batch_id
        )

    def merge(self, older: DataFrame, newer: DataFrame) -> DataFrame:
        return self._latest(older.unionByName(newer))

    def _latest(self, records: DataFrame) -> DataFrame:
        latest_expr = f"max_by(struct({', '.join(self._FIELDS)}), called_at)"
        calls = aggregate_by(
            records, CALL_KEY, latest=latest_expr, n_versions="sum(n_versions)"
        )
        return calls.select(*CALL_KEY, "latest.*", "n_versions")


class DailyFilterCounts(Monitor):
    """Counts SNP records per day for each failed hard filter, or PASS, to detect bad batches early.

    Counts are stored per sample, which keeps them additive and the distinct sample count exact.
    """

    input_schema = schemas.SAMPLE_CALLS
    table_schema = "call_day date, label string, sample_id string, n_records bigint"
    table_key = ("call_day", "label", "sample_id")

    def __init__(self, spark: SparkSession, output: str, rules: Rules = SNP_RULES):
        super().__init__(spark, output)
        self._rules = rules

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        snps = select_variant_type(stream_df).select(
            *CALL_KEY, "called_at", "alt", "qual", "info"
        )
        return snps.dropDuplicates([*CALL_KEY, "called_at"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        labels = label_snps(batch_df, self._rules).selectExpr(
            f"{utc_day('called_at')} AS call_day",
            "explode(split(filters, ';')) AS label",
            "sample_id",
        )
        self.table.upsert(
            aggregate_by(labels, self.table_key, n_records="count(*)"), batch_id
        )

    def result(self) -> DataFrame:
        return aggregate_by(
            self.table.read(),
            ["call_day", "label"],
            n_records="sum(n_records)",
            n_samples="count(*)",
        )


class CoverageBins(Monitor):
    """Sums reads and aligned bases per sample and 1 kb bin, to show when a sample reaches sufficient depth."""

    input_schema = schemas.ALIGNMENTS
    table_schema = "sample_id string, contig string, bin_start bigint, n_reads bigint, aligned_bases bigint"
    table_key = ("sample_id", "contig", "bin_start")

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        mapped_reads = stream_df.where(IS_MAPPED).select(
            *READ_KEY, "flag", "contig", "pos", "cigar"
        )
        return mapped_reads.dropDuplicates(list(READ_KEY))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(coverage_bins(batch_df), batch_id)
