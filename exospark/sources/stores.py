"""Parquet storage layouts for intermediate pipeline results and region queries."""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from exospark import schemas
from exospark.functions.expressions import with_sql_columns, text
from exospark.operators.alignments import READ_KEY, with_span
from exospark.operators.carriers import CarrierSet
from exospark.operators.genotypes import LOCUS, VARIANT_COLUMNS, Cohort, GenotypeSet
from exospark.operators.ordering import sort_by_range
from exospark.operators.samples import Person, collect_people
from exospark.operators.trimming import PAIR_COLUMNS, select_passing_pairs
from exospark.runtime import (
    TABLE_OPTIONS,
    materialize,
    run_concurrently,
    ensure_parallelism,
    store,
    default_task_count,
)
from exospark.sources.fasta import read_fasta
from exospark.sources.fastq import read_fastq
from exospark.sources.files import (
    SUCCESS,
    exists,
    list_entries,
    prepare_output_path,
    qualify_path,
    read_metadata_file,
    write_note,
)
from exospark.sources.vcf import read_cohort_vcf

TILES = "tiles"

_SCHEMA_FILE = "_schema.json"
_HEADER_FILE = "_header.json"
_PEOPLE_FILE = "_people.json"
_PEOPLE_TABLE = "_sheet/people"
_INTERVAL_COLUMNS = ("genome_start", "genome_end")
_PART_NUMBER_PATTERN = "/part-([0-9]+)-[^/]*$"


class Region(NamedTuple):
    """A 0-based, half-open interval on one contig."""

    contig: str
    start: int
    end: int


def _metadata_path(spark: SparkSession, path: str, name: str) -> str:
    return f"{qualify_path(spark, path)}/{name}"


def save_table(table: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with a Parquet table partitioned by ``folders``. A schema sidecar avoids inference on load."""
    writer = table.write.mode("append").options(**TABLE_OPTIONS).partitionBy(*folders)
    writer.parquet(prepare_output_path(table.sparkSession, path))
    write_note(
        _metadata_path(table.sparkSession, path, _SCHEMA_FILE), table.schema.json()
    )


def load_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Load a Parquet table using ``schema``, falling back to the schema sidecar and then to inference."""
    if schema is None and (
        schema_json := read_metadata_file(_metadata_path(spark, path, _SCHEMA_FILE))
    ):
        saved_schema = StructType.fromJson(json.loads(schema_json))
        return (
            spark.read.schema(saved_schema)
            .parquet(str(path))
            .select(*saved_schema.names)
        )
    return (spark.read.schema(schema) if schema else spark.read).parquet(str(path))


def save_by_region(
    table: DataFrame, path: str, tiebreakers: Sequence[str] = ()
) -> None:
    """Save rows with contig, genome_start and genome_end, partitioned by contig and sorted by position.

    Partition pruning and Parquet statistics then replace an index. ``tiebreakers`` are extra sort columns that let
    range partitioning split skewed positions.
    """
    sort_keys = ["contig", "genome_start", *tiebreakers]
    save_table(
        sort_by_range(table, sort_keys, default_task_count(table.sparkSession)),
        path,
        ["contig"],
    )


def overlaps_any(regions: Sequence[Region]) -> str:
    """Build a SQL predicate for (contig, genome_start, genome_end) overlapping any of ``regions`` by at least one base."""
    predicates = [
        f"contig = {text(contig)} AND genome_start < {end} AND genome_end > {start}"
        for contig, start, end in regions
        if start < end
    ]
    return f"({' OR '.join(predicates) or 'false'}) AND genome_start < genome_end"


def scan_regions(
    spark: SparkSession, path: str, regions: Sequence[Region]
) -> DataFrame:
    """Load the rows that overlap any of ``regions``, pruning the partitions of other contigs."""
    return load_table(spark, path).where(overlaps_any(regions))


def save_alignments(alignments_df: DataFrame, path: str) -> None:
    """Save alignments by region. Unmapped reads are kept but never match a region query."""
    save_by_region(with_span(alignments_df), path, READ_KEY)


def save_alignment_subset(subset_df: DataFrame, path: str) -> None:
    """Save a subset of a table written by ``save_alignments`` and read with ``load_table``, in the same layout.

    Each row keeps the range partition given by its part file number, avoiding a scan to sample new range boundaries.
    """
    n_partitions = 1 + max(
        (
            int(re.search(_PART_NUMBER_PATTERN, file)[1])
            for file in subset_df.inputFiles()
        ),
        default=0,
    )
    numbered_df = with_sql_columns(
        subset_df,
        range_no=f"int(regexp_extract('/' || _metadata.file_name, {text(_PART_NUMBER_PATTERN)}))",
    )
    partitioned_df = numbered_df.repartitionById(n_partitions, "range_no").select(
        subset_df.columns
    )
    save_table(
        partitioned_df.sortWithinPartitions("contig", "genome_start", *READ_KEY),
        path,
        ["contig"],
    )


def load_alignments(spark: SparkSession, path: str) -> DataFrame:
    """Load all saved alignments."""
    return load_table(spark, path).drop(*_INTERVAL_COLUMNS)


def save_cohort(cohort: Cohort, path: str) -> None:
    """Save a cohort by region, with its header in a sidecar file."""
    save_by_region(
        with_sql_columns(
            cohort.records, genome_start="pos - 1", genome_end="pos - 1 + length(ref)"
        ),
        path,
    )
    write_note(
        _metadata_path(cohort.records.sparkSession, path, _HEADER_FILE),
        json.dumps([cohort.samples, cohort.meta]),
    )


def load_cohort(spark: SparkSession, path: str) -> Cohort:
    """Load a cohort from its Parquet store or from VCF files."""
    header_json = read_metadata_file(_metadata_path(spark, path, _HEADER_FILE))
    if header_json is None:
        return read_cohort_vcf(spark, path)
    return Cohort(
        load_table(spark, path).drop(*_INTERVAL_COLUMNS),
        *map(tuple, json.loads(header_json)),
    )


def save_genotypes(genotypes: GenotypeSet, path: str) -> None:
    """Save a genotype set and its sample metadata, partitioned by contig so chromosomes can be read individually."""
    save_table(
        genotypes.variants.select(*VARIANT_COLUMNS).hint("rebalance", "contig"),
        path,
        ["contig"],
    )
    samples_json = json.dumps([sample._asdict() for sample in genotypes.people])
    write_note(
        _metadata_path(genotypes.variants.sparkSession, path, _PEOPLE_FILE),
        samples_json,
    )


def save_genotype_tables(
    variants_df: DataFrame, sample_sheet_df: DataFrame, path: str
) -> None:
    """Like ``save_genotypes``, but with samples in a DataFrame. Dosages must be in code-point order of sample ID."""
    save_table(variants_df.hint("rebalance", "contig"), path, ["contig"])
    save_table(sample_sheet_df, f"{path}/{_PEOPLE_TABLE}")


def load_genotypes(spark: SparkSession, path: str) -> GenotypeSet:
    """Load a saved genotype set."""
    if (
        samples_json := read_metadata_file(_metadata_path(spark, path, _PEOPLE_FILE))
    ) is not None:
        samples = tuple(Person(**sample) for sample in json.loads(samples_json))
    elif exists(_metadata_path(spark, path, f"{_PEOPLE_TABLE}/{SUCCESS}")):
        samples = collect_people(load_table(spark, f"{path}/{_PEOPLE_TABLE}"))
    else:
        raise FileNotFoundError(f"{path} is not a complete genotype set.")
    return GenotypeSet(
        ensure_parallelism(load_table(spark, path).select(*VARIANT_COLUMNS), *LOCUS),
        samples,
    )


def save_carriers(genotypes: CarrierSet, path: str) -> None:
    """Save sparse genotypes as three tables. Sorted by site, a carrier row compresses to little more than its sample index."""
    run_concurrently(
        genotypes.sites.sparkSession,
        lambda: save_table(genotypes.sites, f"{path}/sites"),
        lambda: save_table(
            genotypes.carriers.sortWithinPartitions(*LOCUS), f"{path}/carriers"
        ),
        lambda: save_table(genotypes.people, f"{path}/people"),
    )


def load_carriers(spark: SparkSession, path: str) -> CarrierSet:
    """Load sparse genotypes written by ``save_carriers``."""
    return CarrierSet(
        *(
            load_table(spark, f"{path}/{name}")
            for name in ("sites", "carriers", "people")
        )
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return any(
        entry.base_name.endswith(".parquet")
        for entry in list_entries(qualify_path(spark, path))
    )


def load_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Load distinct, materialized read pairs from a FASTQ folder or Parquet table, excluding any that failed trimming."""
    if not _is_parquet(spark, path):
        return store(read_fastq(spark, path))
    pairs_df = load_table(spark, path)
    return (
        select_passing_pairs(pairs_df)
        if "pair_kept" in pairs_df.columns
        else store(pairs_df.select(*PAIR_COLUMNS).distinct())
    )


def load_genome(spark: SparkSession, path: str) -> DataFrame:
    """Load genome tiles from a Parquet table, a job output folder containing a ``tiles`` table, or FASTA files."""
    if exists(f"{qualify_path(spark, path)}/{TILES}"):
        return load_table(spark, f"{path}/{TILES}", schemas.GENOME_TILES)
    if _is_parquet(spark, path):
        return load_table(spark, path, schemas.GENOME_TILES)
    return materialize(read_fasta(spark, path))
