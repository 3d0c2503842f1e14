"""Variant calling queries over alignments: pileups, calls, site metrics and base quality recalibration."""

from pyspark.sql import DataFrame, SparkSession

from exospark.operators import calling, evidence, haplotypes, recalibration
from exospark.operators.alignments import (
    READ_KEY,
    deduplicate_reads_by_pair,
    remove_duplicates,
    with_read_group,
)
from exospark.operators.allele_support import STRAND_COUNTS
from exospark.operators.evidence import EVIDENCE_COLUMNS, SITE_KEY
from exospark.operators.merging import SITE, explode_samples
from exospark.operators.samples import sample_ids
from exospark.plans.call import (
    call_cohort,
    call_raw_variants,
    call_with_recalibration,
    learn_errors,
)
from exospark.plans.outputs import RunFolder
from exospark.runtime import new_scratch_path, store
from exospark.sources.read_store import store_reads
from exospark.sources.tables import StudyTables

_RANK_SUMS = ("mq_rank_sum", "read_pos_rank_sum")


def _load_reads_and_genome(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = StudyTables(spark, folder)
    return tables.reads(*EVIDENCE_COLUMNS), tables["genome_tiles"]


def pileup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate read evidence by sample, position, base and strand."""
    return evidence.pileup(*_load_reads_and_genome(spark, folder))


def pileup_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``pileup`` from a read store, shuffling only each task's partial counts."""
    reads, genome = _load_reads_and_genome(spark, folder)
    return evidence.compute_segment_pileup(store_reads(store(reads), genome).segments)


def indel_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the insertion and deletion alleles observed in each sample's alignments."""
    return evidence.indel_evidence(*_load_reads_and_genome(spark, folder))


def call_snps(spark: SparkSession, folder: str) -> DataFrame:
    """Call diploid SNP genotypes for each sample, returning variant sites only."""
    return calling.call_snps(*_load_reads_and_genome(spark, folder)).select(
        *calling.CALL_COLUMNS
    )


def haplotype_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Call each sample's SNPs and indels by haplotype reassembly, which is more accurate near gaps and repeats."""
    reads, genome = _load_reads_and_genome(spark, folder)
    return haplotypes.haplotype_calls(store(reads), genome)


def haplotype_site_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hard-filter metrics for SNPs and indels called by reassembly, with filter labels for the SNPs."""
    reads, genome = _load_reads_and_genome(spark, folder)
    return haplotypes.measured_calls(store(reads), genome).select(
        *SITE_KEY,
        "ref",
        "alt",
        "qual",
        "dp",
        *STRAND_COUNTS,
        "qd",
        "mq",
        "fs",
        "sor",
        *_RANK_SUMS,
        "filters",
    )


def site_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality by depth, mapping quality and strand bias for each call."""
    return calling.site_metrics(
        calling.call_snps(*_load_reads_and_genome(spark, folder))
    ).select(
        *SITE_KEY,
        "ref_forward",
        "ref_reverse",
        "alt_forward",
        "alt_reverse",
        "qd",
        "mq",
        "fs",
        "sor",
    )


def site_rank_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mapping quality and read position rank-sum statistics (ALT vs. REF reads) for each call."""
    return calling.site_rank_sums(
        calling.call_snps(*_load_reads_and_genome(spark, folder))
    ).selectExpr(
        *SITE_KEY,
        "ad_ref AS n_ref",
        "ad_alt AS n_alt",
        "mq_rank_sum",
        "read_pos_rank_sum",
    )


def coverage_aware_genotypes(spark: SparkSession, folder: str) -> DataFrame:
    """Genotype all samples at each SNP called in any sample, distinguishing homozygous REF from no coverage."""
    reads, genome = _load_reads_and_genome(spark, folder)
    samples = sample_ids(StudyTables(spark, folder)["alignments"])
    return calling.coverage_aware_genotypes(
        reads, calling.call_snps(reads, genome), samples
    )


def recalibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each sample's error rates by quality, cycle and context, excluding its trusted SNP sites."""
    reads, genome = _load_reads_and_genome(spark, folder)
    with RunFolder.fresh(spark, "recalibration") as run:
        return learn_errors(run, reads, genome)


def recalibrated_qualities(spark: SparkSession, folder: str) -> DataFrame:
    """Write all alignments with recalibrated base qualities and return the updated qualities for each read."""
    tables = StudyTables(spark, folder)
    reads = store(tables.reads())
    with RunFolder.fresh(spark, "recalibration") as run:
        error_rates = learn_errors(run, reads, tables["genome_tiles"])
        recalibrated_reads = run.table(
            "recalibrated",
            lambda: recalibration.apply_recalibration(reads, error_rates),
        )
    return recalibrated_reads.select(*READ_KEY, "qual", "n_changed")


def _load_deduplicated_reads(tables: StudyTables) -> DataFrame:
    return remove_duplicates(
        with_read_group(deduplicate_reads_by_pair(tables["alignments"]))
    )


def recalibrated_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Run the two-pass calling job on deduplicated alignments and return the SNPs with their filter labels."""
    tables = StudyTables(spark, folder)
    reads = store(_load_deduplicated_reads(tables))
    with RunFolder.fresh(spark, "call") as run:
        return call_with_recalibration(run, reads, tables["genome_tiles"]).select(
            *calling.CALL_COLUMNS, "filters"
        )


def _prepare_job_paths(
    spark: SparkSession, folder: str, job_name: str
) -> tuple[str, str, str]:
    """Write the deduplicated alignments and return the job's alignment, genome and output paths."""
    tables = StudyTables(spark, folder)
    job_dir = new_scratch_path(spark, job_name)
    store(_load_deduplicated_reads(tables), f"{job_dir}/alignments")
    return f"{job_dir}/alignments", tables.path("genome_tiles"), f"{job_dir}/output"


def raw_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Call raw SNPs and indels from deduplicated alignments, write them as VCF files and return the records."""
    records = call_raw_variants(
        spark, *_prepare_job_paths(spark, folder, "raw-variants")
    )
    ad, pl = (
        f"array_join(CAST({name} AS array<string>), ',') AS {name}"
        for name in ("ad", "pl")
    )
    call_columns = (
        "ref",
        "alt",
        "variant_type",
        "gt",
        "qual",
        ad,
        "bigint(dp) AS dp",
        "gq",
        pl,
    )
    return records.selectExpr("call_round", *SITE_KEY, *call_columns, "contig_length")


def reassembled_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Call the cohort by reassembly and merge it, then left-join per-sample calls onto each (site, sample) row."""
    cohort, snps = call_cohort(spark, *_prepare_job_paths(spark, folder, "cohort"))
    join_keys = [*SITE, "sample_id"]
    entries = explode_samples(cohort).selectExpr(
        *join_keys, "alt", "qual AS site_qual", "filters AS site_filters", "gt"
    )
    return entries.join(
        snps.select(
            *join_keys, "qual", "qd", "fs", "sor", "mq", *_RANK_SUMS, "filters"
        ),
        join_keys,
        "left",
    )
