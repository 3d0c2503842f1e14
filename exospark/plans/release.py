"""Export the merged cohort as a single indexed VCF file for external tools."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from exospark.operators.filtering import SNP_RULES
from exospark.operators.genome import contig_lengths
from exospark.operators.genotypes import Cohort
from exospark.operators.merging import filter_canonical_contigs, merge_with_depths
from exospark.plans.merge import MergeSettings
from exospark.plans.outputs import require_complete
from exospark.runtime import collect_bounded, run_concurrently, store
from exospark.sources.indexed_vcf import read_bgzf_vcf, write_indexed_vcf
from exospark.sources.stores import load_genome
from exospark.sources.vcf import (
    format_contig_lines,
    format_filter_lines,
    read_first_meta_lines,
    read_sample_vcfs,
)

_ALLELE_COUNT_HEADERS = (
    '##INFO=<ID=AC,Number=A,Type=Integer,Description="Copies of each ALT allele in the genotypes">',
    '##INFO=<ID=AN,Number=1,Type=Integer,Description="Known alleles in the genotypes">',
)
_MAX_FILTER_NAMES = 100_000


def _build_missing_filter_headers(records: DataFrame, meta: Sequence[str]) -> list[str]:
    """Build FILTER header lines for PASS and for filters that are undeclared or declared only in a later file."""
    used_filters = records.selectExpr("explode(split(filters, ';'))").distinct()
    declared = {*SNP_RULES, *re.findall("##FILTER=<ID=([^,>]+)", "\n".join(meta))}
    undeclared = sorted(
        {
            name
            for (name,) in collect_bounded(
                used_filters, _MAX_FILTER_NAMES, "filter names"
            )
        }
        - declared
    )
    return format_filter_lines(
        dict.fromkeys(undeclared, "Failed in a sample") | {"PASS": "All filters passed"}
    )


def release_cohort(
    spark: SparkSession,
    vcfs: str,
    genome: str,
    file: str,
    settings: MergeSettings = MergeSettings(),
) -> Cohort:
    """Merge single-sample VCF files into one BGZF ``file`` with a position index, for external tools.

    Sites and genotypes match ``merge_cohort`` on the canonical chromosomes. Records also include allele counts, and
    calls include depths and genotype quality. The header declares every ID in use and the genome's contigs. An
    interrupted run leaves no partial file at the VCF or index path. Returns the cohort read back from the file.
    """

    def merge_samples() -> Cohort:
        calls, samples = read_sample_vcfs(spark, require_complete(spark, vcfs))
        merged = merge_with_depths(
            filter_canonical_contigs(settings.select(calls)),
            samples,
            settings.missing_to_ref,
        )
        return merged.with_records(store(merged.records))

    cohort, contig_lines = run_concurrently(
        spark,
        merge_samples,
        lambda: format_contig_lines(contig_lengths(load_genome(spark, genome))),
    )
    source_meta = read_first_meta_lines(spark, vcfs)
    meta = (
        *_ALLELE_COUNT_HEADERS,
        *_build_missing_filter_headers(cohort.records, source_meta),
        *contig_lines,
        *source_meta,
    )
    write_indexed_vcf(Cohort(cohort.records, cohort.samples, meta), file)
    return read_bgzf_vcf(spark, file)
