"""Merge per-sample SNP records into cohort records.

Only existing records are shuffled, at most one per sample and site. Absent samples are filled into the genotype
string after grouping by site, so a dense samples-by-sites table is never built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from exospark.functions.contigs import CANONICAL_CONTIGS
from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    concat_distinct,
    aggregate_by,
    string_literals,
)
from exospark.functions.variants import allele_number
from exospark.operators.genotypes import Cohort
from exospark.runtime import create_local_table

SITE = ("contig", "pos", "ref")
RECORD_FIELDS = ("sample_no", "alt", "gt", "qual", "dp", "filters")

_DEDUPLICATED_RECORDS = "filter(records, (record, no) -> no = 0 OR record.sample_no != get(records, no - 1).sample_no)"


def _build_sample_index(df: DataFrame, samples: Sequence[str]) -> DataFrame:
    return create_local_table(
        df.sparkSession, enumerate(samples), "sample_no int, sample_id string"
    )


def with_sample_numbers(calls: DataFrame, samples: Sequence[str]) -> DataFrame:
    """Add ``sample_no``, the 0-based index into ``samples``, and drop calls from unlisted samples."""
    return calls.join(_build_sample_index(calls, samples), "sample_id")


def combine_records(sites: DataFrame) -> DataFrame:
    """Reduce each site's ``records``, an array of ``RECORD_FIELDS`` in sample order, to one cohort record.

    Adds the sorted union ``alt``, the maximum ``qual``, the summed ``dp``, the union of failed ``filters``,
    ``n_records``, and ``called``: each sample's genotype remapped to the merged alleles, unphased and sorted ascending.
    """

    def remap_allele(gt_position: int) -> str:
        allele_index = allele_number(gt_position, "record.gt")
        return f"IF({allele_index} = 0, 0, array_position(alts, get(split(record.alt, ','), {allele_index} - 1)))"

    gt = f"""IF(size(alts) = 1 AND record.gt IN ('0/1', '1/1'), record.gt, transform(
        array(sort_array(array({remap_allele(1)}, {remap_allele(2)}))), two -> nvl(two[0] || '/' || two[1], './.'))[0])"""
    failed_filters = "array_except(split(array_join(array_distinct(records.filters), ';'), ';'), array('PASS', ''))"
    alts = "sort_array(array_distinct(split(array_join(array_distinct(records.alt), ','), ',')))"
    return with_sql_columns(
        with_sql_columns(sites, alts=alts),
        alt="array_join(alts, ',')",
        qual="array_max(records.qual)",
        dp="aggregate(records.dp, bigint(NULL), (total, depth) -> coalesce(total + depth, total, depth))",
        filters=f"nvl({concat_distinct(failed_filters, ';')}, 'PASS')",
        n_records="bigint(size(records))",
        called=f"transform({_DEDUPLICATED_RECORDS}, record -> named_struct('sample_no', record.sample_no, 'gt', {gt}))",
    ).drop("alts")


def fill_missing_genotypes(
    sites: DataFrame, samples: Sequence[str], missing_to_ref: bool = True
) -> Cohort:
    """Expand each combined record's ``called`` array, which must be sorted and non-empty, to a genotype per sample."""
    default_gt = "0/0" if missing_to_ref else "./."
    gap_size = "call.sample_no - nvl(get(called, no - 1).sample_no, -1) - 1"
    filled_calls = f"array_join(transform(called, (call, no) -> repeat('{default_gt}\t', {gap_size}) || call.gt), '\t')"
    padding = f"repeat('\t{default_gt}', {len(samples) - 1} - element_at(called, -1).sample_no)"
    records = with_sql_columns(
        sites,
        snpid="string(NULL)",
        info="'DP=' || dp",
        format="'GT'",
        genotypes=f"{filled_calls} || {padding}",
    )
    return Cohort(records.drop("records", "called"), tuple(samples))


def merge_samples(
    calls: DataFrame, samples: Sequence[str], missing_to_ref: bool = True
) -> Cohort:
    """Merge sample-labelled SNP calls into one record per site, with ``dp`` and ``n_records`` as extra columns.

    Samples without a record default to 0/0, as is usual when merging variant-only files. This also masks sites
    with no coverage; pass ``missing_to_ref=False`` to leave absent genotypes missing.
    """
    records = f"sort_array(collect_list(struct({', '.join(RECORD_FIELDS)})))"
    sites = aggregate_by(with_sample_numbers(calls, samples), SITE, records=records)
    return fill_missing_genotypes(combine_records(sites), samples, missing_to_ref)


def merge_with_depths(
    calls: DataFrame, samples: Sequence[str], missing_to_ref: bool = True
) -> Cohort:
    """Merge like ``merge_samples``, adding AC and AN to INFO and GT:AD:DP:GQ for each sample with a record.

    AD follows the merged allele order, with ``.`` for alleles that have no depth in the sample's source record.
    """
    records = f"sort_array(collect_list(struct({', '.join(RECORD_FIELDS)}, ad, gq)))"
    sites = combine_records(
        aggregate_by(with_sample_numbers(calls, samples), SITE, records=records)
    )
    source_indices = "array(0) || transform(split(alt, ','), allele -> nullif(find_in_set(allele, record.alt), 0))"
    depths = f"array_join(transform({source_indices}, no -> string(get(record.ad, no))), ',', '.')"
    fields = f"array(call.gt, IF(record.ad IS NULL, NULL, {depths}), string(record.dp), string(record.gq))"
    call_struct = f"named_struct('sample_no', call.sample_no, 'gt', array_join({fields}, ':', '.'))"
    sites_with_depths = with_sql_columns_once(
        with_sql_columns_once(sites, alt="alt", called="called"),
        called=f"zip_with({_DEDUPLICATED_RECORDS}, called, (record, call) -> {call_struct})",
        alleles="split(array_join(called.gt, '/'), '/')",
        n_filled=f"{2 * missing_to_ref} * ({len(samples)} - size(called))",
    )
    alt_counts = "transform(split(alt, ','), (allele, no) -> size(alleles) - size(array_remove(alleles, string(no + 1))))"
    info_fields = f"'AC=' || array_join({alt_counts}, ','), 'AN=' || (size(array_remove(alleles, '.')) + n_filled)"
    cohort = fill_missing_genotypes(sites_with_depths, samples, missing_to_ref)
    records = with_sql_columns(
        cohort.records,
        info=f"concat_ws(';', {info_fields}, info)",
        format="'GT:AD:DP:GQ'",
    )
    return cohort.with_records(records.drop("alleles", "n_filled"))


def explode_samples(cohort: Cohort) -> DataFrame:
    """Explode the cohort to one row per record and sample, with the site columns, ``sample_id`` and ``gt``."""
    exploded = cohort.records.selectExpr(
        "*", "posexplode(split(genotypes, '\t')) AS (sample_no, cell)"
    )
    entries = with_sql_columns(
        exploded.drop("format", "genotypes"), gt="substring_index(cell, ':', 1)"
    )
    return entries.join(_build_sample_index(entries, cohort.samples), "sample_no").drop(
        "sample_no", "cell"
    )


def filter_canonical_contigs(records: DataFrame) -> DataFrame:
    """Keep the rows on chr1 to chr22, chrX, chrY and chrM."""
    return records.where(f"contig IN ({string_literals(CANONICAL_CONTIGS)})")
