"""Incrementally merge new and re-called samples into a cohort without a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.functions.variants import IS_SNP
from exospark.operators.filtering import (
    SNP_RULES,
    Rules,
    get_latest_calls,
    hard_filter,
    with_metrics,
)
from exospark.operators.genotypes import Cohort
from exospark.operators.merging import (
    SITE,
    filter_canonical_contigs,
    combine_records,
    fill_missing_genotypes,
    with_sample_numbers,
)
from exospark.operators.samples import sample_ids
from exospark.streaming.upserts import UpsertTable, TableVersion

_SCHEMA = """
    contig string, pos bigint, ref string,
    latest array<struct<
        sample_no: int, called_at: timestamp, is_snp: boolean, alt: string, gt: string, qual: double, dp: int,
        filters: string>>,
    alt string, qual double, dp bigint, filters string, n_records bigint,
    called array<struct<sample_no: int, gt: string>>"""


def _combine_sites(sites: DataFrame) -> DataFrame:
    records = with_sql_columns(sites, records="filter(latest, record -> record.is_snp)")
    return combine_records(records).to(StructType.fromDDL(_SCHEMA))


def _merge_sites(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute changed sites from each sample's latest record, leaving other sites unchanged."""
    sites = changes.selectExpr(*SITE, "latest AS arrived").join(
        stored.select(*SITE, "latest"), list(SITE), "left"
    )
    sites = with_sql_columns(
        sites, both="IF(latest IS NULL, arrived, sort_array(latest || arrived))"
    )
    sites = with_sql_columns(
        sites,
        latest="filter(both, (record, no) -> NOT record.sample_no <=> get(both, no + 1).sample_no)",
    )
    return stored.join(changes, list(SITE), "left_anti").unionByName(
        _combine_sites(sites)
    )


class IncrementalCohort:
    """Merged SNP records for the canonical chromosomes, stored at ``path``.

    Each site stores the latest record per sample, including non-SNP records, which act as tombstones for earlier
    calls. Samples are numbered in arrival order and missing genotypes are filled on read, so adding a sample only
    updates the sites where it has calls.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _SCHEMA, _merge_sites)

    def add(self, calls: DataFrame, rules: Rules = SNP_RULES) -> TableVersion:
        """Atomically upsert unfiltered calls. Calls that are no newer than the stored ones have no effect."""
        existing_samples = self._table.latest().notes.get("samples", [])
        samples = existing_samples + sorted(
            set(sample_ids(calls)) - set(existing_samples)
        )
        labelled_calls = hard_filter(
            with_metrics(get_latest_calls(filter_canonical_contigs(calls))), rules
        )
        record_expr = f"struct(sample_no, called_at, {IS_SNP} AS is_snp, alt, gt, qual, dp, filters)"
        changes = aggregate_by(
            with_sample_numbers(labelled_calls, samples),
            SITE,
            latest=f"sort_array(collect_list({record_expr}))",
        )
        return self._table.upsert(_combine_sites(changes), notes={"samples": samples})

    def read(
        self, version: TableVersion | None = None, missing_to_ref: bool = True
    ) -> Cohort:
        """Read the cohort at ``version`` (default: latest), matching the output of ``merge_samples``."""
        version = version or self._table.latest()
        samples = version.notes.get("samples", [])
        index_by_sample = {
            sample: index for index, sample in enumerate(sorted(samples))
        }
        indices_expr = f"from_json('{[index_by_sample[sample] for sample in samples]}', 'array<int>')"
        called_expr = f"sort_array(transform(called, call -> struct({indices_expr}[call.sample_no] AS sample_no, call.gt AS gt)))"
        sites = with_sql_columns(
            self._table.read(version).where("n_records > 0").drop("latest"),
            called=called_expr,
        )
        return fill_missing_genotypes(sites, sorted(samples), missing_to_ref)

    def changes_since(self, base_version: TableVersion) -> DataFrame:
        """Return the latest records with a ``change`` column: 'new_site', 'alleles_changed' or 'alleles_same'."""
        base_sites = (
            self._table.read(base_version)
            .where("n_records > 0")
            .selectExpr(*SITE, "alt AS earlier_alt")
        )
        change_expr = """CASE WHEN earlier_alt IS NULL THEN 'new_site'
            WHEN earlier_alt != alt THEN 'alleles_changed' ELSE 'alleles_same' END"""
        return with_sql_columns(
            self.read().records.join(base_sites, list(SITE), "left"), change=change_expr
        ).drop("earlier_alt")
