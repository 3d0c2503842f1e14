"""Queries over per-sample call records: filtering, summaries, merging and annotation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.expressions import with_sql_columns
from exospark.operators import catalogues, effects, filtering, merging
from exospark.operators.effects import ALLELE_KEY
from exospark.operators.filtering import CALL_KEY
from exospark.operators.indel_effects import annotate_indels, indel_alleles
from exospark.operators.merging import SITE
from exospark.operators.samples import get_latest_phenotypes, sample_ids
from exospark.plans.outputs import RunFolder
from exospark.runtime import new_scratch_path, run_concurrently, store
from exospark.sources.catalogue_store import CATALOGUES, CatalogueStore
from exospark.sources.stores import save_table
from exospark.sources.tables import StudyTables

GENOTYPE_LIST = "replace(genotypes, '\t', ',') AS genotypes"


def _load_latest_calls(tables: StudyTables) -> DataFrame:
    return filtering.get_latest_calls(tables["sample_calls"])


def _load_passing_snps(tables: StudyTables) -> DataFrame:
    return filtering.exclude_filtered(filtering.label_snps(_load_latest_calls(tables)))


def _load_unannotated_sites(tables: StudyTables) -> DataFrame:
    return with_sql_columns(
        tables["sample_calls"].select(*SITE, "alt").distinct(), snpid="string(NULL)"
    )


def hard_filter(
    spark: SparkSession, folder: str, rules: filtering.Rules = filtering.SNP_RULES
) -> DataFrame:
    """Write and return the latest SNP calls with filter labels, and export the passing calls as trusted sites."""
    columns = (*CALL_KEY, "alt", "gt", "qual", "dp", "filters")
    labelled_snps = filtering.label_snps(
        _load_latest_calls(StudyTables(spark, folder)), rules
    ).select(*columns)
    with RunFolder.fresh(spark, "hard-filter") as run:
        stored_snps = run.table("labelled_snps", lambda: labelled_snps)
        run.export(
            "trusted_sites",
            lambda path: save_table(filtering.exclude_filtered(stored_snps), path),
        )
    return stored_snps


def metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cohort-wide quantiles of each filter metric, to check that the fixed thresholds suit the data."""
    return filtering.metric_quantiles(
        filtering.select_variant_type(_load_latest_calls(StudyTables(spark, folder)))
    )


def call_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sample's calls by filter status, zygosity, transition/transversion and catalogue membership."""
    tables = StudyTables(spark, folder)
    return filtering.call_summary(
        _load_latest_calls(tables), tables.catalogue("population")
    )


def merge_passing_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Merge only passing SNP calls, leaving the genotype missing for samples without one at a site."""
    tables = StudyTables(spark, folder)
    cohort = merging.merge_samples(
        _load_passing_snps(tables),
        sample_ids(tables["sample_calls"]),
        missing_to_ref=False,
    )
    return cohort.records.selectExpr(*SITE, "alt", "n_records", "qual", GENOTYPE_LIST)


def clinical_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return carriers of pathogenic alleles among the passing calls, with their latest phenotype severity."""
    tables = StudyTables(spark, folder)
    carriers = catalogues.clinical_carriers(
        _load_passing_snps(tables), tables.catalogue("clinical")
    )
    return carriers.join(
        get_latest_phenotypes(tables["phenotypes"]).select("sample_id", "severity"),
        "sample_id",
        "left",
    )


def annotate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate each distinct site and allele set in the call history with population IDs, then clinical IDs."""
    tables = StudyTables(spark, folder)
    annotated = catalogues.annotate_ids(
        _load_unannotated_sites(tables), *map(tables.catalogue, CATALOGUES)
    )
    return annotated.withColumnRenamed("snpid", "ids")


def ids_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``annotate_ids`` from a catalogue store, so the lookup shuffles only the called sites."""
    tables = StudyTables(spark, folder)
    catalogue_store = CatalogueStore(spark, new_scratch_path(spark, "catalogues"))
    run_concurrently(
        spark,
        *(
            partial(catalogue_store.replace, name, tables.catalogue(name))
            for name in CATALOGUES
        )
    )
    annotated = catalogues.annotate_from_sites(
        _load_unannotated_sites(tables), *map(catalogue_store.sites, CATALOGUES)
    )
    return annotated.withColumnRenamed("snpid", "ids")


def annotate_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate each SNP allele in the call history with its region relative to each nearby transcript."""
    tables = StudyTables(spark, folder)
    annotated = effects.annotate_regions(
        effects.snp_alleles(tables["sample_calls"]), tables["transcripts"]
    )
    return annotated.select(
        *ALLELE_KEY, "transcript_id", "gene_id", "region", "splice_region", "distance"
    )


def coding_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the protein change per transcript for each coding SNP allele in the call history."""
    tables = StudyTables(spark, folder)
    alleles = effects.snp_alleles(tables["sample_calls"])
    annotated = effects.annotate_effects(
        alleles, tables["transcripts"], tables["genome_tiles"], flank=0
    )
    columns = (
        "cds_pos",
        "main_effect AS effect",
        "main_impact AS impact",
        "exon_rank",
        "hgvs_c",
        "hgvs_p",
    )
    return annotated.where("region = 'coding_sequence_variant'").selectExpr(
        *ALLELE_KEY, "transcript_id", *columns
    )


def describe_indels(annotated: DataFrame) -> DataFrame:
    """Select the regions, coding effect, impact and protein for each indel allele and transcript."""
    return annotated.selectExpr(
        *ALLELE_KEY,
        "transcript_id",
        "regions",
        "coding_effect AS effect",
        "impact",
        "protein"
    )


def indel_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the effect of each indel in the call history on each nearby transcript."""
    tables = StudyTables(spark, folder)
    alleles = store(indel_alleles(tables["sample_calls"]))
    return describe_indels(
        annotate_indels(alleles, tables["transcripts"], tables["genome_tiles"])
    )


def effect_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the merged cohort's predicted effects by gene, by effect and by impact."""
    tables = StudyTables(spark, folder)
    alleles = effects.snp_alleles(
        filtering.select_variant_type(
            merging.filter_canonical_contigs(_load_latest_calls(tables))
        )
    )
    return effects.effect_summary(
        effects.annotate_effects(alleles, tables["transcripts"], tables["genome_tiles"])
    )
