"""Queries over the genotyped cohort: dosages, quality control (QC) and population structure."""

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.contigs import is_autosome
from exospark.operators import ancestry, carriers, pruning, qc
from exospark.operators.filtering import get_latest_calls, select_variant_type
from exospark.operators.genotypes import (
    LOCUS,
    GenotypeSet,
    extract_variants,
    to_genotypes,
)
from exospark.operators.merging import filter_canonical_contigs
from exospark.operators.samples import sample_sheet
from exospark.plans import study
from exospark.plans.outputs import RunFolder
from exospark.plans.relatives import select_unrelated
from exospark.runtime import new_scratch_path, ensure_parallelism
from exospark.sources.delimited import write_removal_list
from exospark.sources.stores import save_genotypes
from exospark.sources.tables import StudyTables

_GENOTYPE_COUNTS = ("n_hom_ref", "n_het", "n_hom_alt")


def quality_control(spark: SparkSession, folder: str) -> qc.QualityControl:
    """Apply the combined sample and variant QC filters to the cohort."""
    return qc.QualityControl(StudyTables(spark, folder).stored_genotypes())


def controlled_genotypes(spark: SparkSession, folder: str) -> GenotypeSet:
    """Return checkpointed genotypes for the samples and variants that pass QC."""
    return quality_control(spark, folder).passed.stored()


def ancestry_components(genotypes: GenotypeSet) -> ancestry.Components:
    """Compute principal components from the LD-pruned autosomal variants."""
    autosomal = genotypes.where(is_autosome())
    return ancestry.pca(
        extract_variants(autosomal, pruning.ld_prune(autosomal).where("kept"))
    )


def genotype_dosages(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each record to biallelic dosages of its most frequent ALT allele."""
    return to_genotypes(StudyTables(spark, folder).cohort()).variants.selectExpr(
        *LOCUS,
        "ref",
        "alt",
        "concat_ws(':', contig, pos, ref, alt) AS variant_key",
        "dosages",
    )


def sample_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sample's missing genotype rate before applying any sample list or filter."""
    report = qc.sample_missingness(to_genotypes(StudyTables(spark, folder).cohort()))
    return report.select(
        "sample_id", "n_variants", "n_missing", "missing_rate", "passes"
    )


def call_rate_and_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each variant's missingness and sex-aware minor allele frequency across all samples."""
    return qc.assess_variants(StudyTables(spark, folder).genotypes()).variants.select(
        *LOCUS,
        "missing_rate",
        "passes_missing",
        "n_alleles",
        "alt_freq",
        "maf",
        "passes_maf",
    )


def hardy_weinberg(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Hardy-Weinberg exact test for each variant across all samples."""
    variant_metrics = qc.assess_variants(
        StudyTables(spark, folder).genotypes()
    ).variants
    return variant_metrics.selectExpr(
        *LOCUS, *_GENOTYPE_COUNTS, "hwe_p", "passes_hwe AS passes"
    )


def sex_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each retained sample's recorded sex and the sex inferred from chromosome X."""
    genotypes = StudyTables(spark, folder).genotypes(kept_only=True, where=qc.IS_CHR_X)
    with RunFolder.fresh(spark, "sex-check") as run:
        return study.run_sex_check(run, genotypes)


def heterozygosity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each retained sample's autosomal inbreeding coefficient and write the outliers to a removal list."""
    genotypes = StudyTables(spark, folder).genotypes(
        kept_only=True, where=is_autosome()
    )
    report = qc.heterozygosity_outliers(genotypes)
    with RunFolder.fresh(spark, "heterozygosity") as run:
        run.export(
            "remove", lambda path: write_removal_list(report.where("low_het"), path)
        )
    return report


def qc_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Report the removal counts and remaining genotyping rate for each QC step."""
    return quality_control(spark, folder).attrition()


def variant_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minor allele frequency and chi-squared Hardy-Weinberg test for each variant that passes QC."""
    qc_genotypes = quality_control(spark, folder).passed
    return qc.variant_stats(qc_genotypes.variants).select(
        *LOCUS, *_GENOTYPE_COUNTS, "maf", "chi2", "hwepval"
    )


def ld_prune(spark: SparkSession, folder: str) -> DataFrame:
    """LD-prune the variants that pass QC, then write and return which are retained."""
    with RunFolder.fresh(spark, "pruning") as run:
        return study.prune_variants(run, controlled_genotypes(spark, folder))


def ld_prune_single_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Run LD pruning in a single parallel pass; results may differ slightly from ``ld_prune``."""
    return pruning.ld_prune_single_pass(controlled_genotypes(spark, folder))


def relationship_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the genetic relationship matrix for the samples that pass QC."""
    return ancestry.relationship_matrix(quality_control(spark, folder).passed)


def ancestry_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's scores on the top 20 principal components, with the explained variance per component."""
    return ancestry_components(controlled_genotypes(spark, folder)).long_table(spark)


def ancestry_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Run the LD pruning and PCA job and return the covariates it writes."""
    with RunFolder.fresh(spark, "ancestry") as run:
        return study.derive_covariates(run, controlled_genotypes(spark, folder))


def unrelated_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relatives, family and membership in the unrelated subset for each sample that passes QC."""
    job_dir = new_scratch_path(spark, "unrelated")
    save_genotypes(quality_control(spark, folder).passed, f"{job_dir}/controlled")
    return select_unrelated(spark, f"{job_dir}/controlled", f"{job_dir}/output")


def _variants_passing_qc(genotypes: carriers.CarrierSet) -> DataFrame:
    dense_variants = carriers.with_dosages(carriers.control_carriers(genotypes))
    return dense_variants.select(
        *LOCUS, "snpid", "ref", "alt", "n_called", "hwe_p", "maf", "dosages"
    )


def sparse_cohort_qc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's variants that pass QC, using joins instead of collecting samples to the driver."""
    tables = StudyTables(spark, folder)
    records = ensure_parallelism(tables["cohort_variants"], *LOCUS)
    header = tables["cohort_samples"]
    samples = sample_sheet(header, tables["sample_lists"], tables["phenotypes"])
    return _variants_passing_qc(carriers.cohort_to_carriers(records, header, samples))


def sparse_merge_qc(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest calls and return the variants that pass QC, building dense dosages only for those."""
    tables = StudyTables(spark, folder)
    calls = tables["sample_calls"]
    samples = sample_sheet(
        calls.select("sample_id").distinct(),
        tables["sample_lists"],
        tables["phenotypes"],
    )
    snps = select_variant_type(get_latest_calls(filter_canonical_contigs(calls)))
    return _variants_passing_qc(carriers.merge_to_carriers(snps, samples))
