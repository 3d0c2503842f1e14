"""Severity association and linkage disequilibrium (LD) queries on the QC-filtered cohort."""

from pyspark.sql import DataFrame, SparkSession

from exospark.operators import association, linkage
from exospark.operators.ancestry import build_covariates, phenotype_covariates
from exospark.operators.association import Design
from exospark.operators.extraction import with_genes
from exospark.operators.genotypes import LOCUS, GenotypeSet
from exospark.operators.results import balanced_results, filter_results
from exospark.plans import study
from exospark.plans.outputs import RunFolder
from exospark.queries.cohort import (
    ancestry_components,
    controlled_genotypes,
    quality_control,
)
from exospark.runtime import materialize, new_scratch_path, run_concurrently
from exospark.sources.delimited import write_table
from exospark.sources.stores import save_genotypes
from exospark.sources.tables import StudyTables

# The study's candidate SNP on chromosome 3, identified by its population and clinical IDs.
INDEX_SNP = "kv9900000024;99000024"


def _load_genotypes_and_covariates(
    spark: SparkSession, folder: str
) -> tuple[GenotypeSet, DataFrame]:
    genotypes = controlled_genotypes(spark, folder)
    return genotypes, build_covariates(spark, ancestry_components(genotypes))


def null_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the null model, which regresses severity on sex, age and ancestry only."""
    model = Design(*_load_genotypes_and_covariates(spark, folder)).null_model()
    with RunFolder.fresh(spark, "null-model") as run:
        run.export("null_model", lambda path: write_table(model.coalesce(1), path))
    return model


def ordinal_gwas(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the genotypes and covariates, run the association job on them, and return its p-values."""
    with RunFolder(spark, output or new_scratch_path(spark, "association")) as run:
        genotypes = controlled_genotypes(spark, folder)
        run.export(study.GENOTYPES, lambda path: save_genotypes(genotypes, path))
        covariates = build_covariates(spark, ancestry_components(genotypes))
        run.export(
            study.COVARIATES, lambda path: write_table(covariates.coalesce(1), path)
        )
    return study.associate(
        spark, run.path(study.GENOTYPES), run.path(study.COVARIATES), run.root
    )


def gwas_without_ancestry(
    spark: SparkSession,
    folder: str,
    response: str = "severity",
    terms: tuple[str, ...] = ("sex", "age"),
) -> DataFrame:
    """Run the GWAS without ancestry adjustment to assess its effect. ``response`` can be any phenotype."""
    genotypes, people = run_concurrently(
        spark,
        lambda: quality_control(spark, folder).passed,
        lambda: StudyTables(spark, folder).phenotyped(response),
    )
    design = Design(
        genotypes, phenotype_covariates(spark, people, response), response, terms
    )
    return association.ordinal_gwas(genotypes, design).selectExpr(
        *LOCUS,
        f"{design.model.n_people}L AS n_people",
        "effect",
        "lrt",
        "pval",
        "converged",
    )


def score_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Run a fast, approximate score test on each variant to select candidates for the full test."""
    genotypes, covariates = _load_genotypes_and_covariates(spark, folder)
    return association.score_screen(genotypes, Design(genotypes, covariates))


def conditional_gwas(
    spark: SparkSession, folder: str, index_snp: str = INDEX_SNP
) -> DataFrame:
    """Retest the candidate region with the index SNP as a covariate."""
    return association.conditional_gwas(
        *_load_genotypes_and_covariates(spark, folder), index_snp
    )


def gene_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Run a per-gene burden test on the rare protein-altering alleles that the MAF filter would drop."""
    genotypes = quality_control(spark, folder).assessed.where(
        "passes_missing AND passes_hwe"
    )
    design = Design(genotypes, phenotype_covariates(spark, genotypes.people))
    return association.gene_burden(
        genotypes, StudyTables(spark, folder)["cohort_variants"], design
    )


def candidate_linkage(
    spark: SparkSession, folder: str, index_snp: str = INDEX_SNP
) -> DataFrame:
    """Write and return the LD between the index SNP and every variant within 1,000 kb."""
    with RunFolder.fresh(spark, "linkage") as run:
        return study.report_linkage(
            run,
            controlled_genotypes(spark, folder),
            study.StudySettings(index_snp=index_snp),
        )


def regional_association(
    spark: SparkSession, folder: str, index_snp: str = INDEX_SNP
) -> DataFrame:
    """Return each variant near the index SNP with its LD, partner study p-value and genes."""
    tables = StudyTables(spark, folder)
    ld_pairs = linkage.ld_r2(controlled_genotypes(spark, folder), index_snp)
    region = materialize(
        ld_pairs.selectExpr(
            "chr", "bp_a AS index_pos", "bp_b AS pos", "snp_b AS snpid", "r2"
        )
    )
    partner_results = balanced_results(
        tables["assoc_results"].select("chr", "pos", "hwepval", "pval")
    )
    annotated_region = with_genes(region, tables["cohort_variants"]).join(
        partner_results, ["chr", "pos"], "left"
    )
    return annotated_region.select(*region.columns, "pval", "genes")


def linked_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return all variant pairs within 1,000 kb with an r2 of at least 0.2."""
    return linkage.linked_pairs(controlled_genotypes(spark, folder))


def clumps(spark: SparkSession, folder: str) -> DataFrame:
    """Clump the partner study's significant SNPs into independent signals using this cohort's LD."""
    partner_results = filter_results(StudyTables(spark, folder)["assoc_results"])
    return linkage.clump(controlled_genotypes(spark, folder), partner_results)
