"""Reports that join a file of association results to the annotated cohort."""

from pyspark.sql import DataFrame, SparkSession

from exospark.operators import extraction, results
from exospark.plans import study
from exospark.plans.outputs import RunFolder
from exospark.sources.tables import StudyTables


def _load_reportable_results(spark: SparkSession, folder: str) -> DataFrame:
    return results.filter_results(
        StudyTables(spark, folder)["assoc_results"].drop("maf", "effect")
    )


def manhattan_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points for the Manhattan plot."""
    return results.manhattan_points(_load_reportable_results(spark, folder))


def qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points for the QQ plot."""
    return results.qq_points(_load_reportable_results(spark, folder))


def genomic_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the genomic inflation factor, overall and per chromosome."""
    return results.genomic_inflation(_load_reportable_results(spark, folder))


def position_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the significant and full position lists, ranked by ascending p-value."""
    with RunFolder.fresh(spark, "position-lists") as run:
        return study.write_position_lists(run, _load_reportable_results(spark, folder))


def significant_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cohort's records at the nominally significant positions, and return their alleles and ANN."""
    positions = results.positions(
        _load_reportable_results(spark, folder), results.NOMINAL_P
    )
    with RunFolder.fresh(spark, "extract") as run:
        records = study.write_vcf_subset(
            run, "significant", StudyTables(spark, folder).cohort(), positions
        )
    return extraction.extract_fields(records).toDF("contig", "pos", "ref", "alt", "ann")


def explode_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the cohort's ANN values into one row per entry."""
    return extraction.explode_annotations(StudyTables(spark, folder)["cohort_variants"])


def variant_gene_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the extraction job, and return each tested record with its distinct gene-level effects."""
    with RunFolder.fresh(spark, "gene-report") as run:
        return study.report_genes(
            run,
            _load_reportable_results(spark, folder),
            StudyTables(spark, folder).cohort(),
        )


def gene_association_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the association results by gene."""
    records = StudyTables(spark, folder)["cohort_variants"]
    return extraction.gene_association_summary(
        _load_reportable_results(spark, folder), records
    )
