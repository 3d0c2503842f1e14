"""Read a study from a folder of Parquet tables, with one ``<name>.parquet`` per entry in ``schemas.TABLES``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from exospark import schemas
from exospark.functions.expressions import with_sql_columns, text
from exospark.operators.alignments import deduplicate_reads
from exospark.operators.genotypes import (
    LOCUS,
    Cohort,
    GenotypeSet,
    select_people,
    to_genotypes,
)
from exospark.operators.samples import MAX_PEOPLE, Person, collect_people, sample_sheet
from exospark.operators.trimming import PAIR_COLUMNS
from exospark.runtime import (
    collect_bounded,
    create_local_table,
    run_concurrently,
    ensure_parallelism,
)


@dataclass(frozen=True)
class StudyTables:
    """Reader for a study's tables, either raw via ``tables[name]`` or converted to operator inputs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def pairs(self) -> DataFrame:
        """Return deduplicated read pairs."""
        return self["read_pairs"].select(*PAIR_COLUMNS).distinct()

    def reads(self, *columns: str) -> DataFrame:
        """Return deduplicated alignments with the read key and ``columns`` (all columns by default)."""
        return deduplicate_reads(self["alignments"], *columns)

    def catalogue(self, name: str) -> DataFrame:
        """Return the known variants in the named catalogue: 'population' or 'clinical'."""
        return self["known_variants"].where(f"catalogue = {text(name)}")

    def cohort(self) -> Cohort:
        """Return the cohort's records with its samples in column order."""
        sample_rows = collect_bounded(
            self["cohort_samples"].select("column_no", "sample_id"),
            MAX_PEOPLE,
            "samples",
        )
        records_df = ensure_parallelism(self["cohort_variants"], *LOCUS)
        records_df = with_sql_columns(
            records_df, format="'GT'", genotypes="array_join(genotypes, '\t', '.')"
        )
        return Cohort(
            records_df, tuple(sample_id for _, sample_id in sorted(sample_rows))
        )

    def people(self, with_phenotypes: bool = True) -> tuple[Person, ...]:
        """Return the genotyped samples with metadata from the sample lists and, optionally, the phenotype table."""
        phenotypes_df = (
            self["phenotypes"]
            if with_phenotypes
            else create_local_table(self.spark, [], schemas.PHENOTYPES)
        )
        return collect_people(
            sample_sheet(self["cohort_samples"], self["sample_lists"], phenotypes_df)
        )

    def phenotyped(self, trait: str) -> tuple[Person, ...]:
        """Return the genotyped samples with all phenotype columns, using ``trait`` as their severity."""
        phenotypes_df = self.spark.read.parquet(self.path("phenotypes"))
        return collect_people(
            sample_sheet(
                self["cohort_samples"], self["sample_lists"], phenotypes_df, trait, True
            )
        )

    def genotypes(
        self,
        kept_only: bool = False,
        with_phenotypes: bool = False,
        where: str = "true",
    ) -> GenotypeSet:
        """Return dosages for the records matching ``where``, limited to samples on the keep list if ``kept_only``."""
        cohort, samples = run_concurrently(
            self.spark, self.cohort, lambda: self.people(with_phenotypes)
        )
        samples = [sample for sample in samples if sample.on_keep or not kept_only]
        return to_genotypes(cohort.with_records(cohort.records.where(where)), samples)

    def stored_genotypes(self) -> GenotypeSet:
        """Return checkpointed dosages for all samples, with their phenotypes."""
        return select_people(
            *run_concurrently(
                self.spark, lambda: to_genotypes(self.cohort()).stored(), self.people
            )
        )
