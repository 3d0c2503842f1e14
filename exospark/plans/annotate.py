"""Stage 4: annotate every cohort record with known variant ids and predicted effects."""

from collections.abc import Callable
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from exospark import schemas
from exospark.functions.expressions import (
    with_sql_columns,
    concat_distinct,
    aggregate_by,
)
from exospark.operators.catalogues import annotate_from_sites, rename_contigs
from exospark.operators.effects import (
    annotate_effects,
    attach_effects,
    effect_summary,
    snp_alleles,
)
from exospark.operators.genome import MAX_CONTIGS
from exospark.operators.genotypes import Cohort
from exospark.operators.indel_effects import annotate_indels, indel_alleles
from exospark.operators.merging import SITE
from exospark.plans.outputs import RunFolder
from exospark.runtime import (
    collect_bounded,
    create_local_table,
    run_concurrently,
    store,
)
from exospark.sources.catalogue_store import load_catalogue_sites
from exospark.sources.delimited import read_renames, write_table
from exospark.sources.stores import load_cohort, load_genome, load_table, save_cohort
from exospark.sources.vcf import (
    read_cohort_vcf,
    read_sites,
    rename_contig_lines,
    write_cohort_vcf,
)

ANNOTATED_VCF = "annotated.vcf"
DEFAULT_CONTIG_RENAMES = {"chrM": "chrMT"}


@dataclass(frozen=True)
class AnnotationFiles:
    """Paths to the two catalogues, the transcript table, the genome and an optional contig name mapping.

    A catalogue is a sites-only VCF or its directory in a catalogue store, which avoids a parse and shuffle per run.
    """

    population: str
    clinical: str
    transcripts: str
    genome: str
    renames: str | None = None


def _load_contig_renames(spark: SparkSession, files: AnnotationFiles) -> DataFrame:
    if files.renames:
        return (
            read_renames(spark, files.renames).select("old_name", "new_name").dropna()
        )
    return create_local_table(
        spark, DEFAULT_CONTIG_RENAMES.items(), "old_name string, new_name string"
    )


def _with_catalogue_ids(records: DataFrame, catalogue: str) -> DataFrame:
    return annotate_from_sites(
        records, load_catalogue_sites(records.sparkSession, catalogue)
    )


def annotate_cohort(
    spark: SparkSession, cohort: str, files: AnnotationFiles, output: str
) -> Cohort:
    """Annotate the cohort VCF or store at ``cohort``, preserving genotypes, filters and other INFO fields.

    Writes a compressed VCF after each step: ``renamed.vcf`` (also saved as the store ``renamed`` for region queries),
    ``population_ids.vcf``, ``clinical_ids.vcf`` and ``annotated.vcf``, which is read back and returned. Also writes
    the ``effects`` table and its counts, ``effect_summary``.
    """
    with RunFolder(spark, output, [cohort, *astuple(files)]) as run:
        source, renames = load_cohort(spark, cohort), _load_contig_renames(spark, files)
        rename_map = dict(
            sorted(collect_bounded(renames, MAX_CONTIGS, "renames"), reverse=True)
        )
        source = replace(source, meta=rename_contig_lines(source.meta, rename_map))

        def run_vcf_step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
            return run.keep(
                name,
                build,
                lambda records, path: write_cohort_vcf(
                    source.with_records(records), path
                ),
                lambda session, path: read_cohort_vcf(session, path).records,
            )

        def add_ids() -> DataFrame:
            records_with_ids = renamed
            for name, path in (
                ("population_ids.vcf", files.population),
                ("clinical_ids.vcf", files.clinical),
            ):
                records_with_ids = run_vcf_step(
                    name, partial(_with_catalogue_ids, records_with_ids, path)
                )
            return records_with_ids

        def predict_effects() -> DataFrame:
            transcripts = load_table(spark, files.transcripts, schemas.TRANSCRIPTS)
            return annotate_effects(
                snp_alleles(renamed), transcripts, load_genome(spark, files.genome)
            )

        renamed = run_vcf_step(
            "renamed.vcf", lambda: rename_contigs(source.records, renames)
        )
        run.export(
            "renamed", lambda path: save_cohort(source.with_records(renamed), path)
        )
        records_with_ids, effects = run_concurrently(
            spark, add_ids, lambda: run.keep("effects", predict_effects)
        )
        run.export(
            "effect_summary",
            lambda path: write_table(effect_summary(effects), path, "\t"),
        )
        run_vcf_step(ANNOTATED_VCF, lambda: attach_effects(records_with_ids, effects))
    return read_cohort_vcf(spark, run.path(ANNOTATED_VCF))


def annotate_called_indels(
    spark: SparkSession, vcfs: str, transcripts: str, genome: str, output: str
) -> DataFrame:
    """Predict the effects on nearby transcripts of each indel in the VCF files under ``vcfs``.

    Writes and returns the ``effects`` table. Also writes the indel sites with their ANN entries to the compressed
    ``indels.vcf``, and counts by gene, effect and impact to ``gene_effects``.
    """

    def predict_effects() -> DataFrame:
        alleles = store(indel_alleles(read_sites(spark, vcfs)))
        return annotate_indels(
            alleles,
            load_table(spark, transcripts, schemas.TRANSCRIPTS),
            load_genome(spark, genome),
        )

    with RunFolder(spark, output, [vcfs, transcripts, genome]) as run:
        effects = run.table("effects", predict_effects)
        sites = aggregate_by(
            effects, SITE, alt=concat_distinct("collect_set(allele)", ",")
        )
        site_records = with_sql_columns(
            sites, **dict.fromkeys(("snpid", "qual", "filters", "info"), "string(NULL)")
        )
        run.export(
            "indels.vcf",
            partial(
                write_cohort_vcf, Cohort(attach_effects(site_records, effects), ())
            ),
        )
        terms = with_sql_columns(
            effects.where("transcript_id != ''"), effect="explode(split(effect, '&'))"
        )
        group_keys = ["gene_id", "gene", "effect", "impact"]
        counts = aggregate_by(
            terms,
            group_keys,
            n_entries="count(*)",
            n_alleles="count(DISTINCT contig, pos, ref, allele)",
        )
        run.export(
            "gene_effects",
            lambda path: write_table(counts, path, "\t", order=group_keys),
        )
    return effects
