"""Stage 5: identify the SNPs and genes associated with the trait, given the annotated cohort and phenotypes.

Each step takes DataFrames and a ``RunFolder``, and has a file-based entry point further down. ``run_study`` runs
all steps end to end.
"""

from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from exospark import schemas
from exospark.functions.contigs import locus_sort_keys
from exospark.functions.expressions import with_sql_columns, aggregate_by, text
from exospark.operators import results as result_tables
from exospark.operators import tiles
from exospark.operators.ancestry import build_covariates, component_names, pca
from exospark.operators.association import RESULT_SCHEMA, Design, association_results
from exospark.operators.carriers import (
    control_carriers,
    merge_to_carriers,
    to_genotype_set,
)
from exospark.operators.extraction import (
    extract_fields,
    extract_positions,
    variant_report,
    with_genes,
)
from exospark.operators.filtering import select_variant_type
from exospark.operators.genotypes import (
    LOCUS,
    VARIANT_COLUMNS,
    Cohort,
    GenotypeSet,
    extract_variants,
    select_chromosome,
    select_people,
    to_genotypes,
)
from exospark.operators.linkage import LinkageWindow, ld_r2
from exospark.operators.merging import filter_canonical_contigs
from exospark.operators.pruning import PruneSettings, ld_prune
from exospark.operators.qc import IS_CHR_X, QcLimits, QualityControl, check_sex
from exospark.operators.samples import (
    Person,
    collect_people,
    to_sample_sheet,
    sample_sheet,
)
from exospark.plans.outputs import RunFolder, require_complete
from exospark.runtime import create_local_table, materialize, run_concurrently
from exospark.sources.delimited import (
    read_phenotypes,
    read_sample_lists,
    read_table,
    write_list,
    write_table,
)
from exospark.sources.packed import write_packed
from exospark.sources.ped import write_ped
from exospark.sources.stores import (
    load_carriers,
    load_cohort,
    load_genotypes,
    load_table,
    save_carriers,
    save_genotype_tables,
    save_genotypes,
)
from exospark.sources.vcf import read_sample_vcfs, write_cohort_vcf

GENOTYPES = "genotypes"
COVARIATES = "covariates"

_QC_OUTPUTS = ("sex_check", "imputed_sex", GENOTYPES, "people", "attrition")
_ANCESTRY_OUTPUTS = (
    "kept_variants",
    "pruned_variants",
    "pruned_genotypes",
    "components",
    "eigenvalues",
    COVARIATES,
)
_GENE_OUTPUTS = (
    "tested.vcf",
    "tested_fields",
    "significant.vcf",
    "significant_fields",
    "gene_report",
)
_LINKAGE_SCHEMA = "chr int, bp_a bigint, snp_a string, bp_b bigint, snp_b string, n_people bigint, r2 double"
_COMBINED_SCHEMA = """
    chr int, pos bigint, snpid string, effect double, pval double, partner_pval double, combined_pval double,
    q_value double, replicated boolean"""


@dataclass(frozen=True)
class PeopleFiles:
    """Paths to the phenotype file and optional sample lists. Without a keep list, all samples are kept."""

    phenotypes: str
    keep: str | None = None
    remove: str | None = None
    sex: str | None = None


@dataclass(frozen=True)
class StudySettings:
    """Study parameters. Linkage disequilibrium (LD) is only computed if ``index_snp`` is set.

    The model regresses the phenotype column ``trait`` on the ``terms`` columns and the leading ancestry components.
    A term is categorical if it contains text or is listed in ``categorical``.
    """

    trait: str = "severity"
    terms: tuple[str, ...] = ("sex", "age")
    categorical: tuple[str, ...] = ()
    limits: QcLimits = QcLimits()
    pruning: PruneSettings = PruneSettings()
    n_components: int = 20
    n_covariate_components: int = 10
    n_hits: int = 30
    index_snp: str | None = None
    index_chromosome: int = 3
    linkage: LinkageWindow = LinkageWindow()


def load_sample_sheet(
    samples: DataFrame,
    files: PeopleFiles,
    trait: str = "severity",
    whole_lines: bool = False,
) -> DataFrame:
    """Build the sample sheet for the genotyped ``samples`` from the manually maintained files."""
    spark = samples.sparkSession
    sample_lists = read_sample_lists(
        spark, keep=files.keep, remove=files.remove, sex=files.sex
    )
    sheet = sample_sheet(
        samples,
        sample_lists,
        read_phenotypes(spark, files.phenotypes, trait),
        trait,
        whole_lines,
    )
    return sheet if files.keep else with_sql_columns(sheet, on_keep="true")


def _load_people(cohort: Cohort, files: PeopleFiles, trait: str) -> tuple[Person, ...]:
    samples = create_local_table(
        cohort.records.sparkSession, zip(cohort.samples), "sample_id string"
    )
    return collect_people(load_sample_sheet(samples, files, trait, whole_lines=True))


def _write_sex_reports(run: RunFolder, sex_check: DataFrame) -> DataFrame:
    report = materialize(sex_check)
    run.export(
        "sex_check", lambda path: write_table(report, path, "\t", order=["sample_id"])
    )
    columns = ["sample_id", "sample_id", "imputed_sex"]
    run.export(
        "imputed_sex", lambda path: write_list(report, path, columns, ["sample_id"])
    )
    return report


def run_sex_check(run: RunFolder, genotypes: GenotypeSet) -> DataFrame:
    """Write ``sex_check`` and the ``imputed_sex`` list for samples on the keep list. Return ``sex_check``."""
    x_genotypes = select_people(
        genotypes.where(IS_CHR_X),
        (person for person in genotypes.people if person.on_keep),
    )
    return _write_sex_reports(run, check_sex(x_genotypes))


def run_quality_control(
    run: RunFolder, cohort: Cohort, files: PeopleFiles, settings: StudySettings
) -> GenotypeSet:
    """Write the sex reports, ``attrition``, and the ``people`` and ``genotypes`` that pass QC. Return the genotypes."""
    if run.finished(*_QC_OUTPUTS):
        return load_genotypes(run.spark, run.path(GENOTYPES))
    raw_genotypes = select_people(
        *run_concurrently(
            run.spark,
            to_genotypes(cohort).stored,
            lambda: _load_people(cohort, files, settings.trait),
        )
    )
    run.meanwhile(lambda: run_sex_check(run, raw_genotypes))
    qc = QualityControl(raw_genotypes, settings.limits)
    passed = qc.passed.stored()
    run.export(GENOTYPES, lambda path: save_genotypes(passed, path))
    run.export(
        "people",
        lambda path: write_table(
            to_sample_sheet(run.spark, passed.people).coalesce(1), path
        ),
    )
    run.export("attrition", lambda path: write_table(qc.attrition(), path, "\t"))
    return passed


def control_in_tiles(
    run: RunFolder, cohort: Cohort, files: PeopleFiles, settings: StudySettings
) -> None:
    """Write the same outputs as ``run_quality_control``, keeping samples and their metadata in DataFrames."""
    header = create_local_table(
        run.spark,
        enumerate(sorted(cohort.samples)),
        "column_no bigint, sample_id string",
    )
    sheet = load_sample_sheet(header, files, settings.trait, whole_lines=True).join(
        header, "sample_id"
    )
    tiled = tiles.to_tiles(to_genotypes(cohort).variants, sheet)
    run.meanwhile(
        lambda: _write_sex_reports(
            run, tiles.check_sex(tiled.keep(tiled.sheet.where("on_keep")))
        )
    )
    qc = tiles.TiledControl(tiled, settings.limits)
    people = qc.left.sheet
    columns = (*VARIANT_COLUMNS, "n_called", "hwe_p", "maf")
    run.export(
        GENOTYPES,
        lambda path: save_genotype_tables(qc.passed().select(*columns), people, path),
    )
    run.export(
        "people",
        lambda path: write_table(people.drop("phenotypes"), path, order=["sample_id"]),
    )
    run.export("attrition", lambda path: write_table(qc.attrition(), path, "\t"))


def prune_variants(
    run: RunFolder, genotypes: GenotypeSet, settings: PruneSettings = PruneSettings()
) -> DataFrame:
    """Run LD pruning, write ``kept_variants`` and ``pruned_variants``, and return all loci with a ``kept`` flag."""
    flagged_loci = materialize(ld_prune(genotypes, settings))
    for name, condition in {
        "kept_variants": "kept",
        "pruned_variants": "NOT kept",
    }.items():
        run.export(
            name,
            partial(
                write_list,
                flagged_loci.where(condition),
                columns=LOCUS,
                order=locus_sort_keys(),
            ),
        )
    return flagged_loci


def derive_covariates(
    run: RunFolder, genotypes: GenotypeSet, settings: StudySettings = StudySettings()
) -> DataFrame:
    """Run LD pruning and PCA, and return the covariates as string columns.

    Writes ``pruned_genotypes``, ``components``, ``eigenvalues`` and ``covariates``.
    """
    spark = run.spark
    if not run.finished(*_ANCESTRY_OUTPUTS):
        pruned = extract_variants(
            genotypes, prune_variants(run, genotypes, settings.pruning).where("kept")
        )
        run.export("pruned_genotypes", lambda path: save_genotypes(pruned, path))
        components = pca(pruned, settings.n_components)
        tables = {
            COVARIATES: build_covariates(
                spark, components, settings.n_covariate_components, settings.trait
            ),
            "components": components.wide_table(spark, settings.n_components),
            "eigenvalues": create_local_table(
                spark,
                enumerate(components.eigenvalues, 1),
                "component int, eigenvalue double",
            ),
        }
        for name, table in tables.items():
            run.export(name, partial(write_table, table.coalesce(1)))
    return read_table(spark, run.path(COVARIATES))


def _build_design(
    genotypes: GenotypeSet, covariates: DataFrame, settings: StudySettings
) -> Design:
    terms = [*settings.terms, *component_names(settings.n_covariate_components)]
    return Design(genotypes, covariates, settings.trait, terms, settings.categorical)


def fit_models(run: RunFolder, genotypes: GenotypeSet, design: Design) -> DataFrame:
    """Write ``null_model`` and the per-variant association results, ``pvalues``. Return ``pvalues``."""
    run.export(
        "null_model", lambda path: write_table(design.null_model().coalesce(1), path)
    )
    return run.keep(
        "pvalues",
        lambda: association_results(genotypes, design),
        lambda results, path: write_table(results, path, order=["chr", "pos"]),
        lambda spark, path: read_table(spark, path, RESULT_SCHEMA),
    )


def write_position_lists(run: RunFolder, results: DataFrame) -> DataFrame:
    """Write ``significant_positions`` and ``all_positions`` sorted by ascending p-value, and return both lists."""
    position_lists = result_tables.position_lists(results)
    for name in ("significant", "all"):
        positions = position_lists.where(f"list_name = {text(name)}")
        run.export(
            f"{name}_positions",
            partial(write_list, positions, columns=LOCUS, order=["line_no"]),
        )
    return position_lists


def report_results(run: RunFolder, results: DataFrame, n_hits: int = 30) -> DataFrame:
    """Write ``manhattan``, ``qq``, the position lists and ``top_hits``. Return ``top_hits``.

    Expects ``results`` to be filtered and materialized.
    """
    run.export(
        "manhattan",
        lambda path: write_table(result_tables.manhattan_points(results), path),
    )
    run.export("qq", lambda path: write_table(result_tables.qq_points(results), path))
    if not run.finished("significant_positions", "all_positions"):
        run.meanwhile(lambda: write_position_lists(run, results))
    hits = materialize(result_tables.top_hits(results, n_hits))
    run.export("top_hits", lambda path: write_table(hits, path))
    return hits


def write_vcf_subset(
    run: RunFolder, name: str, cohort: Cohort, positions: DataFrame
) -> DataFrame:
    """Write the records at ``positions`` to ``<name>.vcf`` and ``<name>_fields``, and return them."""
    records = materialize(extract_positions(cohort.records, positions))
    run.export(
        f"{name}.vcf", lambda path: write_cohort_vcf(cohort.with_records(records), path)
    )
    run.export(
        f"{name}_fields", lambda path: write_table(extract_fields(records), path, "\t")
    )
    return records


def report_genes(run: RunFolder, results: DataFrame, cohort: Cohort) -> DataFrame:
    """Export the ``tested`` and ``significant`` records, and write and return ``gene_report`` for the tested set."""
    tested_records = write_vcf_subset(
        run, "tested", cohort, result_tables.positions(results)
    )
    report = variant_report(tested_records)
    run.export(
        "gene_report",
        lambda path: write_table(report, path, quote=True, order=locus_sort_keys()),
    )
    significant_positions = result_tables.positions(results, result_tables.NOMINAL_P)
    write_vcf_subset(
        run, "significant", cohort.with_records(tested_records), significant_positions
    )
    return report


def report_linkage(
    run: RunFolder, genotypes: GenotypeSet, settings: StudySettings
) -> DataFrame:
    """Write the index SNP's chromosome to ``index_chromosome``, then write and return its LD table, ``linkage``."""
    chromosome_genotypes = select_chromosome(genotypes, settings.index_chromosome)
    run.export(
        "index_chromosome", lambda path: save_genotypes(chromosome_genotypes, path)
    )
    return run.keep(
        "linkage",
        lambda: ld_r2(genotypes, settings.index_snp, settings.linkage),
        lambda ld_pairs, path: write_table(
            ld_pairs, path, "\t", order=["chr", "bp_a", "bp_b"]
        ),
        lambda spark, path: read_table(spark, path, _LINKAGE_SCHEMA, "\t"),
    )


def filter_cohort(
    spark: SparkSession,
    cohort: str,
    files: PeopleFiles,
    output: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run the sex check on a cohort VCF or store, and keep the samples and variants that pass QC.

    There is no fixed limit on the sample count: only the sample IDs in the cohort header are held in memory. Returns
    the saved ``genotypes``, with n_called, hwe_p and maf for each variant.
    """
    with RunFolder(spark, output, [cohort, *astuple(files)], settings) as run:
        if not run.finished(*_QC_OUTPUTS):
            control_in_tiles(run, load_cohort(spark, cohort), files, settings)
    return load_table(spark, run.path(GENOTYPES))


def filter_calls(
    spark: SparkSession,
    vcfs: str,
    files: PeopleFiles,
    output: str,
    settings: StudySettings = StudySettings(),
) -> GenotypeSet:
    """Merge single-sample VCF files and run QC without building a dense site-by-sample matrix.

    Equivalent to ``merge_cohort`` followed by ``filter_cohort``. Writes the sparse sets ``merged`` and ``passed``,
    then writes and returns the QC-filtered ``genotypes`` for downstream steps.
    """

    def write_merged_calls(path: str) -> None:
        calls, samples = read_sample_vcfs(spark, vcfs)
        people = load_sample_sheet(
            create_local_table(spark, zip(samples), "sample_id string"),
            files,
            settings.trait,
            True,
        )
        save_carriers(
            merge_to_carriers(
                filter_canonical_contigs(select_variant_type(calls)), people
            ),
            path,
        )

    with RunFolder(
        spark, output, [require_complete(spark, vcfs), *astuple(files)], settings
    ) as run:
        run.export("merged", write_merged_calls)
        merged = load_carriers(spark, run.path("merged"))
        run.export(
            "passed",
            lambda path: save_carriers(control_carriers(merged, settings.limits), path),
        )
        passed = load_carriers(spark, run.path("passed"))
        run.export(
            GENOTYPES, lambda path: save_genotypes(to_genotype_set(passed), path)
        )
    return load_genotypes(spark, run.path(GENOTYPES))


def estimate_ancestry(
    spark: SparkSession,
    genotypes: str,
    output: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """LD-prune a stored genotype set, compute its ancestry components and write the covariate file."""
    with RunFolder(spark, output, [genotypes], settings) as run:
        return derive_covariates(run, load_genotypes(spark, genotypes), settings)


def associate(
    spark: SparkSession,
    genotypes: str,
    covariates: str,
    output: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Test each variant in a stored genotype set for association with the trait, using covariates from a CSV."""
    with RunFolder(spark, output, [genotypes, covariates], settings) as run:
        genotype_set = load_genotypes(spark, genotypes)
        return fit_models(
            run,
            genotype_set,
            _build_design(genotype_set, read_table(spark, covariates), settings),
        )


def model_phenotype(
    spark: SparkSession,
    cohort: str,
    files: PeopleFiles,
    output: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Test a cohort's variants against any ordinal phenotype column, adjusting for other columns and ancestry.

    Runs the QC, ancestry and association steps with the trait and terms in ``settings``. Returns ``pvalues``
    with ``n_people``, the number of samples with a value for the trait and every term.
    """
    with RunFolder(spark, output, [cohort, *astuple(files)], settings) as run:
        genotypes = run_quality_control(
            run, load_cohort(spark, cohort), files, settings
        )
        design = _build_design(
            genotypes, derive_covariates(run, genotypes, settings), settings
        )
        return with_sql_columns(
            fit_models(run, genotypes, design), n_people=f"{design.model.n_people}L"
        )


def replicate_results(
    spark: SparkSession, pvalues: str, partner: str, output: str
) -> DataFrame:
    """Check a p-value CSV for replication in a partner study, and write and return the ``combined`` results."""
    with RunFolder(spark, output, [pvalues, partner]) as run:
        study_results = read_table(spark, pvalues, schemas.ASSOC_RESULTS)
        partner_results = read_table(
            spark, partner, "chr int, pos bigint, hwepval double, pval double"
        )
        return run.keep(
            "combined",
            lambda: result_tables.replicate(study_results, partner_results),
            lambda results, path: write_table(results, path, order=["chr", "pos"]),
            lambda session, path: read_table(session, path, _COMBINED_SCHEMA),
        )


def _read_results(spark: SparkSession, pvalues: str) -> DataFrame:
    return materialize(
        result_tables.filter_results(read_table(spark, pvalues, schemas.ASSOC_RESULTS))
    )


def summarize_results(
    spark: SparkSession,
    pvalues: str,
    output: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Generate the top hits, plot tables and position lists from a p-value CSV."""
    with RunFolder(spark, output, [pvalues], settings) as run:
        return report_results(run, _read_results(spark, pvalues), settings.n_hits)


def describe_tested_variants(
    spark: SparkSession, pvalues: str, cohort: str, output: str
) -> DataFrame:
    """Extract the SNPs listed in a p-value CSV from the annotated cohort, and report their gene-level effects."""
    with RunFolder(spark, output, [pvalues, cohort]) as run:
        return report_genes(
            run, _read_results(spark, pvalues), load_cohort(spark, cohort)
        )


def measure_linkage(
    spark: SparkSession, genotypes: str, output: str, settings: StudySettings
) -> DataFrame:
    """Compute LD around the index SNP, reading only its chromosome from a stored genotype set."""
    if not settings.index_snp:
        raise ValueError("Name the index_snp whose linkage is to be measured.")
    with RunFolder(spark, output, [genotypes], settings) as run:
        chromosome_genotypes = select_chromosome(
            load_genotypes(spark, genotypes), settings.index_chromosome
        )
        return report_linkage(run, chromosome_genotypes, settings)


def export_genotypes(spark: SparkSession, genotypes: str, output: str) -> None:
    """Export a stored genotype set for external tools, as ``packed`` (bed, bim, fam) and ``text`` (PED, MAP)."""
    with RunFolder(spark, output, [genotypes]) as run:
        genotype_set = load_genotypes(spark, genotypes)
        run.export("packed", lambda path: write_packed(genotype_set, path))
        run.export("text", lambda path: write_ped(genotype_set, path))


def run_study(
    spark: SparkSession,
    cohort: str,
    files: PeopleFiles,
    output: str,
    settings: StudySettings = StudySettings(),
    decode_genes: bool = False,
) -> DataFrame:
    """Run the QC, ancestry, association, reporting and LD steps on an annotated cohort.

    Returns the top hits with their ``genes``, ``top_impact`` and ``index_r2`` (LD with the index SNP).
    Gene names are returned as stored in the cohort; set ``decode_genes`` to undo the escaping applied by annotation.
    """
    with RunFolder(spark, output, [cohort, *astuple(files)], settings) as run:
        annotated_cohort = load_cohort(spark, cohort)
        genotypes = run_quality_control(run, annotated_cohort, files, settings)
        ld_future = settings.index_snp and run.meanwhile(
            lambda: report_linkage(run, genotypes, settings)
        )
        pvalues = fit_models(
            run,
            genotypes,
            _build_design(
                genotypes, derive_covariates(run, genotypes, settings), settings
            ),
        )
        results = result_tables.filter_results(pvalues)
        if not run.finished(*_GENE_OUTPUTS):
            run.meanwhile(lambda: report_genes(run, results, annotated_cohort))
        hits = with_genes(
            report_results(run, results, settings.n_hits),
            annotated_cohort.records,
            decode_genes,
        )
    if not ld_future:
        return with_sql_columns(hits, index_r2="double(NULL)")
    max_r2 = aggregate_by(
        ld_future.result().withColumnRenamed("bp_b", "pos"),
        ["chr", "pos"],
        index_r2="max(r2)",
    )
    return hits.join(max_r2, ["chr", "pos"], "left").select(*hits.columns, "index_r2")
