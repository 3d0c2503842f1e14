"""Cohort quality control: missingness, Hardy-Weinberg equilibrium (HWE), allele frequency, inbreeding and sex."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from exospark.functions.arrays import to_struct_array, matrix_to_strings, make_arrow_udf
from exospark.functions.contigs import contig_join_key, is_autosome
from exospark.functions.expressions import with_sql_columns, double, decimal_literal
from exospark.functions.statistics import chi2_p_value, hardy_weinberg_p
from exospark.operators.genotypes import (
    VARIANT_COLUMNS,
    GenotypeSet,
    dosage_matrix,
    keep_samples,
    kernel_batch_size,
    mean_dosages,
    aggregate_per_sample,
)
from exospark.operators.samples import (
    FEMALE,
    MALE,
    MAX_PEOPLE,
    UNKNOWN_SEX,
    Person,
    sample_ids,
)
from exospark.runtime import collect_bounded, materialize

# Inbreeding coefficient thresholds (female below, male above) for sex imputation, and looser ones for the sex check.
IMPUTATION_LIMITS = (0.964, 0.969)
CHECK_LIMITS = (0.2, 0.8)

IS_CHR_X = "contig IN ('chrX', 'X')"

# Variant filter steps in order, each mapped to its cumulative predicate.
VARIANT_STEPS = {
    "variant_missingness": "passes_missing",
    "hwe": "passes_missing AND passes_hwe",
    "maf": "passes_missing AND passes_hwe AND passes_maf",
}

_GENOTYPE_COUNTS = {
    name: f"bigint(octet_length(dosages) - octet_length(replace(dosages, '{dosage}', '')))"
    for dosage, name in enumerate(("n_hom_ref", "n_het", "n_hom_alt"))
}


@dataclass(frozen=True)
class QcLimits:
    """Thresholds for the cohort filters. A value equal to its threshold passes."""

    max_sample_missing: float = 0.05
    max_variant_missing: float = 0.05
    min_hwe_p: float = 0.001
    min_maf: float = 0.05


def _count_missing(calls: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "n_variants": np.full(calls.shape[1], len(calls)),
        "n_missing": (calls < 0).sum(axis=0),
    }


def evaluate_sample_missingness(counts: DataFrame, max_rate: float) -> DataFrame:
    """Add each sample's missing_rate and ``passes`` flag, computed from n_variants and n_missing."""
    return with_sql_columns(
        counts,
        missing_rate="try_divide(n_missing, n_variants)",
        passes=f"n_missing <= {decimal_literal(max_rate)} * n_variants",
    )


def sample_missingness(genotypes: GenotypeSet, max_rate: float = 0.05) -> DataFrame:
    """Return n_variants, n_missing, missing_rate and a ``passes`` flag for each sample."""
    return evaluate_sample_missingness(
        aggregate_per_sample(genotypes, _count_missing), max_rate
    )


def _count_genotypes(
    columns: np.ndarray, is_male: np.ndarray, dosages: pa.Array, contigs: pa.Array
) -> pa.StructArray:
    calls = dosage_matrix(dosages).take(columns, axis=1)
    male_counts, non_male_counts = (
        np.array(
            [
                (calls.compress(mask, axis=1) == dosage).sum(axis=1)
                for dosage in range(3)
            ]
        )
        for mask in (is_male, ~is_male)
    )
    on_x, on_y = (pc.equal(contigs, key).to_numpy(zero_copy_only=False) for key in "XY")
    diploid_counts = non_male_counts + male_counts * ~on_x
    allele_counts = male_counts * np.where(
        on_x | on_y, 1, 2
    ) + non_male_counts * np.where(on_y, 0, 2)
    return to_struct_array(
        dosages=matrix_to_strings(calls + ord("0")),
        n_called=(male_counts + non_male_counts).sum(axis=0),
        **dict(zip(_GENOTYPE_COUNTS, diploid_counts)),
        hwe_p=hardy_weinberg_p(*diploid_counts),
        n_alleles=allele_counts.sum(axis=0),
        # Count in half-alleles, because a male heterozygote on X contributes half an alt allele.
        alt_halves=allele_counts[1] + 2 * allele_counts[2],
    )


def apply_variant_thresholds(
    counts: DataFrame, n_people: int, limits: QcLimits
) -> DataFrame:
    """Add the rates and pass flags for ``assess_variants`` from each variant's contig ``key``, counts and hwe_p."""
    minor_halves = "least(alt_halves, 2 * n_alleles - alt_halves)"
    assessed = with_sql_columns(
        counts,
        missing_rate=f"try_divide({n_people} - n_called, {n_people})",
        passes_missing=f"{n_people} - n_called <= {decimal_literal(limits.max_variant_missing)} * {n_people}",
        hwe_p="IF(key IN ('Y', 'MT'), NULL, hwe_p)",
        passes_hwe=f"key IN ('Y', 'MT') OR hwe_p >= {double(limits.min_hwe_p)}",
        alt_freq="try_divide(alt_halves, 2 * n_alleles)",
        maf=f"try_divide({minor_halves}, 2 * n_alleles)",
        passes_maf=f"n_alleles > 0 AND {minor_halves} >= {decimal_literal(limits.min_maf)} * 2 * n_alleles",
    )
    return assessed.drop("key", "alt_halves")


def assess_variants(
    genotypes: GenotypeSet,
    limits: QcLimits = QcLimits(),
    people: Sequence[Person] | None = None,
) -> GenotypeSet:
    """Subset the genotypes to ``people`` (all samples by default) and add per-variant QC metrics and pass flags.

    * n_called, missing_rate and passes_missing;
    * n_hom_ref, n_het, n_hom_alt, hwe_p and passes_hwe: exact test, excluding males on X and skipped on Y and MT;
    * n_alleles, alt_freq, maf and passes_maf: males are haploid on X and Y, and only males are counted on Y.
    """
    people = genotypes.people if people is None else tuple(people)
    is_male = np.array([person.sex == MALE for person in people], bool)
    count_udf = make_arrow_udf(
        partial(_count_genotypes, genotypes.columns_of(people), is_male),
        "dosages string, n_called bigint, n_hom_ref bigint, n_het bigint, n_hom_alt bigint, hwe_p double, "
        "n_alleles bigint, alt_halves bigint",
        kernel_batch_size(len(genotypes.people)),
    )
    counts = with_sql_columns(genotypes.variants, key=contig_join_key()).withColumn(
        "counts", count_udf("dosages", "key")
    )
    counts = counts.selectExpr(*VARIANT_COLUMNS[:-1], "key", "counts.*")
    return GenotypeSet(apply_variant_thresholds(counts, len(people), limits), people)


def filter_sample_missingness(
    genotypes: GenotypeSet, max_rate: float = 0.05
) -> GenotypeSet:
    """Drop samples with more than ``max_rate`` of their genotypes missing."""
    return keep_samples(
        genotypes, sample_ids(sample_missingness(genotypes, max_rate).where("passes"))
    )


def _filter_variants(
    genotypes: GenotypeSet, limits: QcLimits, predicate: str
) -> GenotypeSet:
    return genotypes.with_variants(
        assess_variants(genotypes, limits)
        .variants.where(predicate)
        .select(*VARIANT_COLUMNS)
    )


def filter_variant_missingness(
    genotypes: GenotypeSet, max_rate: float = 0.05
) -> GenotypeSet:
    """Drop variants missing in more than ``max_rate`` of the samples."""
    return _filter_variants(
        genotypes, QcLimits(max_variant_missing=max_rate), "passes_missing"
    )


def filter_hwe(genotypes: GenotypeSet, min_p: float = 0.001) -> GenotypeSet:
    """Drop variants whose exact Hardy-Weinberg p-value is below ``min_p``."""
    return _filter_variants(genotypes, QcLimits(min_hwe_p=min_p), "passes_hwe")


def filter_maf(genotypes: GenotypeSet, min_maf: float = 0.05) -> GenotypeSet:
    """Drop variants whose minor allele frequency is below ``min_maf`` or unknown."""
    return _filter_variants(genotypes, QcLimits(min_maf=min_maf), "passes_maf")


class QualityControl:
    """The combined cohort filter, with each step applied to the output of the previous one.

    Samples are filtered first: by keep list and phenotype availability, then by remove list, then by missingness.
    Variants are then filtered by missingness, HWE and allele frequency. This takes two passes over stored genotypes.
    ``assessed`` holds all variants with QC metrics over the retained samples; ``passed`` holds the passing variants.
    """

    def __init__(self, genotypes: GenotypeSet, limits: QcLimits = QcLimits()):
        counts = sample_missingness(genotypes, limits.max_sample_missing)
        self._counts = {
            row.sample_id: row for row in collect_bounded(counts, MAX_PEOPLE, "people")
        }
        after_keep = [
            person
            for person in genotypes.people
            if person.on_keep and person.phenotyped
        ]
        after_remove = [person for person in after_keep if not person.on_remove]
        passing = [
            person for person in after_remove if self._counts[person.sample_id].passes
        ]
        self._people_steps = {
            "input": genotypes.people,
            "keep": after_keep,
            "remove": after_remove,
            "sample_missingness": passing,
        }
        self.assessed = assess_variants(genotypes, limits, passing)
        self.passed = self.assessed.where(VARIANT_STEPS["maf"])

    def attrition(self) -> DataFrame:
        """Report remaining samples and variants, number dropped and genotyping rate for the input and each step."""
        call_counts = {
            sample_id: row.n_variants - row.n_missing
            for sample_id, row in self._counts.items()
        }
        totals = {
            step: (len(people), sum(call_counts[person.sample_id] for person in people))
            for step, people in self._people_steps.items()
        }
        return attrition_table(totals, self.assessed.variants)


def attrition_table(
    sample_steps: Mapping[str, tuple[int, int]], assessed: DataFrame
) -> DataFrame:
    """Build one row per QC step from each sample step's (samples, called genotypes) totals and the variant flags."""
    steps, (prev_count, _) = [], sample_steps["input"]
    for step, (n_people, n_called) in sample_steps.items():
        steps.append(
            (step, n_people, "count(*)", f"{prev_count - n_people}L", f"{n_called}L")
        )
        prev_count = n_people
    n_people, prev_count = prev_count, "count(*)"
    for step, predicate in VARIANT_STEPS.items():
        n_passed = f"count_if({predicate})"
        steps.append(
            (
                step,
                n_people,
                n_passed,
                f"{prev_count} - {n_passed}",
                f"sum(n_called) FILTER (WHERE {predicate})",
            )
        )
        prev_count = n_passed
    row_exprs = [
        f"""struct({step_no} AS step_no, '{step}' AS step, {n_samples}L AS n_people, {n_variants} AS n_variants,
            {n_dropped} AS n_dropped, try_divide({n_called}, {n_samples} * {n_variants}) AS genotyping_rate)"""
        for step_no, (step, n_samples, n_variants, n_dropped, n_called) in enumerate(
            steps
        )
    ]
    return assessed.selectExpr(f"array({', '.join(row_exprs)}) AS steps").selectExpr(
        "inline_outer(steps)"
    )


def qc_summary(genotypes: GenotypeSet) -> DataFrame:
    """Return one row with the sample count, variant count and genotyping rate."""
    return genotypes.variants.selectExpr(
        f"{len(genotypes.people)}L AS n_people",
        "count(*) AS n_variants",
        "try_divide(sum(length(replace(dosages, '.', ''))), sum(length(dosages))) AS genotyping_rate",
    )


def variant_stats(variants: DataFrame) -> DataFrame:
    """Add genotype counts, ``maf``, and Pearson's HWE ``chi2`` and ``hwepval``, treating all samples as diploid.

    These are reported with association results; the upstream QC filter uses the exact, sex-aware versions instead.
    """
    ref_copies = "(2D * n_hom_ref + n_het)"
    alt_copies = "(2D * n_hom_alt + n_het)"
    n_called = "(n_hom_ref + n_het + n_hom_alt)"
    hom_excess = "(4D * n_hom_ref * n_hom_alt - n_het * n_het)"
    return with_sql_columns(
        with_sql_columns(variants, **_GENOTYPE_COUNTS),
        maf=f"try_divide(least({ref_copies}, {alt_copies}), 2 * {n_called})",
        chi2=f"nvl({n_called} * pow(try_divide({hom_excess}, {ref_copies} * {alt_copies}), 2), 0)",
    ).withColumn("hwepval", chi2_p_value("chi2"))


def count_homozygosity(
    calls: np.ndarray, allele_freq: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute per-sample n_sites, n_hom and expected_hom from a call matrix and a column of allele frequencies."""
    is_informative = (calls >= 0) & (allele_freq > 0) & (allele_freq < 1)
    return {
        "n_sites": is_informative.sum(axis=0),
        "n_hom": (is_informative & (calls != 1)).sum(axis=0),
        "expected_hom": (
            is_informative * (1 - 2 * allele_freq * (1 - allele_freq))
        ).sum(axis=0),
    }


def with_inbreeding(totals: DataFrame) -> DataFrame:
    """Add the inbreeding coefficient ``f`` to the totals from ``count_homozygosity``."""
    return with_sql_columns(
        totals, f="try_divide(n_hom - expected_hom, n_sites - expected_hom)"
    )


def inbreeding(genotypes: GenotypeSet) -> DataFrame:
    """Compute per-sample n_sites, n_hom, expected_hom and inbreeding coefficient ``f`` over polymorphic variants."""
    return with_inbreeding(
        aggregate_per_sample(
            genotypes, lambda calls: count_homozygosity(calls, mean_dosages(calls) / 2)
        )
    )


def check_sex(
    genotypes: GenotypeSet,
    imputation_limits: tuple[float, float] = IMPUTATION_LIMITS,
    check_limits: tuple[float, float] = CHECK_LIMITS,
) -> DataFrame:
    """Infer sex from homozygosity on X, where males appear fully homozygous, and flag possible sample swaps.

    ``imputed_sex`` uses ``imputation_limits`` and ``snp_sex`` uses ``check_limits``. ``status`` compares snp_sex with
    the recorded sex, and ``imputed_status`` compares it with the imputed sex. An unknown sex is always a PROBLEM.
    """
    return build_sex_check_report(
        inbreeding(genotypes.where(IS_CHR_X)), imputation_limits, check_limits
    )


def build_sex_check_report(
    x_inbreeding: DataFrame,
    imputation_limits: tuple[float, float] = IMPUTATION_LIMITS,
    check_limits: tuple[float, float] = CHECK_LIMITS,
) -> DataFrame:
    """Build the ``check_sex`` report from each sample's ``inbreeding`` statistics on X."""

    def build_sex_expr(female_below: float, male_above: float) -> str:
        return f"""CASE WHEN f < {double(female_below)} THEN {FEMALE}
            WHEN f > {double(male_above)} THEN {MALE} ELSE {UNKNOWN_SEX} END"""

    def build_status_expr(sex_column: str) -> str:
        return (
            f"IF(snp_sex != {UNKNOWN_SEX} AND snp_sex = {sex_column}, 'OK', 'PROBLEM')"
        )

    inferred = x_inbreeding.selectExpr(
        "sample_id",
        "sex AS recorded_sex",
        "n_sites",
        "n_hom",
        "f",
        f"{build_sex_expr(*imputation_limits)} AS imputed_sex",
        f"{build_sex_expr(*check_limits)} AS snp_sex",
    )
    return with_sql_columns(
        inferred,
        status=build_status_expr("recorded_sex"),
        imputed_status=build_status_expr("imputed_sex"),
    )


def heterozygosity_outliers(
    genotypes: GenotypeSet, deviations: float = 3.0
) -> DataFrame:
    """Compute autosomal inbreeding per sample; ``low_het`` flags ``f`` more than ``deviations`` SDs above the mean."""
    sample_stats = materialize(inbreeding(genotypes.where(is_autosome())))
    (threshold,) = sample_stats.selectExpr(
        f"avg(f) + {double(deviations)} * stddev_samp(f)"
    ).first()
    low_het = "false" if threshold is None else f"nvl(f > {double(threshold)}, false)"
    return sample_stats.selectExpr(
        "sample_id", "n_sites", "n_hom", "expected_hom", "f", f"{low_het} AS low_het"
    )
