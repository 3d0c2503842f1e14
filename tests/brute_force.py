"""Brute-force reference implementations for results SQL can't express. They share no code with the library."""

import math
import re
from functools import cache, cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa

from exospark.queries import cohort_sql, reports_sql
from tests.builders import reverse_complement
from tests.comparison import run_sql


def parse_dosages(texts: list[str]) -> np.ndarray:
    return np.array(
        [[math.nan if char == "." else int(char) for char in text] for text in texts]
    )


def impute_mean(dosages: np.ndarray) -> np.ndarray:
    return np.where(
        np.isnan(dosages), np.nanmean(dosages, axis=-1, keepdims=True), dosages
    )


def unexplained_variance(target: np.ndarray, predictors: np.ndarray) -> float:
    """Return 1 - R2 of a regression with intercept on the rows of ``predictors``, or 0 for a constant target."""
    if np.ptp(target) == 0:
        return 0.0
    design = np.vstack([np.ones(len(target)), predictors]).T
    residuals = target - design @ np.linalg.lstsq(design, target)[0]
    return residuals @ residuals / (len(target) * target.var())


def variance_inflation_factors(rows: np.ndarray) -> list[float]:
    return [
        1 / unexplained_variance(row, np.delete(rows, i, axis=0))
        for i, row in enumerate(rows)
    ]


def windows(n_variants: int, size: int, step: int) -> list[range]:
    starts = range(0, max(n_variants - size, 0) + step, step)
    return [range(start, min(start + size, n_variants)) for start in starts]


def prune(dosages: np.ndarray, size: int = 50, step: int = 5) -> list[bool]:
    """LD-prune one contig with a sequential sliding window and return a mask of the retained variants."""
    imputed, removed = impute_mean(dosages), set()
    for window in windows(len(imputed), size, step):
        retained = []
        for i in sorted(set(window) - removed):
            if unexplained_variance(imputed[i], imputed[retained]) >= 1e-9:
                retained.append(i)
        while (
            retained and max(vifs := variance_inflation_factors(imputed[retained])) > 2
        ):
            retained.pop(
                max(j for j, vif in enumerate(vifs) if vif >= max(vifs) * (1 - 1e-9))
            )
        removed |= set(window) - set(retained)
    return [i not in removed for i in range(len(imputed))]


def components(dosages: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Run PCA via SVD and return the eigenvalues, sign-normalized eigenvectors (as columns) and trace."""
    frequency = np.nanmean(dosages, axis=1, keepdims=True) / 2
    scaled = np.nan_to_num(
        (dosages - 2 * frequency) / np.sqrt(2 * frequency * (1 - frequency))
    )
    _, singular_values, vectors = np.linalg.svd(
        scaled / math.sqrt(len(scaled)), full_matrices=False
    )
    eigenvectors = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors[:k]
    ]
    return (
        singular_values[:k] ** 2,
        np.array(eigenvectors).T,
        (singular_values**2).sum(),
    )


def r2(dosages_a: np.ndarray, dosages_b: np.ndarray) -> float | None:
    both_called = ~np.isnan(dosages_a + dosages_b)
    x = dosages_a[both_called]
    y = dosages_b[both_called]
    n = both_called.sum()
    denominator = (n * (x @ x) - x.sum() ** 2) * (n * (y @ y) - y.sum() ** 2)
    return (n * (x @ y) - x.sum() * y.sum()) ** 2 / denominator if denominator else None


def clump_variants(
    candidates: dict[tuple[int, int], tuple[float, np.ndarray]],
) -> pa.Table:
    """Greedily clump variants in p-value order. ``candidates`` maps (chr, pos) to (p-value, dosages)."""
    assigned = {}
    for lead in sorted(candidates, key=lambda locus: (candidates[locus][0], locus)):
        if lead not in assigned and candidates[lead][0] < 1e-5:
            assigned[lead] = (lead[1], 1.0)
            for locus in candidates.keys() - assigned.keys():
                in_window = locus[0] == lead[0] and abs(locus[1] - lead[1]) <= 1_000_000
                if (
                    in_window
                    and (ld_r2 := r2(candidates[lead][1], candidates[locus][1]) or 0)
                    >= 0.5
                ):
                    assigned[locus] = (lead[1], ld_r2)
    rows = [
        (*locus, pval, *assigned.get(locus, (None, None)))
        for locus, (pval, _) in candidates.items()
    ]
    return arrow_table(
        rows, chr="int32", pos="int64", pval="double", lead_pos="int64", r2="double"
    )


def arrow_table(rows: list[tuple], **types: str) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types.items())
    )


def ordinal_fit(
    response: np.ndarray, covariates: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Fit a cumulative logit model. Return (estimates, log-likelihood, information), or None if not converged."""
    levels, level = np.unique(response, return_inverse=True)
    cutpoint_design = np.eye(len(levels) + 1)[:, 1:-1]
    upper = np.hstack([cutpoint_design[level + 1], -covariates])
    lower = np.hstack([cutpoint_design[level], -covariates])

    def evaluate(estimates):
        a = np.where(level == len(levels) - 1, 1, 1 / (1 + np.exp(-upper @ estimates)))
        b = np.where(level == 0, 0, 1 / (1 + np.exp(-lower @ estimates)))
        scores = (upper.T * a * (1 - a) - lower.T * b * (1 - b)) / (a - b)
        curvature_a = a * (1 - a) * (1 - 2 * a) / (a - b)
        curvature_b = b * (1 - b) * (1 - 2 * b) / (a - b)
        information = (
            scores @ scores.T
            - (upper.T * curvature_a) @ upper
            + (lower.T * curvature_b) @ lower
        )
        return np.log(a - b).sum(), scores.sum(axis=1), information

    estimates = np.concatenate(
        [np.arange(len(levels) - 1.0), np.zeros(covariates.shape[1])]
    )
    with np.errstate(all="ignore"):
        for _ in range(20):
            log_likelihood, gradient, information = evaluate(estimates)
            step = np.linalg.solve(information, gradient)
            if np.abs(step).max() < 1e-10:
                return estimates, log_likelihood, information
            while not evaluate(estimates + step)[0] >= log_likelihood - 1e-9:
                step /= 2
            estimates = estimates + step
    return None


def ordinal_tests(
    response: np.ndarray, covariates: np.ndarray, dosages: np.ndarray
) -> list[tuple]:
    """Return (effect, lrt, pval, converged) for each row of ``dosages``, using complete cases only."""
    complete = ~np.isnan(response + covariates.sum(axis=1))
    response, covariates = response[complete], covariates[complete]
    _, null_log_likelihood, _ = ordinal_fit(response, covariates)

    def run_lrt(dosage):
        if unexplained_variance(dosage, covariates.T) < 1e-9:
            return 0.0, 0.0, 1.0, True
        fit = ordinal_fit(response, np.column_stack([covariates, dosage]))
        if fit is None:
            return None, None, None, False
        statistic = max(2 * (fit[1] - null_log_likelihood), 0)
        return fit[0][-1], statistic, math.erfc(math.sqrt(statistic / 2)), True

    return [run_lrt(dosage[complete]) for dosage in dosages]


class Study:
    """In-memory reference implementation of the full association study for a folder of tables."""

    def __init__(self, folder: str):
        self.folder = folder
        self.people = (
            run_sql(folder, cohort_sql.QC_PASSED_SAMPLES)
            .sort_by("sample_id")
            .to_pylist()
        )
        qc_metrics = run_sql(folder, cohort_sql.VARIANT_QC_METRICS).to_pylist()
        self.assessed = sorted(
            qc_metrics, key=lambda variant: (variant["chr"], variant["pos"])
        )
        self.variants = [
            variant for variant in self.assessed if variant["last_step"] == 6
        ]
        self.dosages = parse_dosages([variant["dosages"] for variant in self.variants])
        phenotypes = np.array(
            [
                [person[name] for name in ("severity", "pheno_sex", "age")]
                for person in self.people
            ],
            float,
        )
        self.severity = phenotypes[:, 0]
        self.sex_and_age = phenotypes[:, 1:]

    def by_contig(self) -> list[list[int]]:
        return [
            list(indices)
            for _, indices in groupby(
                range(len(self.variants)), lambda i: self.variants[i]["chr"]
            )
        ]

    @cached_property
    def kept(self) -> np.ndarray:
        return np.concatenate(
            [prune(self.dosages[indices]) for indices in self.by_contig()]
        )

    @cached_property
    def ancestry(self) -> tuple[np.ndarray, np.ndarray, float]:
        return components(
            self.dosages[
                self.kept & [variant["chr"] < 23 for variant in self.variants]
            ],
            20,
        )

    @cached_property
    def covariates(self) -> np.ndarray:
        return np.hstack([self.sex_and_age, self.ancestry[1][:, :10]])

    @cached_property
    def results(self) -> pa.Table:
        chi2_rows = run_sql(self.folder, cohort_sql.VARIANT_CHI_SQUARES).to_pylist()
        stats = {
            (row["contig"], row["pos"]): (
                row["maf"],
                math.erfc(math.sqrt(row["chi2"] / 2)),
            )
            for row in chi2_rows
        }
        tests = ordinal_tests(self.severity, self.covariates, impute_mean(self.dosages))
        rows = [
            (
                variant["chr"],
                variant["pos"],
                variant["snpid"] or ".",
                *stats[variant["contig"], variant["pos"]],
                *test,
            )
            for variant, test in zip(self.variants, tests)
        ]
        return arrow_table(
            rows,
            chr="int32",
            pos="int64",
            snpid="string",
            maf="double",
            hwepval="double",
            **TEST_TYPES,
        )

    def top_hits(self) -> list[dict]:
        sites = run_sql(self.folder, reports_sql.GENES_BY_SITE).to_pylist()
        genes = {(site["contig"], site["pos"]): site["genes"] for site in sites}
        reportable = [
            row
            for row in self.results.to_pylist()
            if row["hwepval"] > 0.05 and row["chr"] < 23
        ]
        reportable.sort(
            key=lambda row: (float(f"{row['pval'] or 2:.9g}"), row["chr"], row["pos"])
        )
        return [
            row | {"hit_no": rank, "genes": genes.get((f"chr{row['chr']}", row["pos"]))}
            for rank, row in enumerate(reportable[:30], 1)
        ]


TEST_TYPES = {
    "effect": "double",
    "lrt": "double",
    "pval": "double",
    "converged": "bool",
}

study = cache(Study)


def find_placements(
    contigs: dict[str, str], seq: str, max_mismatches: int
) -> list[tuple[int, str, int, str]]:
    """Scan all positions and return every full-length placement as (mismatches, contig, pos, strand), best first."""
    placements = []
    for contig, bases in contigs.items():
        ref_bytes = np.frombuffer(bases.upper().encode(), np.uint8)
        for strand, oriented_seq in {"+": seq, "-": reverse_complement(seq)}.items():
            starts = np.arange(max(len(ref_bytes) - len(seq) + 1, 0))
            mismatches = np.zeros(len(starts), np.int16)
            for offset, base in enumerate(oriented_seq.replace("N", "?").encode()):
                mismatches += ref_bytes[offset:].take(starts) != base
                if offset % 16 == 15 or offset == len(seq) - 1:
                    starts, mismatches = (
                        starts[mismatches <= max_mismatches],
                        mismatches[mismatches <= max_mismatches],
                    )
                if not len(starts):
                    break
            placements += [
                (int(count), contig, int(start) + 1, strand)
                for start, count in zip(starts, mismatches)
            ]
    return sorted(placements)


def check_alignment(
    contigs: dict[str, str], seq: str, contig: str, pos: int, strand: str, cigar: str
) -> tuple[int, int]:
    """Assert that an alignment is valid and return its unclipped start and last aligned reference position."""
    bases, read_pos, ref_pos, matches = (
        seq if strand == "+" else reverse_complement(seq),
        0,
        pos - 1,
        [],
    )
    operations = [(int(size), op) for size, op in re.findall(r"(\d+)(\D)", cigar)]
    for size, op in operations:
        if op == "M":
            ref_bases = contigs[contig][ref_pos : ref_pos + size].upper()
            matches += [
                a == b != "N"
                for a, b in zip(
                    bases[read_pos : read_pos + size], ref_bases, strict=True
                )
            ]
        read_pos, ref_pos = read_pos + size * (op in "MIS"), ref_pos + size * (
            op in "MD"
        )
    assert pos >= 1 and read_pos == len(seq) and all(size for size, _ in operations)
    assert len(matches) >= 30 and 5 * sum(matches) >= 4 * len(matches)
    return pos - operations[0][0] * (operations[0][1] == "S"), ref_pos
