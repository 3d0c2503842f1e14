"""Cohort genotypes, stored as one row per variant with all samples packed into a single string column.

Each row is self-contained, so filters, counts and model fits need no shuffle. The table is partitioned along
the genome, which is the dimension that grows.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from exospark.functions.arrays import (
    Ragged,
    slice_batches,
    to_struct_array,
    matrix_to_strings,
    make_arrow_udf,
)
from exospark.functions.contigs import is_chromosome
from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.operators.samples import Person
from exospark.runtime import materialize

LOCUS = ("contig", "pos")
SITE_COLUMNS = (*LOCUS, "snpid", "ref", "alt", "qual", "filters", "info")
VARIANT_COLUMNS = (*LOCUS, "snpid", "ref", "alt", "dosages")

# Target number of genotypes (variants x samples) per kernel batch.
_KERNEL_CELLS = 1 << 17

_DIPLOID_GENOTYPE = re.compile(r"([0-9]{1,9})[/|]([0-9]{1,9})")


@dataclass(frozen=True)
class Cohort:
    """A multi-sample VCF. ``records`` has ``SITE_COLUMNS``, ``format``, and ``genotypes``: the tab-delimited
    sample columns, in the order of ``samples``. ``meta`` holds the ``##`` header lines of the source file.
    """

    records: DataFrame
    samples: tuple[str, ...]
    meta: tuple[str, ...] = ()

    def with_records(self, records: DataFrame) -> "Cohort":
        return replace(self, records=records)


@dataclass(frozen=True)
class GenotypeSet:
    """Biallelic genotypes. ``variants`` has at least ``VARIANT_COLUMNS``; ``dosages`` holds one character per
    sample in ``people``: the ALT allele count, or ``.`` if missing."""

    variants: DataFrame
    people: tuple[Person, ...]

    def with_variants(self, variants: DataFrame) -> "GenotypeSet":
        return replace(self, variants=variants)

    def where(self, condition: str) -> "GenotypeSet":
        return self.with_variants(self.variants.where(condition))

    def stored(self) -> "GenotypeSet":
        """Return a checkpointed copy, for steps that read the genotypes more than once."""
        return self.with_variants(materialize(self.variants.select(*VARIANT_COLUMNS)))

    def columns_of(self, people: Iterable[Person]) -> np.ndarray:
        """Return the index of each given person in ``dosages``."""
        return _get_sample_indices(
            self.sample_ids, (person.sample_id for person in people)
        )

    @property
    def sample_ids(self) -> list[str]:
        return [person.sample_id for person in self.people]


def kernel_batch_size(n_samples: int) -> int:
    """Return the number of variants per kernel batch."""
    return max(_KERNEL_CELLS // max(n_samples, 1), 16)


def dosage_matrix(column: pa.Array) -> np.ndarray:
    """Decode a ``dosages`` column into a variants-by-samples matrix. Missing calls are negative."""
    return decode_dosages(Ragged(column).values, len(column))


def decode_dosages(buffer: bytes | np.ndarray, n_variants: int) -> np.ndarray:
    """Decode concatenated dosage strings into a matrix with one row per variant. Missing calls are negative."""
    return (np.frombuffer(buffer, np.int8) - ord("0")).reshape(
        n_variants, len(buffer) // max(n_variants, 1)
    )


def mean_dosages(calls: np.ndarray) -> np.ndarray:
    """Return each variant's mean non-missing dosage as a column vector, using 0 if all calls are missing."""
    n_called = (calls >= 0).sum(axis=1, keepdims=True)
    return np.maximum(calls, 0).sum(axis=1, keepdims=True) / np.maximum(n_called, 1)


def impute_mean_dosages(calls: np.ndarray) -> np.ndarray:
    """Replace missing dosages with the variant's mean."""
    return np.where(calls >= 0, calls, mean_dosages(calls))


def _split_genotypes(column: pa.Array, n_samples: int) -> pa.Array:
    if not n_samples:
        return pa.array([], pa.string())
    cells = pc.split_pattern(column, "\t")
    if (pc.list_value_length(cells).fill_null(0).to_numpy() != n_samples).any():
        raise ValueError(
            f"A record doesn't have one genotype for each of the {n_samples} samples."
        )
    return cells.flatten()


def _select_genotypes(
    n_samples: int, columns: np.ndarray, genotypes: pa.Array
) -> pa.Array:
    flat_indices = n_samples * np.arange(len(genotypes))[:, None] + columns
    cells = (
        _split_genotypes(genotypes, n_samples)
        .take(flat_indices.ravel())
        .cast(pa.string())
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(len(columns) * np.arange(len(genotypes) + 1), cells),
        "\t",
    )


def _get_sample_indices(
    all_samples: Sequence[str], selected_samples: Iterable[str]
) -> np.ndarray:
    index_by_sample = {sample: index for index, sample in enumerate(all_samples)}
    return np.array([index_by_sample[sample] for sample in selected_samples], np.int64)


def select_samples(cohort: Cohort, samples: Sequence[str]) -> Cohort:
    """Subset the cohort's genotype columns to ``samples``, in the given order. Other fields are unchanged."""
    if tuple(samples) == cohort.samples:
        return cohort
    n_samples = len(cohort.samples)
    select_fn = partial(
        _select_genotypes, n_samples, _get_sample_indices(cohort.samples, samples)
    )
    selected_col = make_arrow_udf(select_fn, "string", kernel_batch_size(n_samples))(
        "genotypes"
    )
    return Cohort(
        cohort.records.withColumn("genotypes", selected_col),
        tuple(samples),
        cohort.meta,
    )


def _factorize_genotypes(
    genotypes: pa.Array, n_samples: int
) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode a batch, returning the distinct genotype strings and each cell's index into them."""
    rows = Ragged(genotypes)
    # Fast path: a genotype plus its tab is almost always four bytes, so encode it as a uint32 without splitting.
    if (rows.lengths == 4 * n_samples - 1).all():
        padded = np.pad(
            rows.values.reshape(len(genotypes), -1),
            ((0, 0), (0, 1)),
            constant_values=ord("\t"),
        )
        encoded = pa.array(padded.view(np.uint32).ravel()).dictionary_encode()
        distinct_tokens = [token.tobytes() for token in encoded.dictionary.to_numpy()]
        if all(token.find(b"\t") == 3 for token in distinct_tokens):
            return [
                token[:3].decode() for token in distinct_tokens
            ], encoded.indices.to_numpy()
    encoded = _split_genotypes(genotypes, n_samples).dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


def _to_dosages(
    n_samples: int, columns: np.ndarray, genotypes: pa.Array, n_alts: pa.Array
) -> pa.StructArray:
    """Select each site's ALT and compute dosages per distinct genotype string, since a batch has only a few."""
    distinct_genotypes, codes = _factorize_genotypes(genotypes, n_samples)
    matches = map(_DIPLOID_GENOTYPE.fullmatch, distinct_genotypes)
    alleles = np.array(
        [(int(match[1]), int(match[2])) if match else (-1, -1) for match in matches],
        int,
    ).reshape(-1, 2)
    n_alts = n_alts.to_numpy()
    shape = (len(genotypes), len(alleles))
    flat_indices = (
        codes.reshape(shape[0], n_samples) + shape[1] * np.arange(shape[0])[:, None]
    )

    is_called = (alleles[:, 0] >= 0) & (alleles.max(axis=1) <= n_alts[:, None])
    allele_counts = (alleles[:, :, None] == np.arange(n_alts.max() + 1)).sum(axis=1)
    genotype_counts = (
        np.bincount(flat_indices.ravel(), minlength=is_called.size).reshape(shape)
        * is_called
    )
    alt_no = (genotype_counts @ allele_counts[:, 1:]).argmax(axis=1) + 1
    dosage = allele_counts.T[alt_no]
    chars = np.where(
        is_called & (dosage + allele_counts[:, 0] == 2), ord("0") + dosage, ord(".")
    ).astype(np.uint8)
    return to_struct_array(
        alt_no=alt_no.astype(np.int32),
        dosages=matrix_to_strings(chars.take(flat_indices.take(columns, axis=1))),
    )


def to_genotypes(cohort: Cohort, people: Sequence[Person] | None = None) -> GenotypeSet:
    """Convert a cohort to biallelic dosages for ``people`` (default: all samples, sorted by code point).

    Each site keeps the ALT with the highest allele count in the whole cohort; ties go to the first listed.
    Genotypes with another ALT or an unknown allele are set to missing. Phase and FILTER are ignored.
    """
    people = tuple(map(Person, sorted(cohort.samples)) if people is None else people)
    columns = _get_sample_indices(
        cohort.samples, (person.sample_id for person in people)
    )
    to_dosages_udf = make_arrow_udf(
        partial(_to_dosages, len(cohort.samples), columns),
        "alt_no int, dosages string",
        kernel_batch_size(len(cohort.samples)),
    )
    records = with_sql_columns(
        cohort.records,
        genotypes="IF(format = 'GT', genotypes, regexp_replace(genotypes, ':[^\t]*', ''))",
        n_alts="nvl(size(split(alt, ',')), 1)",
    )
    variants = records.withColumn(
        "chosen", to_dosages_udf("genotypes", "n_alts")
    ).selectExpr(
        *LOCUS,
        "snpid",
        "ref",
        "split_part(alt, ',', chosen.alt_no) AS alt",
        "chosen.dosages",
    )
    return GenotypeSet(variants, people)


def _select_dosages(columns: np.ndarray, dosages: pa.Array) -> pa.Array:
    return matrix_to_strings(dosage_matrix(dosages).take(columns, axis=1) + ord("0"))


def select_people(genotypes: GenotypeSet, people: Iterable[Person]) -> GenotypeSet:
    """Subset the genotypes to ``people``, in the given order."""
    people = tuple(people)
    if [person.sample_id for person in people] == genotypes.sample_ids:
        return GenotypeSet(genotypes.variants, people)
    select_fn = partial(_select_dosages, genotypes.columns_of(people))
    selected_col = make_arrow_udf(
        select_fn, "string", kernel_batch_size(len(genotypes.people))
    )("dosages")
    return GenotypeSet(genotypes.variants.withColumn("dosages", selected_col), people)


def keep_samples(genotypes: GenotypeSet, samples: Iterable[str]) -> GenotypeSet:
    """Keep the listed samples, ignoring IDs that were not genotyped."""
    keep_ids = set(samples)
    return select_people(
        genotypes,
        (person for person in genotypes.people if person.sample_id in keep_ids),
    )


def remove_samples(genotypes: GenotypeSet, samples: Iterable[str]) -> GenotypeSet:
    """Drop the listed samples."""
    return keep_samples(genotypes, set(genotypes.sample_ids) - set(samples))


def extract_variants(genotypes: GenotypeSet, loci: DataFrame) -> GenotypeSet:
    """Keep the variants whose (contig, pos) appears in ``loci``."""
    return genotypes.with_variants(
        genotypes.variants.join(loci, list(LOCUS), "left_semi")
    )


def select_chromosome(genotypes: GenotypeSet, code: int) -> GenotypeSet:
    """Keep the variants on the chromosome with the given numeric code."""
    return genotypes.where(is_chromosome(code))


def aggregate_per_sample(
    genotypes: GenotypeSet, agg_fn: Callable[[np.ndarray], dict[str, np.ndarray]]
) -> DataFrame:
    """Return sample_id, sex and per-sample sums over all variants. ``agg_fn`` computes the sums for one dosage matrix.

    Partitions are pre-aggregated, so each task shuffles one row per sample regardless of its variant count.
    """
    sample_columns = {
        "sample_id": pa.array(genotypes.sample_ids, pa.string()),
        "sex": pa.array([person.sex for person in genotypes.people], pa.int32()),
    }
    n_samples = len(genotypes.people)
    zeros = agg_fn(np.zeros((0, n_samples), np.int8))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = zeros
        for batch in slice_batches(batches, kernel_batch_size(n_samples)):
            totals = {
                name: totals[name] + sums
                for name, sums in agg_fn(dosage_matrix(batch["dosages"])).items()
            }
        yield pa.record_batch(sample_columns | totals)

    zeros_df = genotypes.variants.sparkSession.createDataFrame(
        pa.table(sample_columns | zeros)
    ).coalesce(1)
    partial_sums = genotypes.variants.select("dosages").mapInArrow(
        aggregate_partition, zeros_df.schema
    )
    return aggregate_by(
        partial_sums.union(zeros_df),
        list(sample_columns),
        **{name: f"sum({name})" for name in zeros},
    )
