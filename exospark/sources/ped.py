"""Read and write PLINK text files: PED (one line per sample, two alleles per variant) and MAP (one line per variant).

PED line length scales with the genome, so variants are split into consecutive file sets ``genotypes.<n>``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from exospark.functions.arrays import matrix_to_strings
from exospark.functions.contigs import chromosome_code, chromosome_name
from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    aggregate_by,
)
from exospark.operators.genotypes import VARIANT_COLUMNS, GenotypeSet, decode_dosages
from exospark.operators.ordering import number_rows
from exospark.operators.samples import MAX_PEOPLE, Person, sample_array
from exospark.runtime import collect_bounded, prepare_lookup, materialize
from exospark.sources.files import write_named_files
from exospark.sources.text import (
    file_stem,
    read_lines,
    read_numbered_lines,
    split_fields,
)

VARIANTS_PER_SET = 200_000

_VARIANTS_PER_CHUNK = 2000
_N_SAMPLE_FIELDS = 6


def sample_fields_expr(sample: Person) -> str:
    """Format the leading PED/FAM fields: family ID, sample ID, unknown parents, sex and phenotype (-9 if missing)."""
    return f"{sample.sample_id} {sample.sample_id} 0 0 {sample.sex} {sample.severity or -9}"


def parse_person(fields: str) -> Person:
    """Parse the leading PED/FAM fields into a ``Person``; the inverse of ``sample_fields_expr``."""
    _, sample_id, _, _, sex, trait = fields.split()
    return Person(
        sample_id,
        sex=int(sex),
        severity=int(trait) if trait.isdigit() and int(trait) else None,
    )


def assign_file_sets(genotypes: GenotypeSet, variants_per_set: int) -> DataFrame:
    """Assign variants to file sets, adding ``chr``, ``stem``, ``no`` (0-based index in the set) and ``map_line``."""
    variants_df = with_sql_columns(
        genotypes.variants.select(*VARIANT_COLUMNS), chr=f"nvl({chromosome_code()}, 0)"
    )
    return with_sql_columns(
        number_rows(materialize(variants_df), [], ["chr", "pos", "contig", "ref"]),
        stem=f"format_string('genotypes.%05d', (row_no - 1) DIV {variants_per_set})",
        no=f"(row_no - 1) % {variants_per_set}",
        map_line="concat_ws('\t', chr, nvl(snpid, '.'), 0, pos)",
    )


def build_sample_lines(variants_df: DataFrame, genotypes: GenotypeSet) -> DataFrame:
    """Return each sample's index and leading fields (stem, person, fields) per file set from ``assign_file_sets``."""
    fields_expr = sample_array(
        [sample_fields_expr(sample) for sample in genotypes.people]
    )
    return variants_df.where("no = 0").selectExpr(
        "stem", f"posexplode({fields_expr}) AS (person, fields)"
    )


def _transpose_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        ref = np.frombuffer(chunk["refs"], np.uint8)
        alt = np.frombuffer(chunk["alts"], np.uint8)
        if not len(ref) == len(alt) == chunk["size"]:
            raise ValueError("PED export needs alleles of one letter.")
        calls = decode_dosages(chunk["dosages"], chunk["size"]).T
        ped_bytes = np.full((*calls.shape, 4), ord(" "), np.uint8)
        ped_bytes[:, :, 1] = np.where(
            calls < 0, ord("0"), np.where(calls == 2, alt, ref)
        )
        ped_bytes[:, :, 3] = np.where(
            calls < 0, ord("0"), np.where(calls == 0, ref, alt)
        )
        yield pa.record_batch(
            {
                "file": pa.repeat(chunk["stem"] + ".ped", len(calls)),
                "person": np.arange(len(calls), dtype=np.int32),
                "no": np.full(len(calls), chunk["first"]),
                "content": matrix_to_strings(
                    ped_bytes.reshape(len(calls), 4 * chunk["size"])
                ),
            }
        )


def write_ped(
    genotypes: GenotypeSet, folder: str, variants_per_set: int = VARIANTS_PER_SET
) -> None:
    """Write PED and MAP file sets in locus order. Tasks transpose variant chunks into per-sample line fragments."""
    variants_df = assign_file_sets(genotypes, variants_per_set)
    chunks_df = aggregate_by(
        with_sql_columns(variants_df, first=f"no - no % {_VARIANTS_PER_CHUNK}"),
        ["stem", "first"],
        members="sort_array(collect_list(struct(no, ref AS refs, alt AS alts, dosages)))",
    )
    concat_exprs = [
        f"binary(array_join(members.{name}, '')) AS {name}"
        for name in ("refs", "alts", "dosages")
    ]
    alleles_df = chunks_df.selectExpr(
        "stem", "first", "size(members) AS size", *concat_exprs
    ).mapInArrow(
        _transpose_chunks, "file string, person int, no bigint, content string"
    )
    prefix_suffix_df = build_sample_lines(variants_df, genotypes).selectExpr(
        "stem || '.ped'", "person", f"stack(2, -1L, fields, {variants_per_set}L, '\n')"
    )
    map_lines_df = variants_df.selectExpr(
        "stem || '.map'", "0", "no", "map_line || '\n'"
    )
    write_named_files(
        materialize(alleles_df.union(prefix_suffix_df).union(map_lines_df)),
        folder,
        ["person", "no"],
    )


def read_map(spark: SparkSession, folder: str, pattern: str = "*.map") -> DataFrame:
    """Read variants from all file sets: stem, 0-based ``no``, n_rows, chr, snpid, pos and the raw ``fields``."""
    return with_sql_columns(
        read_numbered_lines(spark, folder, pattern), fields=split_fields()
    ).selectExpr(
        f"{file_stem()} AS stem",
        "row_no - 1 AS no",
        "n_rows",
        f"{chromosome_code('fields[0]')} AS chr",
        "nullif(fields[1], '.') AS snpid",
        "bigint(fields[3]) AS pos",
        "fields",
    )


def _read_ped_samples(
    spark: SparkSession, folder: str, ranges_df: DataFrame
) -> DataFrame:
    """Read PED lines and extract ``alleles`` per variant range (stem, n_rows, first, n_variants) of their file set."""
    lines_df = read_lines(spark, folder, "*.ped").where("line != ''")
    samples_df = with_sql_columns_once(
        lines_df,
        stem=file_stem(),
        fields=f"regexp_extract(line, r'^(\\S+\\s*){{{_N_SAMPLE_FIELDS}}}', 0)",
    )
    samples_df = with_sql_columns_once(
        samples_df,
        letters="binary(replace(replace(substring(line, length(fields) + 1), ' '), '\t'))",
    )
    alleles_expr = """IF(length(letters) = 2 * n_rows, string(substring(letters, 2 * first + 1, 2 * n_variants)),
        raise_error('The line that starts ' || fields || 'does not fit the variants of ' || stem || '.map'))"""
    return with_sql_columns(
        samples_df.join(prepare_lookup(ranges_df), "stem", "left"), alleles=alleles_expr
    ).drop("letters")


def read_ped_alleles(spark: SparkSession, folder: str) -> DataFrame:
    """Read each sample's alleles per file set and chromosome: sample_id, sex, stem, chr, n_variants and ``alleles``.

    Fails if a PED line doesn't have two allele characters per MAP variant, or if a chromosome's variants aren't
    contiguous in a MAP file.
    """
    count_expr = "IF(count(*) = max(no) - min(no) + 1, count(*), raise_error(stem || '.map mixes its chromosomes'))"
    ranges_df = aggregate_by(
        read_map(spark, folder),
        ["stem", "n_rows", "chr"],
        first="min(no)",
        n_variants=count_expr,
    )
    return with_sql_columns(
        _read_ped_samples(spark, folder, ranges_df), fields="split(fields, '[ \t]+')"
    ).selectExpr(
        "fields[1] AS sample_id",
        "int(fields[4]) AS sex",
        "stem",
        "chr",
        "n_variants",
        "alleles",
    )


def _count_alleles(
    n_people: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        if len(chunk["letters"]) != 2 * n_people * chunk["n_variants"]:
            raise ValueError(
                f"{chunk['stem']}.ped doesn't have one line for each of the {n_people} people."
            )
        alleles = (
            np.frombuffer(chunk["letters"], np.uint8)
            .reshape(n_people, -1, 2)
            .transpose(1, 0, 2)
        )
        is_called = alleles != ord("0")
        max_allele = alleles.max(axis=(1, 2), keepdims=True)
        other_allele = np.where(alleles == max_allele, ord("0"), alleles).max(
            axis=(1, 2), keepdims=True
        )
        if (is_called & (alleles != other_allele) & (alleles != max_allele)).any():
            raise ValueError(
                f"{chunk['stem']}.ped has a variant with more than two alleles."
            )
        max_is_minor = 2 * (alleles == max_allele).sum(
            axis=(1, 2), keepdims=True
        ) <= is_called.sum(axis=(1, 2), keepdims=True)
        ref = np.where(max_is_minor, other_allele, max_allele)
        alt = np.where(max_is_minor, max_allele, other_allele)
        yield pa.record_batch(
            {
                "stem": pa.repeat(chunk["stem"], len(alleles)),
                "no": chunk["first"] + np.arange(len(alleles)),
                "ref": matrix_to_strings(ref[:, 0]),
                "alt": matrix_to_strings(alt[:, 0]),
                "dosages": matrix_to_strings(
                    np.where(
                        is_called.all(axis=2),
                        ord("0") + (alleles == alt).sum(axis=2),
                        ord("."),
                    )
                ),
            }
        )


def read_ped(spark: SparkSession, folder: str) -> GenotypeSet:
    """Read genotypes from all file sets in ``folder``, transposing each chunk to one row per variant.

    PED doesn't record the reference allele, so alt is the minor allele, or ``0`` for monomorphic variants.
    """
    variants_df = read_map(spark, folder)
    chunks_df = aggregate_by(
        with_sql_columns(variants_df, first=f"no - no % {_VARIANTS_PER_CHUNK}"),
        ["stem", "n_rows", "first"],
        n_variants="count(*)",
    )
    sample_chunks_df = _read_ped_samples(spark, folder, chunks_df)
    sample_rows = collect_bounded(
        sample_chunks_df.select("fields").distinct(), MAX_PEOPLE, "people"
    )
    samples = [parse_person(row.fields) for row in sorted(sample_rows)]
    alleles_expr = "binary(array_join(sort_array(collect_list(struct(fields, alleles))).alleles, ''))"
    dosages_df = aggregate_by(
        sample_chunks_df, ["stem", "first", "n_variants"], letters=alleles_expr
    ).mapInArrow(
        partial(_count_alleles, len(samples)),
        "stem string, no bigint, ref string, alt string, dosages string",
    )
    genotypes_df = with_sql_columns(
        dosages_df.join(variants_df, ["stem", "no"]), contig=chromosome_name()
    )
    return GenotypeSet(genotypes_df.select(*VARIANT_COLUMNS), tuple(samples))
