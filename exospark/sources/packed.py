"""Read and write PLINK binary file sets (bed/bim/fam), with two bits per genotype in variant-major order."""

from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from exospark.functions.arrays import Ragged, matrix_to_strings, make_arrow_udf
from exospark.functions.contigs import chromosome_name
from exospark.functions.expressions import with_sql_columns
from exospark.operators.genotypes import GenotypeSet, dosage_matrix, kernel_batch_size
from exospark.sources.files import (
    list_entries,
    resolve_filesystem,
    qualify_path,
    read_metadata_file,
    write_named_files,
)
from exospark.sources.ped import (
    VARIANTS_PER_SET,
    assign_file_sets,
    parse_person,
    build_sample_lines,
    read_map,
)

# Magic bytes of a variant-major bed file, and the dosage for each two-bit code from 0 to 3.
MAGIC = bytes([0x6C, 0x1B, 0x01])
DOSAGE_OF_VALUE = "2.10"

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)


def _pack(dosages: pa.Array) -> pa.Array:
    code_lookup = np.zeros(256, np.uint8)
    code_lookup[list(DOSAGE_OF_VALUE.encode())] = range(4)
    codes = code_lookup.take(dosage_matrix(dosages) + ord("0"))
    codes = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 4)))
    return matrix_to_strings(
        sum(codes[:, offset::4] << shift for offset, shift in enumerate(_SHIFTS)),
        pa.binary(),
    )


def write_packed(
    genotypes: GenotypeSet, folder: str, variants_per_set: int = VARIANTS_PER_SET
) -> None:
    """Write consecutive file sets ``genotypes.<n>`` in locus order; the first allele of a bim line is alt."""
    variants_df = assign_file_sets(genotypes, variants_per_set)
    pack_udf = make_arrow_udf(_pack, "binary", kernel_batch_size(len(genotypes.people)))
    bed_expr = f"IF(no = 0, X'{MAGIC.hex()}' || packed, packed)"
    bim_expr = "binary(concat_ws('\t', map_line, alt, ref) || '\n')"
    bed_bim_df = variants_df.withColumn("packed", pack_udf("dosages")).selectExpr(
        "no",
        f"stack(2, stem || '.bed', {bed_expr}, stem || '.bim', {bim_expr}) AS (file, content)",
    )
    fam_df = build_sample_lines(variants_df, genotypes).selectExpr(
        "person", "stem || '.fam'", "binary(fields || '\n')"
    )
    write_named_files(bed_bim_df.union(fam_df), folder, ["no"])


def _fetch_packed(
    fam: str, stems: pa.Array, numbers: pa.Array, n_rows: pa.Array
) -> pa.Array:
    """Fetch packed genotypes with one byte-range read of the bed file per run of consecutive bim lines."""
    bytes_per_variant = -(-len(fam.splitlines()) // 4)
    encoded_stems = stems.dictionary_encode()
    numbers = numbers.to_numpy()
    packed = np.empty((len(stems), bytes_per_variant), np.uint8)
    for stem_index, stem in enumerate(
        map(unquote, encoded_stems.dictionary.to_pylist())
    ):
        row_indices = np.flatnonzero(encoded_stems.indices.to_numpy() == stem_index)
        row_indices = row_indices[np.argsort(numbers[row_indices])]
        if read_metadata_file(f"{stem}.fam").strip() != fam:
            raise ValueError(f"{stem}.fam names other people than the first file set.")
        filesystem, path = resolve_filesystem(f"{stem}.bed")
        with filesystem.open_input_file(path) as bed_file:
            if bed_file.read(len(MAGIC)) != MAGIC:
                raise ValueError(
                    f"{stem}.bed doesn't start like a variant-major bed file."
                )
            if (
                bed_file.size()
                != len(MAGIC) + bytes_per_variant * n_rows[row_indices[0]].as_py()
            ):
                raise ValueError(
                    f"The size of {stem}.bed doesn't fit its bim and fam files."
                )
            for run in np.split(
                row_indices, np.flatnonzero(np.diff(numbers[row_indices]) != 1) + 1
            ):
                data = bed_file.read_at(
                    bytes_per_variant * len(run),
                    len(MAGIC) + bytes_per_variant * int(numbers[run[0]]),
                )
                packed[run] = np.frombuffer(data, np.uint8).reshape(
                    len(run), bytes_per_variant
                )
    return matrix_to_strings(packed, pa.binary())


def _unpack(n_people: int, packed: pa.Array) -> pa.Array:
    codes = (Ragged(packed).values[:, None] >> _SHIFTS & 3).reshape(
        len(packed), 4 * -(-n_people // 4)
    )
    return matrix_to_strings(
        np.frombuffer(DOSAGE_OF_VALUE.encode(), np.uint8).take(codes[:, :n_people])
    )


def read_packed(spark: SparkSession, folder: str) -> GenotypeSet:
    """Read genotypes from all file sets in ``folder``, with extra columns ``chr`` and ``packed`` (the raw bytes).

    Genotypes are fetched after filters on contig, position, ID or alleles, so only matching variants are read from
    the bed files, and nothing is read from them if no genotype column is selected. Fails if a file set being read
    has a bed file with the wrong magic bytes or size, or lists different samples than the first file set.
    """
    folder = qualify_path(spark, folder)
    fam_files = [
        entry.base_name
        for entry in list_entries(folder)
        if entry.base_name.endswith(".fam")
    ]
    fam = read_metadata_file(f"{folder}/{fam_files[0]}").strip() if fam_files else ""
    samples = tuple(map(parse_person, fam.splitlines()))
    fetch_udf = make_arrow_udf(
        partial(_fetch_packed, fam),
        "binary",
        64 * kernel_batch_size(len(samples)),
        after_filters=True,
    )
    unpack_udf = make_arrow_udf(
        partial(_unpack, len(samples)),
        "string",
        kernel_batch_size(len(samples)),
        after_filters=True,
    )
    variants_df = with_sql_columns(
        read_map(spark, folder, "*.bim"),
        ref="fields[5]",
        alt="fields[4]",
        contig=chromosome_name(),
    )
    genotypes_df = variants_df.withColumn(
        "packed", fetch_udf("stem", "no", "n_rows")
    ).withColumn("dosages", unpack_udf("packed"))
    return GenotypeSet(genotypes_df.drop("stem", "no", "n_rows", "fields"), samples)
