"""Line-wrapped multi-record FASTA I/O. Records can be too large for one task, so they are processed in fragments."""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from exospark.functions.arrays import make_arrow_udf
from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.operators.genome import MAX_CONTIGS, WINDOW_SIZE, retile
from exospark.runtime import materialize, default_task_count, distribute_work_items
from exospark.sources.files import (
    exists,
    resolve_filesystem,
    read_metadata_file,
    write_named_files,
)
from exospark.sources.text import read_lines

FILE_NAMES = "*.{fa,fasta,fna,fa.gz,fasta.gz,fna.gz}"
LINE_WIDTH = 60

_INDEX_SUFFIX = ".fai"
_BASES_PER_FETCH = 1 << 20
_LINES_PER_FRAGMENT = 1000
_FRAGMENT_SCHEMA = "file string, split bigint, serial bigint, title string, seq string"


def _concat_sequence_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive sequence lines into fragments. Only a record's first fragment has a ``title``."""
    for batch in batches:
        lines = batch["line"]
        line_order = batch["line_order"]
        is_title = pc.starts_with(lines, ">")
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        is_fragment_start = is_title.to_numpy(zero_copy_only=False) | (
            np.arange(len(batch)) % _LINES_PER_FRAGMENT == 0
        )
        is_fragment_start[1:] |= (np.diff(file_ids) != 0) | (
            np.diff(line_order.field("split").to_numpy()) != 0
        )
        start_indices = np.flatnonzero(is_fragment_start)
        bases = pc.if_else(is_title, "", pc.ascii_trim_whitespace(lines)).cast(
            pa.string()
        )
        yield pa.record_batch(
            {
                "file": batch["file"].take(start_indices),
                "split": line_order.field("split").take(start_indices),
                "serial": line_order.field("serial").take(start_indices),
                "title": pc.if_else(is_title, lines, None).take(start_indices),
                "seq": pc.binary_join(
                    pa.ListArray.from_arrays(
                        np.append(start_indices, len(batch)), bases
                    ),
                    "",
                ),
            }
        )


def _read_fragments(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read fragments (file, record, title, tile_start, seq). The offset windows shuffle lengths, not sequences."""
    fragments = materialize(
        read_lines(spark, paths, FILE_NAMES).mapInArrow(
            _concat_sequence_lines, _FRAGMENT_SCHEMA
        )
    )
    file_window = "OVER (PARTITION BY file ORDER BY split, serial)"
    record_window = "OVER (PARTITION BY file, record ORDER BY split, serial)"
    metadata = with_sql_columns(fragments, size="octet_length(seq)").drop("seq")
    metadata = with_sql_columns(
        with_sql_columns(metadata, record=f"count(title) {file_window}"),
        title=f"substring(first(title) {record_window}, 2)",
        tile_start=f"sum(size) {record_window} - size",
    )
    return fragments.drop("title").join(
        metadata.where("title IS NOT NULL"), ["file", "split", "serial"]
    )


def _fetch_bases(
    files: pa.Array, starts: pa.Array, ends: pa.Array, sizes: pa.Array
) -> pa.Array:
    """Fetch the bases in each byte range, coalescing adjacent ranges of a file into a single read."""
    files, starts, ends, sequences = (
        np.array(files.to_pylist()),
        starts.to_numpy(),
        ends.to_numpy(),
        [],
    )
    is_boundary = (
        (files[1:] != files[:-1])
        | (starts[1:] < ends[:-1])
        | (starts[1:] > ends[:-1] + len("\r\n"))
    )
    for indices in np.split(np.arange(len(files)), np.flatnonzero(is_boundary) + 1):
        (filesystem, path), read_offset = resolve_filesystem(
            str(files[indices[0]])
        ), int(starts[indices[0]])
        with filesystem.open_input_file(path) as file:
            data = file.read_at(
                int(ends[indices[-1]]) - read_offset, min(read_offset, file.size())
            )
        tiles = [
            data[starts[i] - read_offset : ends[i] - read_offset].translate(
                None, b"\r\n"
            )
            for i in indices
        ]
        if (
            b">" in data
            or [len(tile) for tile in tiles] != sizes.take(indices).to_pylist()
        ):
            raise ValueError(f"{path}{_INDEX_SUFFIX} is not the index of that file.")
        sequences += tiles
    return pa.array(sequences, pa.string())


def _read_by_index(
    spark: SparkSession, files: Sequence[str], tile_width: int
) -> DataFrame:
    """Read tiles using ``.fai`` indexes, which give each contig's length, byte offset, and bases and bytes per line."""
    index_entries = [
        (file, line.split("\t"))
        for file in files
        for line in read_metadata_file(file + _INDEX_SUFFIX).splitlines()
    ]
    if len(index_entries) > MAX_CONTIGS:
        raise ValueError(f"More than {MAX_CONTIGS:,} contigs.")
    contigs = distribute_work_items(
        spark,
        ((file, fields[0], *map(int, fields[1:5])) for file, fields in index_entries),
        "file string, contig string, length bigint, first_byte bigint, line_bases bigint, line_bytes bigint",
    )

    def byte_offset_expr(position: str) -> str:
        return f"first_byte + ({position}) DIV line_bases * line_bytes + ({position}) % line_bases"

    fetch_size = max(_BASES_PER_FETCH // tile_width, 1) * tile_width
    fetch_ranges = with_sql_columns(
        contigs.where("length > 0"),
        first=f"explode(sequence(0L, length - 1, {fetch_size}))",
    )
    tiles = with_sql_columns(
        fetch_ranges.repartition(default_task_count(spark)),
        tile_start=f"explode(sequence(first, least(first + {fetch_size}, length) - 1, {tile_width}))",
    )
    tiles = with_sql_columns(tiles, size=f"least({tile_width}, length - tile_start)")
    tiles = with_sql_columns(
        tiles,
        start=byte_offset_expr("tile_start"),
        end=f"{byte_offset_expr('tile_start + size - 1')} + 1",
    )
    fetch_udf = make_arrow_udf(
        _fetch_bases, "string", fetch_size // tile_width, after_filters=True
    )
    return tiles.select(
        "contig", "tile_start", fetch_udf("file", "start", "end", "size").alias("seq")
    )


def read_fasta(
    spark: SparkSession, paths: str | Sequence[str], tile_width: int = WINDOW_SIZE
) -> DataFrame:
    """Read a genome as tiles (contig, tile_start, seq), preserving case. The contig name is the title's first word.

    If every file is uncompressed and has a ``.fai`` index next to it, bases are fetched by byte offset. They are then
    neither shuffled nor checkpointed, and filters on contig or tile_start prune tiles before they are read.
    """
    files = [
        unquote(file) for file in read_lines(spark, paths, FILE_NAMES).inputFiles()
    ]
    if files and all(
        not file.endswith(".gz") and exists(file + _INDEX_SUFFIX) for file in files
    ):
        return _read_by_index(spark, files, tile_width)
    fragments = _read_fragments(spark, paths).selectExpr(
        r"regexp_extract(title, r'^\S*', 0) AS contig", "tile_start", "seq"
    )
    return retile(fragments, tile_width)


def read_contaminants(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read short records as (contaminant, seq), named by full title. Records with the same title are not merged."""
    full_seq_expr = (
        "array_join(sort_array(collect_list(struct(tile_start, seq))).seq, '')"
    )
    records = aggregate_by(
        _read_fragments(spark, paths), ["file", "record", "title"], seq=full_seq_expr
    )
    return records.selectExpr("title AS contaminant", "seq")


def _wrap_sequence_expr(seq: str, width: int) -> str:
    return f"regexp_replace({seq}, '.{{1,{width}}}', '$0\n')"


def write_fasta(
    genome: DataFrame, folder: str, line_width: int = LINE_WIDTH, n_files: int = 8
) -> None:
    """Write genome tiles as one record per contig, hash-partitioned into up to ``n_files`` files ``genome.<n>.fa``."""
    fragments = retile(genome, line_width * _LINES_PER_FRAGMENT).selectExpr(
        f"'genome.' || pmod(hash(contig), {n_files}) || '.fa' AS file",
        "contig",
        "tile_start",
        f"IF(tile_start = 0, '>' || contig || ' dna\n', '') || {_wrap_sequence_expr('seq', line_width)} AS content",
    )
    write_named_files(fragments, folder, ["contig", "tile_start"])


def write_contaminants(
    contaminants: DataFrame, folder: str, line_width: int = LINE_WIDTH
) -> None:
    """Write contaminants as one file ``<collection>.fa`` per collection."""
    records = contaminants.selectExpr(
        "collection || '.fa' AS file",
        f"'>' || contaminant || '\n' || {_wrap_sequence_expr('seq', line_width)} AS content",
    )
    write_named_files(records, folder, ["content"])
