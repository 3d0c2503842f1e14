"""Read and write a cohort as a single BGZF-compressed VCF with a tabix index, as external tools expect.

Each task sorts, compresses and indexes its own range partition. BGZF blocks can be concatenated, so only the final
byte copy runs in a single task. Only the index, which scales with genome size, is collected to the driver.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession

from exospark.functions.arrays import Ragged
from exospark.functions.contigs import locus_sort_keys
from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.operators.genotypes import Cohort
from exospark.operators.ordering import sort_by_range
from exospark.runtime import (
    collect_bounded,
    create_local_table,
    default_task_count,
    distribute_work_items,
)
from exospark.sources import bgzf, tabix
from exospark.sources.files import (
    exists,
    concat_parts,
    resolve_filesystem,
    qualify_path,
    replacing,
    staging_folder,
    stream_lines,
)
from exospark.sources.stores import Region, overlaps_any
from exospark.sources.vcf import format_cohort_lines, parse_records, parse_sample_ids

# The index has roughly one entry per 16 kb of genome, plus one per task.
_MAX_INDEX_ENTRIES = 2_000_000

_INDEX_ENTRY_KEYS = ("part", "contig", "first_window", "last_window")


def _write_part(
    staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress a partition into a part file unique to this task attempt, yielding each line's virtual offsets."""
    (filesystem, folder), part_name = (
        resolve_filesystem(staging),
        f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}",
    )
    with filesystem.open_output_stream(f"{folder}/{part_name}") as stream:
        for batch in batches:
            lines = Ragged(batch["line"])
            blocks, offsets = bgzf.compress_blocks(
                lines.values.tobytes(), lines.offsets
            )
            offsets += stream.tell() << bgzf.OFFSET_BITS
            stream.write(blocks)
            key_columns = {"part": pa.repeat(part_name, len(batch))} | {
                name: batch[name] for name in _INDEX_ENTRY_KEYS[1:]
            }
            yield pa.record_batch(
                key_columns | {"begin": offsets[:-1], "end": offsets[1:]}
            )


def _stage_records(lines_df: DataFrame, staging: str) -> list[Row]:
    """Write part files to ``staging`` and return their index entries in file order, with part-relative offsets."""
    last_base_expr = "greatest(pos + length(ref) - 2, 0)"
    sorted_df = sort_by_range(
        lines_df, [*locus_sort_keys(), "ref"], default_task_count(lines_df.sparkSession)
    ).selectExpr(
        "contig",
        f"shiftright(greatest(pos - 1, 0), {tabix.WINDOW_BITS}) AS first_window",
        f"""IF({last_base_expr} < {tabix.MAX_POSITION}, shiftright({last_base_expr}, {tabix.WINDOW_BITS}),
            raise_error(contig || ':' || pos || ' lies beyond what the index can hold.')) AS last_window""",
        "line || '\n' AS line",
    )
    schema = "part string, contig string, first_window bigint, last_window bigint, begin bigint, end bigint"
    offsets_df = sorted_df.mapInArrow(partial(_write_part, staging), schema)
    entries_df = aggregate_by(
        offsets_df,
        _INDEX_ENTRY_KEYS,
        begin="min(begin)",
        end="max(end)",
        n_records="count(*)",
    )
    return sorted(
        collect_bounded(entries_df, _MAX_INDEX_ENTRIES, "index entries"),
        key=lambda row: (row.part, row.begin),
    )


def _write_atomically(uri: str, content: bytes) -> None:
    with replacing(uri) as stream:
        stream.write(content)


def write_indexed_vcf(cohort: Cohort, path: str, with_index: bool = True) -> None:
    """Write a stored cohort in locus order to a single file at ``path``, and its index to ``<path>.tbi``.

    Each file is renamed into place only once complete. Any existing index is truncated before the VCF is replaced,
    so an interrupted write can't leave a stale index pointing into the new file.
    """
    spark, (header, lines_df) = cohort.records.sparkSession, format_cohort_lines(cohort)
    uri = qualify_path(spark, path)
    header_blocks = bgzf.compress_blocks(f"{header}\n".encode())[0]
    folder, _, name = uri.rpartition("/")
    with staging_folder(spark) as staging:
        entries = _stage_records(lines_df, staging)
        part_sizes = defaultdict(int, head=len(header_blocks))
        for entry in entries:
            part_sizes[entry.part] = max(
                part_sizes[entry.part], entry.end >> bgzf.OFFSET_BITS
            )
        _write_atomically(f"{staging}/head", header_blocks)
        _write_atomically(f"{staging}/tail", bgzf.EOF_MARKER)
        if exists(uri + tabix.SUFFIX):
            _write_atomically(uri + tabix.SUFFIX, b"")
        concat_parts(
            create_local_table(
                spark,
                [(name, [*part_sizes, "tail"])],
                "file string, parts array<string>",
            ),
            staging,
            folder,
        )

    part_offsets = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
    index = defaultdict(tabix.ContigIndex)
    for part_name, contig, first_window, last_window, begin, end, n_records in entries:
        base_offset = part_offsets[part_name] << bgzf.OFFSET_BITS
        index[contig].add(
            first_window,
            last_window,
            (begin + base_offset, end + base_offset),
            n_records,
        )
    if with_index:
        _write_atomically(uri + tabix.SUFFIX, tabix.to_bytes(index))


def _as_cohort(uri: str, records_df: DataFrame) -> Cohort:
    lines = (
        line.as_py()
        for chunk in stream_lines(uri, chunk_bytes=bgzf.BLOCK_DATA_BYTES // 16)
        for line in chunk
    )
    *meta_lines, column_header = takewhile(lambda line: line.startswith("#"), lines)
    return Cohort(records_df, parse_sample_ids(column_header), tuple(meta_lines))


def read_bgzf_vcf(spark: SparkSession, path: str) -> Cohort:
    """Read a cohort from a single BGZF file in parallel, including each record's ``virtual_offset``."""
    uri = qualify_path(spark, path)
    if (size := bgzf.get_bgzf_size(uri)) is None:
        raise ValueError(f"{path} is not a complete block-gzip file.")
    return _as_cohort(
        uri,
        parse_records(
            bgzf.read_bgzf_lines(spark, [(uri, uri, size)]), "virtual_offset"
        ),
    )


def _read_chunks(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with bgzf.open_file(uri) as file:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            for offsets, lines in bgzf.read_lines_between(
                file, chunk["begin"], chunk["end"]
            ):
                yield pa.record_batch({"virtual_offset": offsets, "line": lines})


def fetch_regions(spark: SparkSession, path: str, regions: Sequence[Region]) -> Cohort:
    """Read records whose ref allele overlaps any of ``regions``, decompressing only the blocks the index selects."""
    uri = qualify_path(spark, path)
    with bgzf.open_file(uri + tabix.SUFFIX) as file:
        index = tabix.from_bytes(file.read())
    queries = [
        (index[contig], start, end)
        for contig, start, end in regions
        if contig in index and start < end
    ]
    chunks = tabix.merge_chunks(
        [
            chunk
            for contig_index, start, end in queries
            for chunk in contig_index.chunks(start, end)
        ]
    )
    split_bytes = bgzf.target_split_bytes(
        spark, sum(end - begin for begin, end in chunks) >> bgzf.OFFSET_BITS
    )
    lines_df = distribute_work_items(
        spark, tabix.merge_chunks(chunks, split_bytes), "begin bigint, end bigint"
    ).mapInArrow(partial(_read_chunks, uri), "virtual_offset bigint, line string")
    records_df = with_sql_columns(
        parse_records(lines_df, "virtual_offset"),
        genome_start="pos - 1",
        genome_end="pos - 1 + length(ref)",
    )
    return _as_cohort(
        uri, records_df.where(overlaps_any(regions)).drop("genome_start", "genome_end")
    )
