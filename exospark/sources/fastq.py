"""Paired-end gzip FASTQ I/O: a folder of ``<sample>_1.fq.gz`` and ``<sample>_2.fq.gz``, or parts with a manifest."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import zip_longest
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from exospark import schemas
from exospark.functions.arrays import group_sorted_batches, make_arrow_udf
from exospark.functions.expressions import with_sql_columns, aggregate_by, text
from exospark.operators.ordering import sort_by_range
from exospark.operators.trimming import MATES, PAIR_COLUMNS, explode_mates
from exospark.runtime import (
    collect_bounded,
    create_local_table,
    store,
    default_task_count,
    distribute_work_items,
)
from exospark.sources import bgzf
from exospark.sources.fastq_index import LINES_PER_RECORD, share_lines, shares_in_step
from exospark.sources.files import (
    MAX_FILES,
    SUCCESS,
    publish_concatenated_files,
    exists,
    file_bytes,
    list_files,
    prepare_output_path,
    read_part_ranges,
    qualify_path,
    replacing,
    staging_folder,
    stream_lines,
    write_named_files,
    write_note,
)

SUFFIX = ".fq.gz"

_RECORDS_PER_BATCH = 10_000
_RECORD = (
    "'@' || read_name || '/#\n' || nvl(seq#, '') || '\n+\n' || nvl(qual#, '') || '\n'"
)
_FILE_PAIR = "sample_id string, file1 string, file2 string"
_PART_LIST = "part-list"
_PART_SCHEMA = f"{_FILE_PAIR}, n_pairs bigint"


def build_sample_manifest(
    spark: SparkSession, folder: str, suffix: str = SUFFIX
) -> DataFrame:
    """Build a sample manifest (sample_id, file1, file2, complete) for ``folder`` without opening its FASTQ files.

    Only the final mate suffix is stripped, so a sample ID may itself end in ``_1``. Subfolders are ignored.
    For a folder written by ``write_fastq_parts``, the manifest has one row per part.
    """
    if exists(manifest_path := f"{qualify_path(spark, folder)}/{_PART_LIST}"):
        if not exists(f"{manifest_path}/{SUCCESS}"):
            raise FileNotFoundError(
                f"{folder} is incomplete: its parts were never committed."
            )
        return with_sql_columns(
            spark.read.schema(_FILE_PAIR).parquet(manifest_path), complete="true"
        )
    mate_conditions = {
        mate: f"endswith(name, {text(f'_{mate}{suffix}')})" for mate in MATES
    }
    mate_files = list_files(spark, folder).where(" OR ".join(mate_conditions.values()))
    return aggregate_by(
        with_sql_columns(
            mate_files, sample_id=f"left(name, length(name) - {len(suffix) + 2})"
        ),
        ["sample_id"],
        **{
            f"file{mate}": f"max(IF({condition}, name, NULL))"
            for mate, condition in mate_conditions.items()
        },
        complete="count(*) = 2",
    )


def _parse_records(uri: str, mate: int, lines: pa.Array) -> list[pa.Array]:
    """Parse read names, bases and qualities by line position, since quality strings may start with @ or +."""
    if len(lines) % LINES_PER_RECORD:
        raise ValueError(f"{uri} ends in the middle of a record.")
    headers, bases, separators, qualities = (
        lines.take(np.arange(offset, len(lines), LINES_PER_RECORD))
        for offset in range(LINES_PER_RECORD)
    )
    if not pc.all(
        pc.and_(pc.starts_with(headers, "@"), pc.starts_with(separators, "+"))
    ).as_py():
        raise ValueError(f"{uri} is not FASTQ with four lines per record.")
    names = pc.utf8_slice_codeunits(
        pc.list_element(pc.ascii_split_whitespace(headers, max_splits=1), 0), 1
    )
    return [
        pc.if_else(
            pc.ends_with(names, f"/{mate}"),
            pc.utf8_slice_codeunits(names, 0, -2),
            names,
        ),
        bases,
        qualities,
    ]


def _read_records(
    uri: str, chunks: Iterable[pa.Array], mate: int
) -> Iterator[list[pa.Array]]:
    lines_per_batch = LINES_PER_RECORD * _RECORDS_PER_BATCH
    lines = pa.array([], pa.string())
    for chunk in chunks:
        lines = pa.concat_arrays([lines, chunk])
        while len(lines) >= lines_per_batch:
            yield _parse_records(uri, mate, lines[:lines_per_batch])
            lines = lines[lines_per_batch:]
    if len(lines):
        yield _parse_records(uri, mate, lines)


def _read_mate(folder: str, share: dict, mate: int) -> Iterable[list[pa.Array]]:
    if not share[f"file{mate}"]:
        return ()
    uri = f"{folder}/{share[f'file{mate}']}"
    if start := share.get(f"from{mate}"):
        return _read_records(
            uri,
            share_lines(uri, start["mark"], start["skipped"], share["n_lines"]),
            mate,
        )
    return _read_records(uri, stream_lines(uri, share[f"span{mate}"]), mate)


def _read_splits(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        for mate1, mate2 in zip_longest(
            *(_read_mate(folder, split, mate) for mate in MATES)
        ):
            if (
                split["file1"]
                and split["file2"]
                and not (mate1 and mate2 and mate1[0].equals(mate2[0]))
            ):
                raise ValueError(
                    f"{split['file1']} and {split['file2']} differ in their number of records or names."
                )
            read_names = (mate1 or mate2)[0]
            null_columns = [pa.nulls(len(read_names), pa.string())] * 3
            yield pa.record_batch(
                [
                    pa.repeat(split["sample_id"], len(read_names)),
                    read_names,
                    *(mate1 or null_columns)[1:],
                    *(mate2 or null_columns)[1:],
                ],
                names=list(PAIR_COLUMNS),
            )


def _get_bgzf_sizes(folder: str, names: pa.Array) -> pa.Array:
    return pa.array(
        [name and bgzf.get_bgzf_size(f"{folder}/{name}") for name in names.to_pylist()],
        pa.int64(),
    )


def read_fastq(
    spark: SparkSession,
    folder: str,
    suffix: str = SUFFIX,
    samples: DataFrame | None = None,
) -> DataFrame:
    """Read and deduplicate the read pairs of all samples in ``folder``. A missing mate file yields null columns.

    If ``samples`` is given, only those samples' files are opened. Fails if two mate files differ in record count or
    read names. BGZF files and files written by this module are read in parallel. Other gzip files aren't splittable,
    so one task per sample decompresses them in small batches, and the deduplication shuffle redistributes the rows.
    """
    manifest = build_sample_manifest(spark, folder, suffix)
    folder = qualify_path(spark, folder)
    manifest = (
        manifest
        if samples is None
        else manifest.join(samples, "sample_id", "left_semi")
    )
    size_udf = make_arrow_udf(partial(_get_bgzf_sizes, folder), "bigint")
    manifest_with_sizes = manifest.repartition(default_task_count(spark)).select(
        "sample_id", "file1", "file2", size_udf("file1"), size_udf("file2")
    )

    part_ranges = read_part_ranges(folder)
    splits = []
    bgzf_pairs = []
    for sample, file1, file2, size1, size2 in collect_bounded(
        manifest_with_sizes, MAX_FILES, "file pairs"
    ):
        ranges1 = part_ranges.get(file1, [])
        ranges2 = part_ranges.get(file2, [])
        if (size1 or not file1) and (size2 or not file2):
            bgzf_pairs.append((sample, file1, file2, size1, size2))
        else:
            range_pairs = (
                zip(ranges1, ranges2)
                if len(ranges1) == len(ranges2) > 0
                else [(None, None)]
            )
            splits += [
                (sample, file1, file2, *range_pair) for range_pair in range_pairs
            ]

    splits_df = distribute_work_items(
        spark, splits, f"{_FILE_PAIR}, span1 array<bigint>, span2 array<bigint>"
    )
    if bgzf_pairs:
        split_bytes = bgzf.target_split_bytes(
            spark, sum(size1 or size2 for *_, size1, size2 in bgzf_pairs)
        )
        bgzf_pairs_df = distribute_work_items(
            spark, bgzf_pairs, f"{_FILE_PAIR}, size1 bigint, size2 bigint"
        )
        splits_df = splits_df.unionByName(
            shares_in_step(bgzf_pairs_df, folder, split_bytes), allowMissingColumns=True
        )
    return splits_df.mapInArrow(partial(_read_splits, folder), schemas.PAIRS).distinct()


def _add_placeholders_and_tiebreaker(
    pairs: DataFrame, samples: Sequence[str]
) -> DataFrame:
    """Add a placeholder row for each of ``samples`` and a hash that keeps mates in sync when read names repeat."""
    placeholders = create_local_table(
        pairs.sparkSession, zip(samples), "sample_id string"
    )
    return with_sql_columns(
        pairs.unionByName(placeholders, allowMissingColumns=True),
        tie="xxhash64(seq1, qual1, seq2, qual2)",
    )


def write_fastq(
    pairs: DataFrame, folder: str, samples: Sequence[str] = (), suffix: str = SUFFIX
) -> None:
    """Write two mate files per sample, both sorted by read name; nulls become empty lines.

    Files are created for all ``samples``, even those with no pairs. A single task concatenates each file's parts;
    use ``write_fastq_parts`` to avoid that step.
    """
    file_name_expr = f"sample_id || '_#{suffix}'"
    records = explode_mates(
        _add_placeholders_and_tiebreaker(pairs, samples),
        "sample_id",
        "read_name",
        "tie",
        file=file_name_expr,
        content=_RECORD,
    )
    write_named_files(records, folder, ["read_name", "tie"], together="sample_id")


def _write_mate_parts(
    folder: str, drafts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sample, sample_batches in group_sorted_batches(batches, "sample_id"):
        stem = f"sample_id={quote(sample, safe='')}/part-{TaskContext.get().partitionId():09d}"
        file_names, n_pairs = {mate: f"{stem}_{mate}{SUFFIX}" for mate in MATES}, 0
        with ExitStack() as stack:
            streams = {
                mate: stack.enter_context(
                    replacing(f"{folder}/{file_names[mate]}", drafts)
                )
                for mate in MATES
            }
            for batch in sample_batches:
                n_pairs += pc.count(batch["record1"]).as_py()
                for mate, stream in streams.items():
                    stream.write(file_bytes(file_names[mate], batch[f"record{mate}"]))
        yield pa.record_batch(
            {
                "sample_id": [sample],
                "file1": [file_names[1]],
                "file2": [file_names[2]],
                "n_pairs": [n_pairs],
            }
        )


def write_fastq_parts(
    pairs: DataFrame, folder: str, samples: Sequence[str] = ()
) -> DataFrame:
    """Write each sample as paired part files, range-partitioned by read name so no task must handle a whole sample.

    Each part is staged and then renamed to a deterministic path, so retries are idempotent and failed attempts leave
    no partial files. Parts become visible once the ``part-list`` manifest is committed. Returns that manifest.
    """
    spark = pairs.sparkSession
    folder = qualify_path(spark, prepare_output_path(spark, folder))
    sorted_pairs = sort_by_range(
        _add_placeholders_and_tiebreaker(pairs, samples),
        ["sample_id", "read_name", "tie"],
        default_task_count(spark),
    )
    records = sorted_pairs.selectExpr(
        "sample_id",
        *(f"{_RECORD} AS record#".replace("#", str(mate)) for mate in MATES),
    )
    with staging_folder(spark, folder) as staging:
        parts = records.mapInArrow(
            partial(_write_mate_parts, folder, staging), _PART_SCHEMA
        )
        manifest = store(parts, f"{folder}/{_PART_LIST}")
    write_note(f"{folder}/{SUCCESS}")
    return manifest


def join_fastq_parts(spark: SparkSession, parts: str, output: str) -> None:
    """Concatenate a folder of FASTQ parts into two mate files per sample, without decompressing them."""
    part_files = explode_mates(
        build_sample_manifest(spark, parts),
        file=f"sample_id || '_#{SUFFIX}'",
        part="file#",
    )
    publish_concatenated_files(
        part_files, qualify_path(spark, parts), qualify_path(spark, output)
    )
