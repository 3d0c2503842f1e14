"""Line-based I/O on Spark's text source: sorted shards with headers and content-based compression detection."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from exospark.functions.expressions import (
    with_sql_columns,
    aggregate_by,
    text,
    string_literals,
)
from exospark.operators.ordering import number_rows, sort_by_range
from exospark.runtime import (
    create_local_table,
    default_task_count,
    distribute_work_items,
)
from exospark.sources.bgzf import get_bgzf_size, read_bgzf_lines
from exospark.sources.files import MAX_FILES, is_gzip, prepare_output_path, stream_lines

_HEADER_CHUNK_BYTES = 1 << 16

# Make the CSV sink write a single column verbatim: the only special character is a newline, which no line contains.
_RAW_TEXT_CSV_OPTIONS = {
    "sep": "\n",
    "comment": "\n",
    "lineSep": "\n",
    "quote": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read all files under ``paths`` whose names match ``pattern`` as (file, line_order, line) rows.

    ``line_order`` is a sort key that preserves line order without the extra pass needed to compute line numbers.
    """
    paths = (
        [str(path) for path in paths] if isinstance(paths, list | tuple) else str(paths)
    )
    return spark.read.text(
        paths, pathGlobFilter=pattern, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS serial) AS line_order",
        "value AS line",
    )


def read_numbered_lines(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read non-empty lines with their file, 1-based ``row_no`` within it, and per-file count ``n_rows``."""
    lines = read_lines(spark, path, pattern).where("line != ''")
    return number_rows(lines, ["file"], ["line_order"]).drop("line_order")


def file_stem(file: str = "file") -> str:
    """Return a SQL expression for a file path without its last extension, which companion files share."""
    return f"regexp_replace({file}, '[.][^./]*$', '')"


def split_fields(line: str = "line") -> str:
    """Return a SQL expression that splits a hand-edited line on tabs if present, otherwise on runs of spaces."""
    return f"IF(contains({line}, '\t'), split({line}, '\t'), split(trim({line}), ' +'))"


@dataclass(frozen=True)
class FilesWithHeaders:
    """The ``lines`` (file, line) of a set of files, and a mapping from each distinct header to its files."""

    lines: DataFrame
    headers: dict[str, list[str]]


def _inspect_files(
    marker: str, wanted: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch["file"].to_pylist():
            chunks = stream_lines(unquote(file), chunk_bytes=_HEADER_CHUNK_BYTES)
            lines = (line.as_py() for chunk in chunks for line in chunk)
            header = takewhile(lambda line: line.startswith(marker), lines)
            yield pa.record_batch(
                {
                    "file": [file],
                    "header": [
                        "\n".join(line for line in header if line.startswith(wanted))
                    ],
                    "misnamed": [is_gzip(unquote(file)) != file.endswith(".gz")],
                    "size": pa.array([get_bgzf_size(unquote(file))], pa.int64()),
                }
            )


def _stream_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch["file"].to_pylist():
            for lines in stream_lines(unquote(file)):
                yield pa.record_batch(
                    {"file": pa.repeat(file, len(lines)), "line": lines}
                )


def read_files_with_headers(
    spark: SparkSession, path: str, pattern: str, marker: str, wanted: str
) -> FilesWithHeaders:
    """Read plain or gzip files, collecting as each header the leading ``marker`` lines that start with ``wanted``.

    Inspection tasks read only the start and end of each file. BGZF files are then split across tasks. Other files
    use Spark's built-in reader, which splits large plain files, if their extension matches their compression.
    The rest are streamed, with the compression detected from their content.
    """
    scan = spark.read.text(str(path), pathGlobFilter=pattern, recursiveFileLookup=True)
    files = [(re.sub(r"^(\w+):///", r"\1:/", file),) for file in scan.inputFiles()]
    if len(files) > MAX_FILES:
        raise ValueError(f"More than {MAX_FILES:,} files in {path}.")
    file_metadata = create_local_table(spark, files, "file string").mapInArrow(
        partial(_inspect_files, marker, wanted),
        "file string, header string, misnamed boolean, size bigint",
    )
    custom_reader_files_expr = (
        "collect_list(IF(misnamed OR size IS NOT NULL, (file, size), NULL))"
    )
    groups = aggregate_by(
        file_metadata,
        ["header"],
        files="sort_array(collect_list(file))",
        unusual=custom_reader_files_expr,
    ).collect()

    lines = scan.selectExpr("_metadata.file_path AS file", "value AS line")
    if sizes := dict(file for group in groups for file in group.unusual):
        lines = lines.where(
            "false"
            if len(sizes) == len(files)
            else f"file NOT IN ({string_literals(sizes)})"
        )
    if misnamed_files := [(file,) for file, size in sizes.items() if not size]:
        lines = lines.union(
            distribute_work_items(spark, misnamed_files, "file string").mapInArrow(
                _stream_files, lines.schema
            )
        )
    if bgzf_files := [
        (file, unquote(file), size) for file, size in sizes.items() if size
    ]:
        lines = lines.union(read_bgzf_lines(spark, bgzf_files).drop("virtual_offset"))
    return FilesWithHeaders(
        lines,
        {
            group.header: group.files
            for group in sorted(groups, key=lambda group: group.files)
        },
    )


def _write_text_shards(
    lines: DataFrame, path: str, suffix: str, *partition_cols: str
) -> None:
    """Write text shards with ``suffix``, which downstream tools use to detect the format.

    Spark's text sink hardcodes ``.txt``, so other extensions use the CSV sink. Tasks write shards under their final
    names, so no rename is needed after the job commits.
    """
    writer = lines.write.mode("append").partitionBy(*partition_cols)
    writer = writer.option("compression", "gzip" if suffix.endswith(".gz") else "none")
    path = prepare_output_path(lines.sparkSession, path)
    extension = suffix.removesuffix(".gz").removeprefix(".")
    if extension == "txt":
        writer.text(path)
    else:
        writer.options(extension=extension, **_RAW_TEXT_CSV_OPTIONS).csv(path)


def write_lines(
    lines: DataFrame,
    path: str,
    order: Sequence[str],
    header: str | None = None,
    suffix: str = ".txt",
) -> None:
    """Write the ``line`` column sorted by ``order`` as shards in file name order, each starting with ``header``.

    ``suffix`` is a three-letter extension; append ``.gz`` to compress the shards. Only ``.txt`` preserves empty lines.
    """
    if header is None:
        _write_text_shards(sort_by_range(lines, order).select("line"), path, suffix)
        return
    # Add a null placeholder row so the header is written even when the input is empty.
    placeholder = create_local_table(lines.sparkSession, [(None,)], "line string")
    sorted_df = sort_by_range(
        lines.unionByName(placeholder, allowMissingColumns=True), order
    )
    flagged_df = with_sql_columns(
        sorted_df,
        is_first="monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)",
    )
    with_header_expr = f"explode(IF(is_first, array_append(split({text(header)}, '\n'), line), array(line))) AS line"
    _write_text_shards(
        flagged_df.selectExpr(with_header_expr).where("line IS NOT NULL"), path, suffix
    )


def _add_header_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ensure each sample in the partition has exactly one header placeholder: a row with a null line."""
    seen_samples = set()
    for batch in batches:
        new_samples = set(batch["sample_id"].unique().to_pylist()) - seen_samples
        seen_samples |= new_samples
        yield pa.RecordBatch.from_pylist(
            [{"sample_id": sample} for sample in sorted(new_samples)], batch.schema
        )
        yield batch.filter(batch["line"].is_valid())


def write_sample_lines(
    lines: DataFrame,
    path: str,
    order: Sequence[str],
    header: str | None = None,
    suffix: str = ".txt",
    line: str = "line",
) -> None:
    """Write lines sorted by ``order`` to ``sample_id=<id>`` partitions; large samples span multiple shards.

    ``header`` is a SQL expression over ``sample_id`` that is prepended to every shard. When it is set, a row with a
    null line produces a header-only file for a sample with no records. Sampling the range boundaries evaluates the
    input an extra time, so pass an expensive ``line`` as an expression to defer it until after repartitioning.
    """
    sort_keys = {f"key{i}": key for i, key in enumerate(order)}
    partitioned_df = with_sql_columns(lines, **sort_keys).repartitionByRange(
        default_task_count(lines.sparkSession), "sample_id", *sort_keys
    )
    partitioned_df = with_sql_columns(partitioned_df, line=line).select(
        "sample_id", "line", *sort_keys
    )
    if header is None:
        sorted_df = partitioned_df.sortWithinPartitions("sample_id", *sort_keys)
    else:
        partitioned_df = with_sql_columns(
            partitioned_df.mapInArrow(
                _add_header_rows, partitioned_df.schema.toNullable()
            ),
            is_record="line IS NOT NULL",
        )
        with_header_expr = f"posexplode(IF(is_record, array(line), split({header}, '\n'))) AS (header_line, line)"
        partitioned_df = partitioned_df.selectExpr(
            "sample_id", "is_record", *sort_keys, with_header_expr
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "sample_id", "is_record", *sort_keys, "header_line"
        )
    _write_text_shards(sorted_df.select("sample_id", "line"), path, suffix, "sample_id")
