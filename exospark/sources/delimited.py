"""Delimited text I/O: reports, bedGraph tracks, and manually maintained sample lists, phenotypes and rename maps."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from exospark.functions.contigs import locus_sort_keys
from exospark.functions.expressions import with_sql_columns, text
from exospark.operators.ordering import sort_by_range
from exospark.runtime import create_local_table
from exospark.sources.files import prepare_output_path, stream_lines
from exospark.sources.text import (
    read_lines,
    split_fields,
    write_lines,
    write_sample_lines,
)

_LIST_FIELDS = "fid string, iid string, sex int"
_LINE_NO = "line_no struct<file: string, split: bigint, serial: bigint>"


def write_table(
    table: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    quote: bool = False,
    order: Sequence[str] = (),
) -> None:
    """Write CSV or TSV shards, sorted by ``order`` if given. Without ``quote``, fields are quoted only when needed."""
    writer = (sort_by_range(table, order) if order else table).write.mode("append")
    writer.option("extension", "tsv" if sep == "\t" else "csv").csv(
        prepare_output_path(table.sparkSession, path),
        sep=sep,
        header=header,
        quoteAll=quote,
        escape='"',
        nullValue="NA" if quote else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _cast_field_expr(expr: str, field: StructField, cast_function: str = "CAST") -> str:
    data_type = field.dataType.simpleString()
    expr = (
        expr
        if data_type == "string"
        else f"{cast_function}(IF({expr} IN ('', 'NA'), NULL, {expr}) AS {data_type})"
    )
    return f"{expr} AS `{field.name}`"


def _read_header_line(spark: SparkSession, path: str) -> str:
    for file in sorted(read_lines(spark, path).inputFiles()):
        for lines in stream_lines(unquote(file)):
            return lines[0].as_py()
    raise FileNotFoundError(f"No header line in {path}.")


def _require_columns(
    path: str, available: Sequence[str], required: Sequence[str]
) -> None:
    if missing := {name.lower() for name in required} - {
        name.lower() for name in available
    }:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}.")


def read_table(
    spark: SparkSession, path: str, schema: str | None = None, sep: str = ","
) -> DataFrame:
    """Read the ``schema`` columns (default: all, as strings) from CSV with a header. Non-string ``NA`` becomes null."""
    column_names = [
        name.strip('"') for name in _read_header_line(spark, path).split(sep)
    ]
    string_schema = ", ".join(f"`{name}` string" for name in column_names)
    fields = StructType.fromDDL(schema or string_schema).fields
    _require_columns(path, column_names, [field.name for field in fields])
    raw_df = spark.read.csv(
        str(path), string_schema, sep=sep, header=True, escape='"', enforceSchema=False
    )
    return raw_df.selectExpr(
        *(_cast_field_expr(f"`{field.name}`", field) for field in fields)
    )


def read_list(
    spark: SparkSession, path: str, schema: str, header: bool = False
) -> DataFrame:
    """Read the ``schema`` columns from a tab- or space-delimited file, matching by name if it has a header.

    Adds a ``line_no`` column that sorts in input order. Missing trailing fields are null. Because these files are
    edited by hand, invalid values in numeric columns also become null.
    """
    fields = StructType.fromDDL(schema).fields
    column_names, lines = [field.name.lower() for field in fields], read_lines(
        spark, path
    ).where("trim(line) != ''")
    if header:
        header_line = _read_header_line(spark, path)
        _require_columns(path, header_line.split(), column_names)
        column_names, lines = header_line.lower().split(), lines.where(
            f"line != {text(header_line)}"
        )
    return with_sql_columns(lines, fields=split_fields()).selectExpr(
        "struct(file, line_order.split, line_order.serial) AS line_no",
        *(
            _cast_field_expr(
                f"get(fields, {column_names.index(field.name.lower())})",
                field,
                "TRY_CAST",
            )
            for field in fields
        ),
    )


def write_list(
    table: DataFrame,
    path: str,
    columns: Sequence[str],
    order: Sequence[str],
    header: bool = False,
) -> None:
    """Write ``columns`` as unquoted tab-delimited text, with nulls as empty fields."""
    line_expr = f"array_join(array({', '.join(f'string({column})' for column in columns)}), '\t', '')"
    write_lines(
        with_sql_columns(table, line=line_expr),
        path,
        order,
        "\t".join(columns) if header else None,
    )


def read_sample_lists(
    spark: SparkSession,
    keep: str | None = None,
    remove: str | None = None,
    sex: str | None = None,
) -> DataFrame:
    """Read and union the given sample lists into the schema that ``sample_sheet`` expects.

    Keep and remove lists only need FID and IID, so a phenotype file can be used as either.
    """
    list_dfs = [
        create_local_table(spark, [], f"{_LINE_NO}, {_LIST_FIELDS}, list_name string")
    ]
    for name, path in {"keep": keep, "remove": remove}.items():
        if path:
            list_dfs.append(
                with_sql_columns(
                    read_list(spark, path, "fid string, iid string"),
                    sex="NULL",
                    list_name=text(name),
                )
            )
    if sex:
        list_dfs.append(
            with_sql_columns(read_list(spark, sex, _LIST_FIELDS), list_name="'sex'")
        )
    return reduce(DataFrame.union, list_dfs)


def read_phenotypes(
    spark: SparkSession, path: str, trait: str = "severity"
) -> DataFrame:
    """Read a phenotype file whose header includes FID, IID and the ordinal ``trait``, in any order and case.

    The trait, sex and age columns are numeric; all other columns are read as strings.
    """
    column_types = {"sex": "int", "age": "double", trait.lower(): "int"}
    column_names = dict.fromkeys(
        ["fid", "iid", trait.lower(), *_read_header_line(spark, path).lower().split()]
    )
    column_names.pop("line_no", None)
    return read_list(
        spark,
        path,
        ", ".join(
            f"`{name}` {column_types.get(name, 'string')}" for name in column_names
        ),
        header=True,
    )


def read_renames(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column contig name mapping (old_name, new_name)."""
    return read_list(spark, path, "old_name string, new_name string")


def write_removal_list(samples: DataFrame, path: str) -> None:
    """Write the ``sample_id`` column as a two-column list of FID and IID."""
    write_list(samples, path, ["sample_id", "sample_id"], ["sample_id"])


def write_bedgraph(runs: DataFrame, path: str) -> None:
    """Write each sample's coverage runs as bedGraph (``.bdg``), sorted by position."""
    lines = with_sql_columns(
        runs, line="concat_ws('\t', contig, run_start, run_end, depth)"
    )
    write_sample_lines(lines, path, locus_sort_keys("run_start"), suffix=".bdg")
