"""Read and write plain or gzip-compressed SAM files."""

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.alignments import SECOND_MATE
from exospark.functions.expressions import with_sql_columns, with_sql_columns_once, text
from exospark.operators.alignments import CONTIG_RANK, COORDINATE_ORDER
from exospark.operators.genome import collect_header_contigs
from exospark.runtime import create_local_table
from exospark.sources.text import read_files_with_headers, write_sample_lines

FILE_NAMES = "{*.sam,part-*.txt}{,.gz}"

_MATE_BY_FLAG = f"IF((flag & {SECOND_MATE}) = 0, 1, 2)"


def write_sam(
    alignments_df: DataFrame, lengths_df: DataFrame, path: str, compress: bool = False
) -> None:
    """Write each sample's reads in coordinate order, with one read group named after the sample.

    ``lengths_df`` holds the reference genome's (contig, length) rows. A mate number that can't be derived from the
    flag is stored in the FI tag.
    """
    sq_lines = "".join(
        f"@SQ\tSN:{contig}\tLN:{length}\n"
        for contig, length in collect_header_contigs(lengths_df, CONTIG_RANK)
    )
    header_expr = f"'@HD\tVN:1.6\tSO:coordinate\n' || {text(sq_lines)} || '@RG\tID:' || sample_id || '\tSM:' || sample_id"
    line_expr = f"""concat_ws(
        '\t', read_name, flag, nvl(contig, '*'), nvl(pos, 0), mapq, nvl(cigar, '*'),
        IF(mate_contig = contig, '=', nvl(mate_contig, '*')), nvl(mate_pos, 0), tlen,
        IF(seq = '', '*', seq), IF(qual = '', '*', qual),
        'RG:Z:' || sample_id, IF(mate = {_MATE_BY_FLAG}, NULL, 'FI:i:' || mate))"""
    suffix = ".sam.gz" if compress else ".sam"
    write_sample_lines(
        with_sql_columns(alignments_df, line=line_expr),
        path,
        COORDINATE_ORDER,
        header_expr,
        suffix,
    )


def _parse_read_groups(header: str) -> dict[str, str]:
    """Map read group IDs to samples from a header's @RG lines. In single-sample files, untagged reads get that sample."""
    read_groups = [
        dict(field.split(":", 1) for field in line.split("\t")[1:])
        for line in header.splitlines()
    ]
    samples = {group["ID"]: group.get("SM", group["ID"]) for group in read_groups}
    return (
        samples | {"": next(iter(samples.values()))}
        if len(set(samples.values())) == 1
        else samples
    )


def _tag_value_expr(prefix: str) -> str:
    return f"substring_index(substring_index('\t' || nvl(get(fields, 11), ''), '\t{prefix}', -1), '\t', 1)"


def read_sam(spark: SparkSession, path: str) -> DataFrame:
    """Read all SAM files under ``path`` into the alignments schema.

    The sample ID comes from the read group, falling back to the file name up to the first dot. Missing base
    qualities default to 0.
    """
    files = read_files_with_headers(spark, path, FILE_NAMES, marker="@", wanted="@RG\t")
    read_groups_by_file = {
        file: _parse_read_groups(header)
        for header, names in files.headers.items()
        for file in names
    }
    sample_lookup_df = create_local_table(
        spark,
        (
            (file, *group)
            for file in read_groups_by_file
            for group in read_groups_by_file[file].items()
        ),
        "file string, read_group string, owner string",
    )
    records_df = files.lines.where(
        "line != '' AND NOT (startswith(line, '@') AND line RLIKE '^@[A-Z]{2}\t')"
    )
    reads_df = with_sql_columns(
        with_sql_columns_once(records_df, fields="split(line, '\t', 12)"),
        read_group=_tag_value_expr("RG:Z:"),
        flag="int(fields[1])",
        seq="IF(fields[9] = '*', '', upper(fields[9]))",
    )
    file_stem_expr = "substring_index(substring_index(file, '/', -1), '.', 1)"
    return reads_df.join(sample_lookup_df, ["file", "read_group"], "left").selectExpr(
        f"coalesce(owner, nullif(read_group, ''), {file_stem_expr}) AS sample_id",
        "fields[0] AS read_name",
        f"nvl(try_cast(nullif({_tag_value_expr('FI:i:')}, '') AS int), {_MATE_BY_FLAG}) AS mate",
        "nullif(read_group, '') AS read_group",
        "flag",
        "nullif(fields[2], '*') AS contig",
        "nullif(bigint(fields[3]), 0) AS pos",
        "int(fields[4]) AS mapq",
        "nullif(fields[5], '*') AS cigar",
        "nullif(IF(fields[6] = '=', fields[2], fields[6]), '*') AS mate_contig",
        "nullif(bigint(fields[7]), 0) AS mate_pos",
        "bigint(fields[8]) AS tlen",
        "seq",
        "IF(fields[10] = '*' AND length(seq) != 1, repeat('!', length(seq)), fields[10]) AS qual",
    )
