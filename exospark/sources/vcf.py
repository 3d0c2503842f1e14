"""Read and write plain or gzip VCF: single-sample call files, multi-sample cohorts and sites-only catalogues."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.contigs import locus_sort_keys
from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    text,
    string_literals,
)
from exospark.functions.variants import ANN_FIELDS, info_value
from exospark.operators.filtering import SNP_RULES, Rules
from exospark.operators.genome import collect_header_contigs
from exospark.operators.genotypes import SITE_COLUMNS, Cohort, select_samples
from exospark.runtime import create_local_table, ensure_parallelism
from exospark.sources.files import stream_lines
from exospark.sources.text import (
    FilesWithHeaders,
    read_files_with_headers,
    read_lines,
    write_lines,
    write_sample_lines,
)

FILE_NAMES = "{*.vcf,part-*.txt}{,.gz,.bgz}"

_HEADER_DEFINITIONS = f"""\
##INFO=<ID=DP,Number=1,Type=Integer,Description="Read depth">
##INFO=<ID=QD,Number=1,Type=Float,Description="Quality by depth">
##INFO=<ID=SOR,Number=1,Type=Float,Description="Symmetric odds ratio of allele by strand">
##INFO=<ID=FS,Number=1,Type=Float,Description="Phred-scaled Fisher test of allele by strand">
##INFO=<ID=MQ,Number=1,Type=Float,Description="Root mean square mapping quality">
##INFO=<ID=MQRankSum,Number=1,Type=Float,Description="Rank-sum z of ALT against REF mapping qualities">
##INFO=<ID=ReadPosRankSum,Number=1,Type=Float,Description="Rank-sum z of ALT against REF read positions">
##INFO=<ID=CLNSIG,Number=.,Type=String,Description="Clinical significance">
##INFO=<ID=ANN,Number=.,Type=String,Description="Predicted effects: '{" | ".join(ANN_FIELDS)}'">
##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">
##FORMAT=<ID=AD,Number=R,Type=Integer,Description="Reads per allele">
##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Read depth">
##FORMAT=<ID=GQ,Number=1,Type=Integer,Description="Genotype quality">
##FORMAT=<ID=PL,Number=G,Type=Integer,Description="Phred-scaled genotype likelihoods">""".splitlines()
_CONTIG_PREFIX = "##contig=<ID="
_COLUMN_HEADER = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"

_SITE_FIELDS = ", ".join(f"nvl(string({column}), '.')" for column in SITE_COLUMNS)
_FIRST_SAMPLE_INDEX = len(SITE_COLUMNS) + 1


def format_filter_lines(rules: Rules) -> list[str]:
    """Format hard-filter rules as ``##FILTER`` meta lines."""
    return [
        f'##FILTER=<ID={name},Description="{rule}">' for name, rule in rules.items()
    ]


def format_contig_lines(lengths: DataFrame) -> list[str]:
    """Format (contig, length) rows as the ``##contig`` meta lines that merging and indexing tools expect."""
    return [
        f"{_CONTIG_PREFIX}{contig},length={length}>"
        for contig, length in collect_header_contigs(lengths)
    ]


def rename_contig_lines(
    meta: Sequence[str], name_map: Mapping[str, str]
) -> tuple[str, ...]:
    """Return the meta lines with ``##contig`` IDs renamed according to ``name_map``."""
    return tuple(
        re.sub(
            f"(?<=^{_CONTIG_PREFIX})[^,>]+",
            lambda match: name_map.get(match[0], match[0]),
            line,
        )
        for line in meta
    )


def read_first_meta_lines(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read the meta lines of the first file under ``path``, if there is one."""
    files = sorted(read_lines(spark, path, FILE_NAMES).inputFiles())[:1]
    lines = (
        line.as_py()
        for file in files
        for chunk in stream_lines(unquote(file))
        for line in chunk
    )
    return tuple(takewhile(lambda line: line.startswith("##"), lines))


def _build_header(inherited_meta: Sequence[str] = ()) -> str:
    """Build a header from the default definitions and inherited meta lines; only filters can be overridden."""
    lines = {}
    for line in (
        *_HEADER_DEFINITIONS,
        *format_filter_lines(SNP_RULES),
        *inherited_meta,
    ):
        key = line.split(",")[0] if "=<ID=" in line else line
        if line.startswith("##FILTER") or not (
            key in lines or line.startswith("##fileformat")
        ):
            lines[key] = line
    return "\n".join(["##fileformat=VCFv4.3", *lines.values(), _COLUMN_HEADER])


def _open(
    spark: SparkSession, path: str, header_lines: str = _COLUMN_HEADER
) -> FilesWithHeaders:
    files = read_files_with_headers(
        spark, path, FILE_NAMES, marker="#", wanted=header_lines
    )
    for header, file_paths in files.headers.items():
        if _COLUMN_HEADER not in header:
            raise ValueError(f"{file_paths[0]} has no #CHROM line.")
    return files


def parse_sample_ids(header: str) -> tuple[str, ...]:
    """Parse the sample IDs from the last line of a header."""
    return tuple(header.rpartition("\n")[2].split("\t")[_FIRST_SAMPLE_INDEX:])


def parse_records(lines: DataFrame, source_col: str = "file") -> DataFrame:
    """Parse lines into ``source_col``, ``SITE_COLUMNS``, ``format`` and unsplit genotypes; a lone ``.`` is null."""
    records = lines.where("line != '' AND NOT startswith(line, '#')")
    return with_sql_columns_once(
        records, fields=f"split(line, '\t', {_FIRST_SAMPLE_INDEX + 1})"
    ).selectExpr(
        source_col,
        "fields[0] AS contig",
        "bigint(fields[1]) AS pos",
        "nullif(fields[2], '.') AS snpid",
        "fields[3] AS ref",
        "nullif(fields[4], '.') AS alt",
        "double(nullif(fields[5], '.')) AS qual",
        "nullif(fields[6], '.') AS filters",
        "nullif(fields[7], '.') AS info",
        "nvl(get(fields, 8), 'GT') AS format",
        "nvl(get(fields, 9), '') AS genotypes",
    )


def read_sample_vcfs(
    spark: SparkSession, path: str, detailed: bool = False
) -> tuple[DataFrame, list[str]]:
    """Read single-sample VCFs under ``path``; return the calls and sorted sample IDs, including those with no calls.

    Calls have sample_id, ``SITE_COLUMNS``, gt, ad, dp and gq. Each file's sample ID comes from its header.
    ``detailed`` adds ``pl`` and the ``contig_length`` declared in the record's source file.
    """
    files, file_sample_pairs = _open(spark, path), []
    for header, file_paths in files.headers.items():
        if len(samples := parse_sample_ids(header)) != 1:
            raise ValueError(
                f"{file_paths[0]} has {len(samples)} samples instead of one."
            )
        file_sample_pairs += [(file_path, samples[0]) for file_path in file_paths]
    sample_lookup = create_local_table(
        spark, file_sample_pairs, "file string, sample_id string"
    )
    records = parse_records(files.lines).join(sample_lookup, "file", "left")

    def get_format_field(key: str) -> str:
        return f"nullif(get(split(genotypes, ':'), find_in_set('{key}', replace(format, ':', ',')) - 1), '.')"

    detail_exprs = []
    if detailed:
        contig_lengths = files.lines.where(
            f"startswith(line, '{_CONTIG_PREFIX}')"
        ).selectExpr(
            "file",
            f"regexp_extract(line, '{_CONTIG_PREFIX}([^,>]+)') AS contig",
            "try_cast(regexp_extract(line, ',length=([0-9]+)') AS bigint) AS contig_length",
        )
        records = records.join(contig_lengths.hint("merge"), ["file", "contig"], "left")
        detail_exprs = [
            f"try_cast(split({get_format_field('PL')}, ',') AS array<bigint>) AS pl",
            "contig_length",
        ]
    calls = records.selectExpr(
        "sample_id",
        *SITE_COLUMNS,
        "substring_index(genotypes, ':', 1) AS gt",
        f"try_cast(split({get_format_field('AD')}, ',') AS array<int>) AS ad",
        f"int({get_format_field('DP')}) AS dp",
        f"try_cast({get_format_field('GQ')} AS int) AS gq",
        *detail_exprs,
    )
    return calls, sorted({sample for _, sample in file_sample_pairs})


def write_sample_vcfs(
    calls: DataFrame,
    path: str,
    samples: Sequence[str] = (),
    compress: bool = True,
    meta: Sequence[str] = (),
) -> None:
    """Write each sample's calls in locus order. ``samples`` get a file even if they have no calls.

    Calls require sample_id, contig, pos, ref, alt and gt; the other ``read_sample_vcfs`` columns are optional.
    ``meta`` lines are added to every header.
    """
    null_defaults = dict.fromkeys(
        ("snpid", "qual", "filters", "info", "dp", "gq"), "string(NULL)"
    )
    null_defaults["ad"] = "CAST(NULL AS array<int>)"
    calls = with_sql_columns(
        calls,
        **{
            name: expr
            for name, expr in null_defaults.items()
            if name not in calls.columns
        },
    )
    keys = "GT:AD:DP:GQ"
    values = (
        "gt, array_join(CAST(ad AS array<string>), ',', '.'), string(dp), string(gq)"
    )
    if "pl" in calls.columns:
        keys = f"{keys}:PL"
        values = f"{values}, array_join(CAST(pl AS array<string>), ',', '.')"
    line = f"concat_ws('\t', {_SITE_FIELDS}, '{keys}', array_join(array({values}), ':', '.'))"
    placeholders = create_local_table(
        calls.sparkSession, zip(samples), "sample_id string"
    )
    lines = with_sql_columns(calls, is_call="true").unionByName(
        placeholders, allowMissingColumns=True
    )
    header = f"{text(_build_header(meta))} || '\tFORMAT\t' || sample_id"
    suffix = ".vcf.gz" if compress else ".vcf"
    write_sample_lines(
        lines,
        path,
        [*locus_sort_keys(), "ref", "alt"],
        header,
        suffix,
        f"IF(is_call, {line}, NULL)",
    )


def read_cohort_vcf(spark: SparkSession, path: str) -> Cohort:
    """Read a cohort from the files under ``path``. All must have the same samples; the first sets the sample order."""
    files = _open(spark, path, header_lines="#")
    if not files.headers:
        raise FileNotFoundError(f"No VCF files in {path}.")
    first_header = next(iter(files.headers))
    records = parse_records(ensure_parallelism(files.lines, "line"))
    samples = parse_sample_ids(first_header)
    record_dfs = []
    for header, file_paths in files.headers.items():
        if sorted(parse_sample_ids(header)) != sorted(set(samples)):
            raise ValueError(
                f"{file_paths[0]} doesn't name each of the cohort's people once."
            )
        group_records = (
            records
            if len(files.headers) == 1
            else records.where(f"file IN ({string_literals(file_paths)})")
        )
        record_dfs.append(
            select_samples(
                Cohort(group_records.drop("file"), parse_sample_ids(header)), samples
            ).records
        )
    return Cohort(
        reduce(DataFrame.union, record_dfs),
        samples,
        tuple(first_header.split("\n")[:-1]),
    )


def format_cohort_lines(cohort: Cohort) -> tuple[str, DataFrame]:
    """Return a cohort's VCF header and a DataFrame of each record's contig, pos, ref and formatted ``line``."""
    header = _build_header(cohort.meta)
    fields = _SITE_FIELDS
    if cohort.samples:
        header = "\t".join([header, "FORMAT", *cohort.samples])
        fields = f"{fields}, format, genotypes"
    return header, cohort.records.selectExpr(
        "contig", "pos", "ref", f"concat_ws('\t', {fields}) AS line"
    )


def write_cohort_vcf(cohort: Cohort, path: str, compress: bool = True) -> None:
    """Write a cohort sorted by locus as shards in file name order, each a complete VCF."""
    header, lines = format_cohort_lines(cohort)
    write_lines(
        lines,
        path,
        [*locus_sort_keys(), "ref"],
        header,
        ".vcf.gz" if compress else ".vcf",
    )


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``SITE_COLUMNS`` of every record in the files under ``path``, ignoring sample columns."""
    return parse_records(_open(spark, path).lines).select(*SITE_COLUMNS)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue of known variants (contig, pos, variant_id, ref, alt, significance) from sites-only files."""
    return read_sites(spark, path).selectExpr(
        "contig",
        "pos",
        "snpid AS variant_id",
        "ref",
        "alt",
        f"lower({info_value('CLNSIG')}) AS significance",
    )


def as_sites_only(catalogue: DataFrame) -> Cohort:
    """Convert a catalogue to a cohort of VCF records with no samples."""
    sites = with_sql_columns(
        catalogue,
        snpid="variant_id",
        qual="NULL",
        filters="NULL",
        info="'CLNSIG=' || significance",
    )
    return Cohort(sites, ())


def write_catalogue(catalogue: DataFrame, path: str, compress: bool = True) -> None:
    """Write a catalogue as sites-only files."""
    write_cohort_vcf(as_sites_only(catalogue), path, compress)
