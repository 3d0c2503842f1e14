"""Command-line interface for the jobs: ``python -m exospark <job> --help``."""

import argparse
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from exospark.plans import (
    align,
    annotate,
    call,
    catalogues,
    end_to_end,
    ingest,
    merge,
    relatives,
    release,
    study,
    trim,
)
from exospark.plans.end_to_end import Settings
from exospark.session import build_session
from exospark.sources.catalogue_store import CATALOGUES
from exospark.sources.fasta import read_contaminants
from exospark.sources.fastq import join_fastq_parts
from exospark.streaming.monitors import (
    CoverageBins,
    CurrentCalls,
    DailyFilterCounts,
    TrimTotals,
)

_CLI_OPTIONS = {
    "fastq": {"help": "folder of <sample>_1.fq.gz and <sample>_2.fq.gz"},
    "contaminants": {
        "help": "FASTA files of adapters, artifacts and spike-in",
        "nargs": "+",
    },
    "genome": {
        "help": "FASTA file or folder, a Parquet table of tiles, or the output of index-genome"
    },
    "fasta": {"help": "FASTA file or folder"},
    "sam": {"help": "folder of SAM files"},
    "alignments": {"help": "Parquet table of de-duplicated alignments"},
    "vcfs": {
        "help": "folder of single-sample VCF files, with a _SUCCESS file once all are there"
    },
    "cohort": {"help": "multi-sample VCF file or folder, or a cohort store"},
    "population": {
        "help": "sites-only VCF of population variants, or <store>/population"
    },
    "clinical": {"help": "sites-only VCF of clinical variants, or <store>/clinical"},
    "catalogue": {"help": "which catalogue the release is of", "choices": CATALOGUES},
    "release": {"help": "sites-only VCF file or folder"},
    "store": {"help": "folder of the catalogue store"},
    "file": {"help": "the block-gzip VCF file to write"},
    "parts": {"help": "folder of FASTQ parts"},
    "transcripts": {"help": "Parquet table of gene models"},
    "renames": {
        "help": "two-column map of contig names (default: chrM to chrMT)",
        "required": False,
    },
    "phenotypes": {
        "help": "text file with the header FID IID, the trait and any other columns"
    },
    "keep": {
        "help": "list of FID and IID to keep (default: everyone)",
        "required": False,
    },
    "remove": {"help": "list of FID and IID to remove", "required": False},
    "sex": {"help": "list of FID, IID and sex", "required": False},
    "genotypes": {"help": "genotype set written by the qc job"},
    "covariates": {"help": "covariate CSV written by the ancestry job"},
    "pvalues": {"help": "p-value CSV"},
    "partner": {"help": "p-value CSV of a study of other people"},
    "output": {
        "help": "folder for the job's outputs; run again with the same one to resume"
    },
}
_ANNOTATION_OPTIONS = ("population", "clinical", "transcripts", "genome", "renames")
_SAMPLE_OPTIONS = ("phenotypes", "keep", "remove", "sex")
_OPTION_GROUPS = {
    _ANNOTATION_OPTIONS: annotate.AnnotationFiles,
    _SAMPLE_OPTIONS: study.PeopleFiles,
}
_ALL_STAGES = "all"


class _Job(NamedTuple):
    """A job's entry point, ordered inputs (a nested tuple is an option group), and the ``Settings`` fields it takes."""

    run: Callable
    inputs: tuple
    stages: str = ""
    target: str = "output"


_JOBS = {
    "trim": _Job(trim.trim_reads, ("fastq", "contaminants"), "trim"),
    "index-genome": _Job(align.index_genome, ("genome",), "mapping"),
    "align": _Job(align.align_reads, ("fastq", "genome"), "mapping"),
    "finish": _Job(align.finish_alignments, ("sam", "genome")),
    "call": _Job(call.call_variants, ("alignments", "genome"), "calling"),
    "raw-variants": _Job(call.call_raw_variants, ("alignments", "genome"), "calling"),
    "call-cohort": _Job(call.call_cohort, ("alignments", "genome"), "calling merge"),
    "merge": _Job(merge.merge_cohort, ("vcfs",), "merge"),
    "annotate": _Job(annotate.annotate_cohort, ("cohort", _ANNOTATION_OPTIONS)),
    "annotate-indels": _Job(
        annotate.annotate_called_indels, ("vcfs", "transcripts", "genome")
    ),
    "release": _Job(release.release_cohort, ("vcfs", "genome"), "merge", target="file"),
    "load-catalogue": _Job(
        catalogues.load_catalogue, ("catalogue", "release"), target="store"
    ),
    "look-up": _Job(catalogues.look_up_calls, ("vcfs", "store")),
    "study": _Job(study.run_study, ("cohort", _SAMPLE_OPTIONS), "study"),
    "calls-to-genes": _Job(
        end_to_end.calls_to_genes,
        ("vcfs", _ANNOTATION_OPTIONS, _SAMPLE_OPTIONS),
        _ALL_STAGES,
    ),
    "reads-to-genes": _Job(
        end_to_end.reads_to_genes,
        ("fastq", "contaminants", _ANNOTATION_OPTIONS, _SAMPLE_OPTIONS),
        _ALL_STAGES,
    ),
    "qc": _Job(study.filter_cohort, ("cohort", _SAMPLE_OPTIONS), "study"),
    "qc-calls": _Job(study.filter_calls, ("vcfs", _SAMPLE_OPTIONS), "study"),
    "unrelated": _Job(relatives.select_unrelated, ("genotypes",), "kinship"),
    "ancestry": _Job(study.estimate_ancestry, ("genotypes",), "study"),
    "associate": _Job(study.associate, ("genotypes", "covariates"), "study"),
    "model": _Job(study.model_phenotype, ("cohort", _SAMPLE_OPTIONS), "study"),
    "replicate": _Job(study.replicate_results, ("pvalues", "partner")),
    "report": _Job(study.summarize_results, ("pvalues",), "study"),
    "genes": _Job(study.describe_tested_variants, ("pvalues", "cohort")),
    "linkage": _Job(study.measure_linkage, ("genotypes",), "study"),
    "export": _Job(study.export_genotypes, ("genotypes",)),
    "join-fastq": _Job(join_fastq_parts, ("parts",)),
    "ingest-fastq": _Job(ingest.ingest_fastq, ("fastq",)),
    "ingest-fasta": _Job(ingest.ingest_fasta, ("fasta",)),
    "ingest-calls": _Job(ingest.ingest_calls, ("vcfs",)),
}
_MONITORS = {
    "trim": TrimTotals,
    "calls": CurrentCalls,
    "filters": DailyFilterCounts,
    "coverage": CoverageBins,
}


def with_setting(settings: object, assignment: str) -> object:
    """Return a copy of the nested settings with one override applied, such as ``trim.kmers.k=21``.

    List values are comma-separated. For a mapping such as ``calling.filters``, the entry is added or replaced, or
    removed if the value is empty.
    """
    path, _, value = assignment.partition("=")
    if isinstance(settings, Mapping) and path:
        return {
            name: entry
            for name, entry in {**settings, path: value}.items()
            if name != path or value
        }
    name, _, subpath = path.partition(".")
    field_names = (
        [field.name for field in fields(settings)] if is_dataclass(settings) else []
    )
    if name not in field_names:
        raise ValueError(f"Unknown setting {name!r}; choose from {field_names}.")
    current = getattr(settings, name)
    if subpath or is_dataclass(current) or isinstance(current, Mapping):
        return replace(settings, **{name: with_setting(current, f"{subpath}={value}")})
    if isinstance(current, tuple):
        return replace(settings, **{name: tuple(filter(None, value.split(",")))})
    return replace(
        settings,
        **{name: value if isinstance(current, str | None) else json.loads(value)},
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="exospark", description="Exome sequencing cohorts on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in _JOBS.items():
        description = job.run.__doc__.replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for group in (*job.inputs, job.target):
            for option in group if group in _OPTION_GROUPS else [group]:
                subparser.add_argument(
                    f"--{option}", **{"required": True} | _CLI_OPTIONS[option]
                )

    watch_parser = subparsers.add_parser(
        "watch", help="Keep a table up to date while Parquet files arrive."
    )
    watch_parser.add_argument("monitor", choices=_MONITORS)
    watch_parser.add_argument(
        "--source", required=True, help="folder or pattern of the arriving files"
    )
    watch_parser.add_argument("--output", required=True, **_CLI_OPTIONS["output"])
    watch_parser.add_argument("--contaminants", **_CLI_OPTIONS["contaminants"])
    watch_parser.add_argument(
        "--every",
        help="interval such as '5 minutes' (default: stop after the files now there)",
    )
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="e.g. trim.min_length=60",
        )
    return parser


def _run_job(spark: SparkSession, given: dict, settings: Settings) -> None:
    job = _JOBS[given["job"]]
    input_args = [
        (
            _OPTION_GROUPS[key](*map(given.get, key))
            if key in _OPTION_GROUPS
            else given[key]
        )
        for key in job.inputs
    ]
    stage_settings = [
        settings if stage == _ALL_STAGES else getattr(settings, stage)
        for stage in job.stages.split()
    ]
    result = job.run(spark, *input_args, given[job.target], *stage_settings)
    if isinstance(result, DataFrame) and "hit_no" in result.columns:
        result.orderBy("hit_no").show(settings.study.n_hits, truncate=False)


def _run_monitor(spark: SparkSession, given: dict, settings: Settings) -> None:
    monitor_cls = _MONITORS[given["monitor"]]
    extra_args = (
        (read_contaminants(spark, given["contaminants"]), settings.trim)
        if monitor_cls is TrimTotals
        else ()
    )
    monitor_cls(spark, given["output"], *extra_args).start(
        given["source"], given["every"]
    ).awaitTermination()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    try:
        settings = reduce(with_setting, args["set"], Settings())
    except ValueError as error:
        parser.error(str(error))
    if args.get("monitor") == "trim" and not args["contaminants"]:
        parser.error("watch trim needs --contaminants")
    handler = _run_monitor if args["job"] == "watch" else _run_job
    handler(spark or build_session(f"exospark {args['job']}"), args, settings)
