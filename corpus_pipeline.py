"""Pipeline that turns a raw corpus into packed training sequences. This module is part of ``exospark.llm``.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages except the last return only the columns of the documents table. Every stage drops rows with a null id,
deduplicates by id, treats null text as empty, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from exospark.llm.corpus import deduplicate_by_key, read_table
from exospark.llm.decontamination import find_contaminated_after_edits
from exospark.llm.jaccard_join import find_near_duplicates
from exospark.llm.packing import chunk_documents, pack_chunks
from exospark.llm.passage_dedup import remove_repeated_words
from exospark.llm.quality_rules import evaluate_quality
from exospark.llm.queries import get_training_encoder
from exospark.llm.scratch import settle
from exospark.sources.files import SUCCESS, exists, prepare_output_path, qualify_path


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "text", "lang", "source", "n_chars")


def _exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    return _deduplicate_documents(docs).join(
        rejected_docs.select("doc_id"), "doc_id", "anti"
    )


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all documents with empty text."""
    return _exclude_documents(docs, evaluate_quality(docs).where("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return _exclude_documents(
        docs, find_near_duplicates(docs).where("doc_id != class_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages shared with a lower-id document, at word boundaries, and drop documents left empty."""
    return remove_repeated_words(docs, "lang", "source").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, or did before passage removal and still contain part of it."""
    original_docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return _exclude_documents(
        docs, find_contaminated_after_edits(docs, original_docs, benchmark)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack_chunks(chunk_documents(docs, get_training_encoder()))


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def _get_input_version(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint of the input files' paths, sizes and modification times."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    file_hashes = (
        documents.selectExpr(file_hash_expr)
        .union(benchmark.selectExpr(file_hash_expr))
        .distinct()
    )
    return file_hashes.selectExpr("hex(nvl(bit_xor(stamp), 0))").first()[0]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Results are written to ``output`` if given, otherwise to new tables under ``spark.checkpoint.dir``. With
    ``output``, an interrupted run resumes after its last completed stage, unless the input has changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    run_dir = (
        output
        and f"{qualify_path(spark, output)}/input-{_get_input_version(spark, sf_dir)}"
    )
    for name, stage in STAGES:
        if run_dir and exists(f"{run_dir}/{name}/{SUCCESS}"):
            docs = spark.read.parquet(f"{run_dir}/{name}")
        else:
            docs = settle(
                stage(spark, docs, sf_dir),
                run_dir and prepare_output_path(spark, f"{run_dir}/{name}"),
            )
    return docs
