"""Queries that run each operator with production settings on a corpus stored as Parquet tables in one directory."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.expressions import (
    with_sql_columns,
    double,
    aggregate_by,
    string_literals,
)
from exospark.llm.corpus import create_literal_table, read_table
from exospark.llm.decontamination import flag_contaminated
from exospark.llm.jaccard_join import find_near_duplicates
from exospark.llm.licences import scan_licences
from exospark.llm.lm_scoring import score_leave_one_out
from exospark.llm.packing import chunk_documents, pack_chunks
from exospark.llm.passage_dedup import remove_repeats
from exospark.llm.quality_classifier import fit_ordinal_model, grade_documents
from exospark.llm.quality_rules import evaluate_quality
from exospark.llm.scratch import settle, broadcast_if_small
from exospark.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from exospark.llm.token_store import write_token_store
from exospark.llm.tokenizing import Encoder, get_tokenizer_path
from exospark.llm.url_filter import filter_urls
from exospark.llm.vector_codes import encode_vectors, fit_codebooks
from exospark.llm.vectors import select_finite_vectors
from exospark.llm.whitening import fit_whitening, whiten
from exospark.runtime import new_scratch_path, ensure_parallelism

# Crawl policy rules as (action, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Combines both labels into one grade: 0 = toxic, 1 = non-toxic but low quality, 2 = good. Null if undetermined.
GRADE_EXPR = "CASE toxic WHEN 1 THEN 0 WHEN 0 THEN 1 + quality END"
MIN_GOOD_GRADE = 2

# Fixed-point representation used for whitening: integer units of 1/64, offset by one million.
FIXED_POINT_EXPR = "transform(embedding, x -> floor(64 * x) + 1000000)"


def get_training_encoder() -> Encoder:
    """Load the encoder used to tokenize the corpus for training."""
    return Encoder.from_file(
        get_tokenizer_path("word_bpe_49k.json"), end_id=1, word_wise=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawl policy allows or blocks each page."""
    rules = create_literal_table(spark, URL_RULES, "action", "host", "path")
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return score_leave_one_out(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that each document matches by text or mentions by name."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at 0.8 Jaccard similarity on five-word shingles."""
    return find_near_duplicates(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read each document back through the index and checksum it."""
    docs = read_table(spark, data_dir, "documents")
    fetched = write_token_store(
        docs, new_scratch_path(spark, "tokens"), get_training_encoder()
    ).fetch(docs)
    return fetched.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules for its language and source."""
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *base_columns, "base_failed", "kept", "outliers")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and list the matching items."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = chunk_documents(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id"),
        get_training_encoder(),
    )
    return pack_chunks(
        chunks.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then return each document's expected grade and whether it is predicted good."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    ratings = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{GRADE_EXPR} AS grade"
    )
    return grade_documents(
        docs, fit_ordinal_model(docs, ratings), min_grade=MIN_GOOD_GRADE
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's passages of 50+ bytes that duplicate an earlier document, and hash the remaining text."""
    return remove_repeats(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code and quantization error, the total error for its label, and a codebook digest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    codes = settle(encode_vectors(embeddings, codebooks, keep=["label"]))
    label_errors = broadcast_if_small(
        settle(
            aggregate_by(
                with_sql_columns(codes, of_label="label"),
                ["of_label"],
                label_error="sum(error)",
            )
        )
    )
    digest = sha256(",".join(map(str, codebooks.entries.ravel())).encode()).hexdigest()
    return codes.join(
        label_errors, codes.label.eqNullSafe(label_errors.of_label)
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those matches, all spans and the confirmed count."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    scanned = scan_secrets(read_table(spark, data_dir, "documents"), whole_matches=True)
    return with_sql_columns(
        scanned,
        matched=f"filter(spans, span -> span.kind IN ({string_literals(SECRET_PATTERNS)}))",
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in SECRET_PATTERNS
        ),
        f"sha2({format_spans('matched')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(spans) - size(matched)) AS n_confirmed",
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each fixed-point vector along the top 32 principal components and include validation metrics.

    ``deviation`` is the vector's exact squared distance from the mean, multiplied by n^2, or null on 64-bit overflow.
    """
    vectors = settle(
        with_sql_columns(
            select_finite_vectors(read_table(spark, data_dir, "embeddings")),
            embedding=FIXED_POINT_EXPR,
        )
    )
    model = fit_whitening(vectors)
    elements = vectors.where(f"size(embedding) = {len(model.mean)}").selectExpr(
        "posexplode(embedding) AS (place, x)"
    )
    sums = ", ".join(
        f"{total}L"
        for _, total in sorted(
            aggregate_by(elements, ["place"], total="sum(x)").collect()
        )
    )
    centered_expr = f"zip_with(embedding, CAST(array({sums}) AS array<bigint>), (x, sum) -> try_multiply({model.n}, x) - sum)"
    with_deviation = with_sql_columns(
        vectors,
        deviation=f"aggregate({centered_expr}, 0L, (sum, gap) -> try_add(sum, try_multiply(gap, gap)))",
    )
    components = whiten(with_deviation, model, keep=["deviation"]).selectExpr(
        "*", "posexplode(whitened) AS (no, value)"
    )
    return components.selectExpr(
        "vec_id",
        "no + 1 AS component",
        f"{model.n}L AS n",
        "deviation",
        "value AS whitened",
        f"double(get(array({', '.join(map(double, model.explained))}), no)) AS explained",
        f"{double(model.identity_error)} AS identity_error",
    )
