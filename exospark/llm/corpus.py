"""Corpus table schemas, readers and key-based deduplication."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``directory`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{directory}/{name}.parquet")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small DataFrame of string columns, embedded in the query plan as a literal."""
    records = F.lit(json.dumps([dict(zip(columns, row, strict=True)) for row in rows]))
    schema = f"array<struct<{', '.join(f'{name}: string' for name in columns)}>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(records, schema))
    )


def deduplicate_by_key(df: DataFrame, *columns: str, key: str = "doc_id") -> DataFrame:
    """Return ``key`` and ``columns`` with one row per non-null key, keeping the row that sorts last by ``columns``.

    Checks the key column for duplicates first, to avoid shuffling the full table when its keys are already unique.
    """
    df = df.select(F.col(key).cast("bigint"), *columns).where(F.col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*columns)).alias("greatest"))
        .select(key, "greatest.*")
    )


def prepare_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate documents by id and return ``doc_id``, ``text`` (non-null, valid UTF-8) and ``columns``."""
    return deduplicate_by_key(docs, "text", *columns).withColumn(
        "text", F.expr("make_valid_utf8(coalesce(text, ''))")
    )


def total(df: DataFrame, expr: str) -> int:
    """Sum a SQL expression over all rows, returning 0 for an empty DataFrame."""
    return df.selectExpr(f"sum({expr})").first()[0] or 0
