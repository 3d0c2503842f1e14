"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exospark.llm.corpus import DOCUMENTS_SCHEMA, TABLE_SCHEMAS
from exospark.runtime import create_local_table

_SYLLABLES = "ka lo mi ne su ta ré vo zü pa ber chen ing tion 語".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "id kept start end length digest block bucket tokens words piece offset grade class_id rule host count"


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds are very unlikely to share a long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions in ``text`` with ``word``."""
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None] | dict[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame. Ids start at 0 unless ``texts`` is a dict keyed by id."""
    entries = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_table(
        spark,
        [
            (doc_id, text, "en", "web", text and len(text) or 0)
            for doc_id, text in entries
        ],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in _CONFLICTING_COLUMNS.split()}
    )


def make_edge_case_corpus(
    spark: SparkSession, texts: Sequence[str] = ()
) -> tuple[DataFrame, dict[int, str]]:
    """Return a corpus of ``texts`` (ids from 0) plus edge-case rows, and the text operators should read per id."""
    duplicate_text = random_text(901, 60)
    conflicting_texts = sorted([random_text(902, 40), random_text(903, 40)])
    long_text = random_text(904, 30_000)
    edge_cases = [
        (-7, None, None, None, None),
        (1001, "", "en", "web", 0),
        (1002, " \n\t ", "en", None, 4),
        (1003, "Two words", None, "web", 9),
        *[(1004, duplicate_text, "en", "web", len(duplicate_text))] * 2,
        *[(1005, text, "en", "web", None) for text in (*conflicting_texts, None)],
        (1 << 62, long_text, None, None, len(long_text)),
        (None, duplicate_text, "en", "web", len(duplicate_text)),
    ]
    expected = {
        -7: "",
        1001: "",
        1002: " \n\t ",
        1003: "Two words",
        1004: duplicate_text,
        1005: conflicting_texts[1],
        1 << 62: long_text,
    }
    df = (
        make_documents(spark, texts)
        .union(create_local_table(spark, edge_cases, DOCUMENTS_SCHEMA))
        .coalesce(2)
    )
    return with_conflicting_columns(df), dict(enumerate(texts)) | expected


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map the first column of ``df``, which must be unique, to one column's value or a tuple of several."""
    rows = df.selectExpr(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql))
