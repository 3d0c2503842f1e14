"""Tests on synthetic multi-megabyte texts whose final words determine the result."""

import pytest

from exospark.llm.corpus import TABLE_SCHEMAS
from exospark.llm.decontamination import flag_contaminated
from exospark.llm.jaccard_join import find_near_duplicates
from exospark.llm.lm_scoring import score_leave_one_out
from exospark.llm.packing import chunk_documents
from exospark.llm.passage_dedup import remove_repeats
from exospark.llm.quality_rules import compute_text_statistics
from exospark.runtime import create_local_table
from tests.llm.corpora import collect_by_id, make_documents, random_text

N_WORDS = 500_000
ENDING = " ".join(f"ending{i}" for i in range(30))


@pytest.fixture(scope="module")
def body() -> str:
    return random_text(1, N_WORDS)


@pytest.fixture
def docs(spark, body):
    return make_documents(spark, [ENDING, f"{body} {ENDING}"])


def test_quality_statistics(spark, body):
    repeated_ending_df = make_documents(spark, [f"{ENDING} {body} {ENDING}"])
    assert collect_by_id(
        compute_text_statistics(repeated_ending_df), "n_words", "n_repeat_words"
    ) == {0: (N_WORDS + 60, 60)}


def test_language_model_scores(docs):
    assert collect_by_id(score_leave_one_out(docs), "n_words", "n_unknown") == {
        0: (30, 0),
        1: (N_WORDS + 30, N_WORDS),
    }


def test_decontamination(spark, docs):
    benchmark = create_local_table(spark, [(7, ENDING)], TABLE_SCHEMAS["benchmark"])
    assert collect_by_id(flag_contaminated(docs, benchmark), "contaminated") == {
        0: True,
        1: True,
    }


def test_passage_deduplication(docs, body):
    assert collect_by_id(remove_repeats(docs), "length(kept)") == {
        0: len(ENDING),
        1: len(body.encode()) + 1,
    }


def test_near_duplicates(spark, body):
    variants_df = make_documents(
        spark, [body, f"{body} {ENDING}", f"{body} {random_text(2, N_WORDS // 3)}"]
    )
    assert collect_by_id(find_near_duplicates(variants_df), "class_id") == {
        0: 0,
        1: 0,
        2: 2,
    }


def test_chunking(docs, body, encoder, plain_ids):
    lengths = (
        chunk_documents(docs, encoder)
        .where("doc_id = 1")
        .selectExpr("sum(length)", "max(length)")
        .first()
    )
    assert tuple(lengths) == (len(plain_ids(f"{body} {ENDING}")), 4096)
