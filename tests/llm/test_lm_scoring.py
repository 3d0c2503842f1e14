import math
import random
from collections import Counter

import pytest

from exospark.llm import queries
from exospark.llm.lm_scoring import (
    NGRAM_KEY,
    count_ngrams,
    explode_counts,
    explode_ngrams,
    score_leave_one_out,
    score_documents,
)
from tests.llm.corpora import collect_by_id, make_documents, make_edge_case_corpus

COLUMNS = ("n_words", "n_backoffs", "n_unknown", "log10_score")


def ngrams(text: str) -> Counter:
    """Count all n-grams of up to three words. The empty n-gram holds the total word count."""
    words = text.lower().encode().split()
    return Counter(
        tuple(words[end - n : end])
        for end in range(1, len(words) + 1)
        for n in range(min(end, 3) + 1)
    )


def held_out_scores(texts: dict[int, str]) -> dict[int, tuple]:
    corpus_counts, scores = Counter(), {}
    for text in texts.values():
        corpus_counts.update(ngrams(text))
    for doc_id, text in texts.items():
        counts = {
            ngram: corpus_counts[ngram] - count_in_doc
            for ngram, count_in_doc in ngrams(text).items()
        }
        words = text.lower().encode().split()
        n_backoffs = 0
        n_unknown = 0
        score = 0.0
        for end in range(1, len(words) + 1):
            ngram, factor = tuple(words[max(end - 3, 0) : end]), 1.0
            while ngram and not counts[ngram]:
                ngram, factor = ngram[1:], 0.4 * factor
            score += math.log10(
                factor
                * (
                    counts[ngram] / counts[ngram[:-1]]
                    if ngram
                    else 1 / max(counts[()], 1)
                )
            )
            n_backoffs = n_backoffs + (factor < 1)
            n_unknown = n_unknown + (not ngram)
        scores[doc_id] = (
            len(words),
            n_backoffs,
            n_unknown,
            pytest.approx(score, rel=1e-6),
        )
    return scores


def test_scores_with_separate_training_corpus_match_hand_computed_values(spark):
    model = count_ngrams(make_documents(spark, ["a b c", "A b d", "b c"]))
    scores_df = score_documents(
        make_documents(spark, ["a b c", "d b c", "a zzz", None]), model
    )
    products = [
        2 / 8 * (2 / 2) * (1 / 2),
        1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3),
        2 / 8 * (0.4 * 0.4 / 8),
    ]
    assert collect_by_id(
        scores_df, "n_backoffs", "n_unknown", "pow(10, log10_score)", "perplexity"
    ) == {
        0: (0, 0, pytest.approx(products[0]), pytest.approx(2)),
        1: (2, 0, pytest.approx(products[1]), pytest.approx(products[1] ** (-1 / 3))),
        2: (1, 1, pytest.approx(products[2]), pytest.approx(products[2] ** (-1 / 2))),
        3: (0, 0, 1, None),
    }


@pytest.mark.parametrize("fan_out", [512, 3], ids=["direct", "two relays"])
def test_leave_one_out_scores_with_many_blocks_and_edge_cases(
    spark, scattered, monkeypatch, fan_out
):
    monkeypatch.setattr("exospark.llm.exchange.FAN_OUT", fan_out)
    monkeypatch.setattr("exospark.llm.lm_scoring.PARTITION_BYTES", 10_000)
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("a B b c dé e f g h".split(), k=rng.randint(0, 25)))
        for _ in range(60)
    ]
    docs, texts_by_id = make_edge_case_corpus(spark, texts + texts[:5])
    assert collect_by_id(
        score_leave_one_out(docs, block_bytes=200), *COLUMNS
    ) == held_out_scores(texts_by_id)


@pytest.mark.parametrize("fan_out", [512, 2], ids=["direct", "relayed"])
def test_exploded_counts_join_on_ngram_key(spark, monkeypatch, fan_out):
    monkeypatch.setattr("exospark.llm.exchange.FAN_OUT", fan_out)
    training_texts = ["a b c a b", "A b d", "two words", ""]
    model = count_ngrams(make_documents(spark, training_texts))
    expected = sum(map(ngrams, training_texts), Counter())
    docs, texts_by_id = make_edge_case_corpus(spark, ["a b c", "d a B d zzz"])
    joined_df = explode_ngrams(docs, model).join(
        explode_counts(model), NGRAM_KEY, "left"
    )
    actual = joined_df.selectExpr("doc_id", "word_no", "n", "nvl(count, 0)").collect()
    words = {
        doc_id: text.lower().encode().split() for doc_id, text in texts_by_id.items()
    }
    assert sorted(map(tuple, actual)) == [
        (
            doc_id,
            word_idx,
            n,
            expected[tuple(words[doc_id][word_idx + 1 - n : word_idx + 1])],
        )
        for doc_id in sorted(words)
        for word_idx in range(len(words[doc_id]))
        for n in range(1, min(word_idx + 1, 3) + 1)
    ]
    assert explode_counts(model).count() == len(expected.keys() - {()})


@pytest.mark.parametrize("texts", [[], [""], ["alone alone"]])
def test_leave_one_out_on_empty_or_single_document_corpus(spark, texts):
    assert collect_by_id(
        score_leave_one_out(make_documents(spark, texts), 2), *COLUMNS
    ) == held_out_scores(dict(enumerate(texts)))


def test_query_matches_brute_force(spark, folder, corpus_texts):
    assert collect_by_id(
        queries.backoff_scores(spark, folder), *COLUMNS
    ) == held_out_scores(corpus_texts)
