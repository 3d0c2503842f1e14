import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from exospark.llm import queries, queries_sql
from exospark.llm.corpus import DOCUMENTS_SCHEMA, read_table
from exospark.llm.quality_rules import (
    QualityRules,
    evaluate_quality,
    build_signal_sketches,
    compute_text_statistics,
)
from exospark.llm.quantile_sketch import estimate_quantiles, build_sketch
from exospark.runtime import create_local_table
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_edge_case_corpus,
    random_text,
    run_sql,
)

BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_verdicts(docs: list[tuple]) -> dict[int, bool]:
    """Return whether each (doc_id, text, lang, source) row is kept, using exact quartiles of signals rounded to 2% steps."""
    signals, signals_by_scope = {}, defaultdict(list)
    for doc_id, text, lang, source in docs:
        n_words, word_chars, n_symbols, n_dup_lines, _, failed = base_statistics(text)
        if not failed:
            n_lines = sum(bool(line.encode().split()) for line in text.split("\n"))
            n_adjacent_repeats = sum(
                left == right for left, right in pairwise(text.encode().split())
            )
            signals[doc_id] = [
                word_chars / n_words,
                n_symbols / n_words,
                n_dup_lines / n_lines,
                n_adjacent_repeats / n_words,
            ]
            for scope in ((lang, source), (lang,), ()):
                signals_by_scope[scope].append(
                    [
                        value and 1.02 ** round(math.log(value, 1.02))
                        for value in signals[doc_id]
                    ]
                )

    def is_within_iqr_bounds(values: list[float], *key: str) -> bool:
        scope_signals = next(
            signals_by_scope[key[:n]]
            for n in (2, 1, 0)
            if len(signals_by_scope[key[:n]]) >= 100 or not n
        )
        q1, q3 = np.quantile(scope_signals, [0.25, 0.75], axis=0, method="inverted_cdf")
        margin = 3 * np.maximum(q3 - q1, [0.75, 0.04, 0.2, 0.1])
        return bool((values <= q3 + margin).all() and values[0] >= (q1 - margin)[0])

    return {
        doc_id: doc_id in signals
        and is_within_iqr_bounds(signals[doc_id], lang, source)
        for doc_id, _, lang, source in docs
    }


def make_tabular_documents(
    first_id: int, n: int, lang: str | None, source: str | None, separator: str = " "
) -> list[tuple]:
    return [
        (doc_id, random_text(doc_id, 60).replace(" ", separator), lang, source, 0)
        for doc_id in range(first_id, first_id + n)
    ]


def test_statistics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(4)
    phrase = "a b c d e f g h i"
    at_limit = f"{phrase} {random_text(1, 42)} {phrase}"
    texts = [
        "".join(
            rng.choices(["a ", "b\n", "a\r\n", "😀#\xa0", "\x0b"], [9, 2, 1, 1, 1], k=n)
        )
        for n in range(90)
    ]
    docs, texts_by_id = make_edge_case_corpus(
        spark,
        [
            at_limit,
            f"{phrase} {random_text(1, 41)} {phrase}",
            random_text(2, 20),
            random_text(2, 19),
            *texts,
        ],
    )
    results = collect_by_id(evaluate_quality(docs), *BASE, "kept")
    assert {doc_id: row[:-1] for doc_id, row in results.items()} == {
        doc_id: base_statistics(texts_by_id[doc_id]) for doc_id in texts_by_id
    }
    assert [results[doc_id][-2] for doc_id in range(4)] == [False, True, False, True]
    assert (
        not any(failed and kept for *_, failed, kept in results.values())
        and results[1 << 62][-1]
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    baseline_rows = make_tabular_documents(
        100, 200, "en", "news"
    ) + make_tabular_documents(300, 30, "de", None, " | ")
    cases = [
        (1, "en", "news"),
        (2, "de", None),
        (3, "de", "small"),
        (4, "en", "small"),
        (5, None, "small"),
    ]
    test_rows = [
        row
        for doc_id, lang, source in cases
        for row in make_tabular_documents(doc_id, 1, lang, source, " | ")
    ]
    rules = QualityRules(min_documents=25)
    results = collect_by_id(
        evaluate_quality(
            create_local_table(spark, baseline_rows + test_rows, DOCUMENTS_SCHEMA),
            rules,
        ),
        "kept",
        "outliers",
    )
    assert {doc_id for doc_id, (kept, _) in results.items() if not kept} == {1, 4, 5}
    assert "symbols" in results[1][1]

    baseline_sketches = build_signal_sketches(
        compute_text_statistics(
            create_local_table(spark, baseline_rows, DOCUMENTS_SCHEMA)
        ),
        rules,
    )
    incremental_df = evaluate_quality(
        create_local_table(spark, test_rows, DOCUMENTS_SCHEMA), rules, baseline_sketches
    )
    assert collect_by_id(incremental_df, "kept", "outliers") == {
        doc_id: results[doc_id] for doc_id, *_ in cases
    }


def test_merged_sketches_match_single_sketch_with_error_within_one_percent(spark):
    values = np.append(np.random.default_rng(5).lognormal(0, 3, 900), np.zeros(100))
    df = create_local_table(
        spark,
        [(0, i % 7, value) for i, value in enumerate(values)],
        "k int, part int, value double",
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    merged = rows(
        estimate_quantiles(build_sketch(df, ["k", "part"]), ["k"], **probabilities)
    )
    assert merged == rows(
        estimate_quantiles(build_sketch(df, ["k"]), ["k"], **probabilities)
    )
    assert merged[0][2:] == pytest.approx(
        np.quantile(values, list(probabilities.values()), method="inverted_cdf"),
        rel=0.01,
    )


def test_no_documents(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_query_matches_sql_reference_verdicts_and_labels(spark, folder):
    results_df = queries.quality_verdicts(spark, folder)
    assert_same_rows(
        results_df.select("doc_id", *BASE),
        run_sql(folder, queries_sql.BASE_QUALITY_SQL),
    )
    docs = rows(
        read_table(spark, folder, "documents"), "doc_id", "text", "lang", "source"
    )
    assert collect_by_id(results_df, "kept") == reference_verdicts(docs)
    labelled_df = results_df.where("NOT base_failed").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    outcomes = Counter(rows(labelled_df, "quality", "kept"))
    assert (
        outcomes[1, False] <= 0.005 * outcomes[1, True]
        and outcomes[0, True] <= 0.05 * outcomes[0, False]
    )
