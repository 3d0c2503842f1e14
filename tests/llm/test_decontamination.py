import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from exospark.llm import decontamination, queries
from exospark.llm.corpus import TABLE_SCHEMAS
from exospark.llm.decontamination import find_overlaps, flag_contaminated
from exospark.llm.spaced_seeds import OverlapConfig
from exospark.runtime import create_local_table
from tests.comparison import rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_words,
    make_edge_case_corpus,
    random_text,
)


def make_benchmark(spark, items):
    return create_local_table(spark, items, TABLE_SCHEMAS["benchmark"])


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = " ".join(f"q{i}" for i in range(13))
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = make_documents(
        spark, [replace_words(item, *positions) for positions in cases]
    )
    actual = collect_by_id(
        flag_contaminated(docs, make_benchmark(spark, [(1, item)])), "contaminated"
    )
    assert actual == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(cases)
    }


def has_overlap(text: list[str], item: list[str]) -> bool:
    width = min(len(item), 13)
    if not 0 < width <= len(text):
        return False
    text_windows, item_windows = (
        sliding_window_view(np.array(tokens), width) for tokens in (text, item)
    )
    return (text_windows[:, None] != item_windows).sum(axis=2).min() <= (
        2 if width == 13 else 1 if width > 6 else 0
    )


@pytest.mark.parametrize("max_lookup_rows, max_places", [(500_000, 8), (0, 0)])
def test_matches_brute_force_across_broadcast_and_seed_frequency_thresholds(
    spark, scattered, monkeypatch, max_lookup_rows, max_places
):
    monkeypatch.setattr("exospark.llm.scratch.MAX_LOOKUP_ROWS", max_lookup_rows)
    monkeypatch.setattr(decontamination, "_MAX_PLACES", max_places)
    rng = random.Random(6)
    items, texts = (
        [rng.choices("ab", k=rng.randint(13, 22)) for _ in range(n)] for n in (5, 80)
    )
    docs = make_documents(spark, map(" ".join, texts))
    flagged = flag_contaminated(
        docs, make_benchmark(spark, enumerate(map(" ".join, items)))
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if has_overlap(text, item)]
        for text in texts
    ]
    assert collect_by_id(flagged, "item_ids") == dict(enumerate(expected))
    assert 10 < sum(map(bool, expected)) < 75


def test_find_overlaps_ignores_case_and_punctuation(spark):
    words = [f"é{i}" for i in range(30)]
    item = " ".join(words)
    docs = make_documents(
        spark,
        [
            f"one two {replace_words(item, 15).upper().replace(' ', ', ')}. three",
            " ".join(words[15:]),
        ],
    )
    overlaps = find_overlaps(docs, make_benchmark(spark, [(7, item)]))
    assert rows(overlaps) == [
        (0, 7, 2, 32, 29, 29 / 30, 30),
        (1, 7, 0, 15, 15, 0.5, 30),
    ]


def test_handles_edge_case_documents_and_items(spark):
    short_item = "who wrote the novel moby dick"
    tiny_item = "the white whale"
    cjk_item = "长江是亚洲第一长河。"
    null_id_item = random_text(3, 20)
    long_doc_suffix = random_text(904, 30_000)[-150:]
    docs, texts_by_id = make_edge_case_corpus(
        spark,
        [
            f"x {short_item} y",
            replace_words(short_item, 5),
            tiny_item,
            null_id_item,
            "据说长江是亚洲第二长河吗",
        ],
    )
    items = [
        (1, short_item),
        (1, short_item),
        (2, short_item),
        (3, tiny_item),
        (None, null_id_item),
        (4, long_doc_suffix),
        (5, None),
        (6, ""),
    ]
    items += [(7, cjk_item)]
    actual = collect_by_id(
        flag_contaminated(docs, make_benchmark(spark, items)),
        "contaminated",
        "item_ids",
        "short_item_ids",
    )
    assert actual == dict.fromkeys(texts_by_id, (False, [], [])) | {
        0: (True, [1, 2], []),
        2: (False, [], [3]),
        3: (True, [], []),
        4: (True, [7], []),
        1 << 62: (True, [4], []),
    }


@pytest.mark.parametrize("min_item_tokens, max_places", [(0, 8), (3, 0)])
def test_detects_items_of_every_length(spark, monkeypatch, min_item_tokens, max_places):
    monkeypatch.setattr(decontamination, "_MAX_PLACES", max_places)
    rng = random.Random(8)
    items = [" ".join(rng.choices("abcd", k=size)) for size in range(15)]
    texts = [
        replace_words(item, *rng.sample(range(14), n))
        for item in items
        for n in (0, 1, 1, 1, 2, 2, 3)
    ]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 40))) for _ in range(60)]
    flagged = flag_contaminated(
        make_documents(spark, texts),
        make_benchmark(spark, enumerate(items)),
        OverlapConfig(min_item_tokens=min_item_tokens),
    )
    expected = [
        [
            size
            for size, item in enumerate(items)
            if has_overlap(text.split(), item.split())
        ]
        for text in texts
    ]
    assert collect_by_id(flagged, "short_item_ids || item_ids") == dict(
        enumerate(expected)
    )
    assert collect_by_id(flagged, "contaminated") == {
        doc_id: max([-1, *sizes]) >= min_item_tokens
        for doc_id, sizes in enumerate(expected)
    }


def test_shared_template_generates_few_candidate_placements(spark, monkeypatch):
    def make_question(name: str) -> str:
        return "which of the following statements is most likely " + " ".join(
            f"{name}x{i}" for i in range(8)
        )

    def spy_placements(*args):
        captured.append(original_placements(*args))
        return captured[0]

    captured = []
    original_placements = decontamination._BenchmarkIndex._placements
    monkeypatch.setattr(decontamination._BenchmarkIndex, "_placements", spy_placements)
    items = make_benchmark(spark, [(i, make_question(f"item{i}")) for i in range(1000)])
    texts = [
        replace_words(make_question(f"item{i}"), 8, 10, 13, 14) for i in range(5)
    ] + [make_question(i) for i in range(2000)]
    flagged = flag_contaminated(make_documents(spark, texts), items)
    assert collect_by_id(flagged.where("contaminated"), "item_ids") == {
        i: [i] for i in range(5)
    }
    assert captured[0].selectExpr("sum(size(placements))").first()[0] == 5


def test_empty_tables(spark):
    flagged = flag_contaminated(
        make_documents(spark, [random_text(1, 20)]), make_benchmark(spark, [])
    )
    assert collect_by_id(flagged, "contaminated") == {0: False}
    assert (
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, [(1, random_text(1, 20))])
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("1111111",))


def test_query_flags_quoted_items_but_not_unrelated_documents(
    spark, folder, corpus_texts
):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()

    def get_ngrams(text: str, n: int) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}

    def find_docs_sharing_ngram(n: int) -> set[int]:
        benchmark_ngrams = set().union(*(get_ngrams(item, n) for item in items))
        return {
            doc_id
            for doc_id, text in corpus_texts.items()
            if get_ngrams(text, n) & benchmark_ngrams
        }

    flagged = {
        doc_id
        for doc_id, contaminated in collect_by_id(
            queries.contamination(spark, folder), "contaminated"
        ).items()
        if contaminated
    }
    assert set() < find_docs_sharing_ngram(13) <= flagged <= find_docs_sharing_ngram(4)
