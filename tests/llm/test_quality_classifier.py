import random
from collections import Counter

import numpy as np

from exospark.llm import quality_classifier, queries
from exospark.llm.corpus import read_table
from exospark.llm.quality_classifier import (
    TrainingConfig,
    fit_ordinal_model,
    grade_documents,
)
from exospark.runtime import create_local_table
from tests.comparison import rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_edge_case_corpus,
    random_text,
)

MARKERS = {1: "awful", 2: "weak", 4: "solid", 5: "superb"}


def make_ratings(spark, ratings):
    return create_local_table(spark, ratings, "doc_id bigint, grade int")


def test_grades_held_out_documents_and_edge_cases(spark):
    grades = random.Random(7).choices(list(MARKERS), k=600)
    docs, texts_by_id = make_edge_case_corpus(
        spark,
        [
            f"{random_text(i, 30)} {MARKERS[grade].title()}!"
            for i, grade in enumerate(grades)
        ],
    )
    ratings = [
        *enumerate(grades[:400]),
        (0, grades[0]),
        (1, None),
        (None, 1),
        (9999, 3),
    ]
    model = fit_ordinal_model(docs, make_ratings(spark, ratings))
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )

    predictions = collect_by_id(
        grade_documents(docs, model, min_grade=3),
        "expected_grade",
        "tail_probability",
        "kept",
    )
    assert (
        predictions.keys() == texts_by_id.keys()
        and predictions[-7] == predictions[1001]
    )
    assert all(
        1 <= expected_grade <= 5 and 0 <= tail_prob <= 1
        for expected_grade, tail_prob, _ in predictions.values()
    )
    for doc_id in range(400, 600):
        assert abs(predictions[doc_id][0] - grades[doc_id]) < 0.4 and predictions[
            doc_id
        ][2] == (grades[doc_id] >= 3)


def dense_fit(design: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood weights and two thresholds using Newton's method with finite differences."""

    def loss(parameters: np.ndarray) -> float:
        cumulative_probs = 1 / (
            1 + np.exp((design @ parameters[:-2])[:, None] - parameters[-2:])
        )
        return -np.log(
            np.diff(cumulative_probs, prepend=0, append=1)[range(len(grades)), grades]
        ).sum()

    def gradient(parameters: np.ndarray) -> np.ndarray:
        return (
            np.array(
                [loss(parameters + step) - loss(parameters - step) for step in steps]
            )
            / 2e-4
        )

    parameters = np.append(np.zeros(design.shape[1]), [-0.5, 0.5])
    steps = 1e-4 * np.eye(len(parameters))
    for _ in range(8):
        hessian = (
            np.array(
                [
                    gradient(parameters + step) - gradient(parameters - step)
                    for step in steps
                ]
            )
            / 2e-4
        )
        parameters = parameters - np.linalg.solve(hessian, gradient(parameters))
    return parameters


def sparse_fit(
    design: np.ndarray, grades: np.ndarray, config: TrainingConfig
) -> quality_classifier.OrdinalModel:
    return quality_classifier._fit(
        np.nonzero(design)[1], np.append(0, design.sum(axis=1).cumsum()), grades, config
    )


def test_sparse_fit_matches_dense_solver():
    rng = np.random.default_rng(3)
    design = rng.random((1280, 5)) < 0.4
    grades = np.searchsorted(
        [-0.5, 1.0],
        design @ [1.5, -1.0, 0.5, 0.0, -2.0] + rng.logistic(size=len(design)),
    )
    model = sparse_fit(design, grades, TrainingConfig(l1=0, n_steps=6000))
    assert (
        np.abs(
            np.append(model.weights, model.thresholds) - dense_fit(design, grades)
        ).max()
        < 0.03
    )


def test_fit_uses_last_row_even_when_n_steps_is_one():
    last_row_feature = np.arange(1000)[:, None] == 999
    model = sparse_fit(
        last_row_feature, np.arange(1000) % 2, TrainingConfig(l1=0, n_steps=1)
    )
    assert model.features.tolist() == [0] and model.weights[0] > 0


def test_unseen_inflections_are_graded_by_their_stem(spark):
    stems = ("grümble", "sparkle")
    grades = [0, 1] * 150
    # Each suffix is unique to one document, so whole-word features cannot predict another document's grade.
    texts = [
        f"{stems[grade]}a{i} {random_text(i, 30)} {stems[grade]}b{i}"
        for i, grade in enumerate(grades)
    ]
    docs = make_documents(spark, texts)
    model = fit_ordinal_model(docs, make_ratings(spark, enumerate(grades[:200])))
    assert collect_by_id(grade_documents(docs, model, min_grade=1), "kept") == dict(
        enumerate(map(bool, grades))
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "_fit",
        lambda features, offsets, *_: (features.tolist(), len(offsets) - 1),
    )
    docs = make_documents(spark, [random_text(i, 30) for i in range(50)])
    ratings_df = make_ratings(spark, enumerate([0, 1] * 25))
    features, n_rows = fit_ordinal_model(docs, ratings_df, TrainingConfig(max_rows=20))
    capped_features, _ = fit_ordinal_model(
        docs.repartition(3), ratings_df, TrainingConfig(max_rows=20, max_entries=200)
    )
    assert (
        n_rows == 20
        and 150 < len(capped_features) <= 200
        and capped_features == features[: len(capped_features)]
    )


def test_handles_single_grade_and_empty_inputs(spark):
    docs = make_documents(spark, ["some text", None])
    constant_model = fit_ordinal_model(docs, make_ratings(spark, [(0, 2), (0, 3)]))
    assert rows(grade_documents(docs, constant_model, 3)) == [
        (0, 2, 0, False),
        (1, 2, 0, False),
    ]
    assert rows(grade_documents(make_documents(spark, []), constant_model, 3)) == []
    assert fit_ordinal_model(docs, make_ratings(spark, [])) is None
    assert rows(grade_documents(docs, None, 3)) == [
        (0, None, None, True),
        (1, None, None, True),
    ]


def test_held_out_accuracy_on_the_corpus(spark, large_folder):
    docs = read_table(spark, large_folder, "documents")
    ratings_df = read_table(spark, large_folder, "labels").selectExpr(
        "doc_id", f"{queries.GRADE_EXPR} AS grade"
    )
    predictions_df = grade_documents(
        docs,
        fit_ordinal_model(docs, ratings_df.where("doc_id % 4 > 0")),
        queries.MIN_GOOD_GRADE,
    )
    outcomes = Counter(
        rows(
            predictions_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id"),
            "grade",
            "kept",
        )
    )
    keep_rates = {
        grade: outcomes[grade, True] / (outcomes[grade, True] + outcomes[grade, False])
        for grade in range(3)
    }
    assert keep_rates[2] > 0.99 and keep_rates[1] < 0.03 and keep_rates[0] < 0.03


def test_query_grades_every_document(spark, folder, corpus_texts):
    predictions = collect_by_id(queries.quality_grades(spark, folder), "kept")
    assert (
        predictions.keys() == corpus_texts.keys()
        and 0.7 < np.mean(list(predictions.values())) < 0.9
    )
