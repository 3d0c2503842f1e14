import numpy as np
import pytest

import corpus_pipeline
from exospark.llm.corpus import TABLE_SCHEMAS
from exospark.llm.scratch import ScratchDirectory, settle
from exospark.runtime import create_local_table
from exospark.sources.files import exists
from tests.comparison import rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_words,
    make_edge_case_corpus,
    random_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    original = random_text(1, 200)
    passage = random_text(2, 60)
    item = random_text(3, 20).replace("語", "go")
    docs, expected = make_edge_case_corpus(
        spark,
        [
            original,
            original,
            replace_words(original, 100),
            random_text(4, 80).replace(" ", "### "),
            f"{random_text(5, 100)} ({passage})",
            f"{random_text(6, 100)} [{passage}]",
            passage,
            f"{random_text(7, 100)} {replace_words(item, 10)}",
        ],
    )
    create_local_table(spark, [(1, item)], TABLE_SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    dropped_by_stage = [{3, -7, 1001, 1002, 1003}, {1, 2}, {6}, {7}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs = settle(stage(spark, docs, str(tmp_path)))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "repeated_passages":
            expected[5] = expected[5].replace(passage, "")
        assert (
            docs.schema == make_documents(spark, []).schema
            and collect_by_id(docs, "text") == expected
        )
    assert collect_by_id(docs, "n_chars") == {
        doc_id: len(text) for doc_id, text in expected.items()
    }

    packed = dict.fromkeys(expected, b"")
    for doc_id, _, ids in rows(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)),
        "doc_id",
        "piece",
        "ids",
    ):
        packed[doc_id] += ids
    assert packed == {
        doc_id: np.array(plain_ids(text), "<u4").tobytes()
        for doc_id, text in expected.items()
    }


def test_passage_removal_does_not_mask_contamination_and_failed_run_resumes(
    spark, tmp_path, monkeypatch
):
    item = [f"question{i}" for i in range(30)]
    shared_passage = random_text(5, 40)
    texts = [
        f"{random_text(1, 100)} {' '.join(item[:22])}",
        f"{random_text(2, 100)} {' '.join(item)}",
        f"{random_text(3, 100)} ({' '.join(item[:20])})",
        f"{random_text(4, 100)} walking {shared_passage} talked",
        f"{random_text(6, 100)} singing {shared_passage} talks",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_table(
        spark, [(1, " ".join(item))], TABLE_SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    *filters, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filters, (last_stage[0], lambda *_: 1 / 0)]
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, lambda *_: 1 / 0) for name, _ in filters), last_stage],
    )
    assert rows(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"), "doc_id"
    ) == [(2,), (3,), (4,)]
    cleaned = collect_by_id(
        spark.read.parquet(f"{tmp_path}/out/*/decontamination"), "text"
    )
    assert cleaned == {
        2: f"{random_text(3, 100)} ()",
        3: texts[3],
        4: f"{random_text(6, 100)} singing talks",
    }


def test_downstream_stages_handle_edge_case_rows(spark, tiny_folder):
    docs, expected = make_edge_case_corpus(spark)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        result = stage(spark, docs, tiny_folder)
        assert (
            result.columns == make_documents(spark, []).columns
            and collect_by_id(result, "coalesce(text, '')") == expected
        )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, tiny_folder).collect()
    } == expected.keys()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "benchmark"):
        create_local_table(spark, [], TABLE_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_scratch_tables_are_deleted_and_materialized_tables_persist(spark):
    with ScratchDirectory(spark) as scratch:
        scratch_df = scratch.table(spark.range(3))
        files = scratch_df.inputFiles()
        materialized_df = settle(scratch_df)
    assert files and not any(map(exists, files)) and materialized_df.count() == 3
