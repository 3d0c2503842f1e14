import zlib
from dataclasses import replace

import numpy as np
import pytest

from exospark.llm import queries
from exospark.llm.token_store import TokenStore, write_token_store
from exospark.runtime import create_local_table
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_edge_case_corpus,
    random_text,
)


def test_round_trip_through_files_and_index(
    spark, tmp_path, encoder, plain_ids, scattered
):
    docs, texts_by_id = make_edge_case_corpus(
        spark, [random_text(i, i) for i in range(60)]
    )
    expected = {doc_id: plain_ids(text) for doc_id, text in sorted(texts_by_id.items())}
    write_token_store(docs, tmp_path, encoder, shard_bytes=30_000, part_keys=10)

    payload = b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("shard-*.ids"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        token_id for ids in expected.values() for token_id in ids
    ]

    store = TokenStore.open(spark, tmp_path)
    assert (store.n_documents, store.n_parts) == (len(texts_by_id), 7)
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts_by_id} == expected
    assert all(store.get(missing_id) is None for missing_id in range(100, 400))

    requested_ids = [-7, 3, 3, 4, 9, 1005]
    fetched = collect_by_id(
        store.fetch(
            create_local_table(spark, zip([*requested_ids, 77, None]), "doc_id bigint")
        ),
        "start",
        "ids",
    )
    assert {
        doc_id: (start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, (start, ids) in fetched.items()
    } == {
        doc_id: (
            sum(len(ids) for other_id, ids in expected.items() if other_id < doc_id),
            expected[doc_id],
        )
        for doc_id in requested_ids
    }


def test_large_token_ids_use_four_bytes_and_overwrite_is_rejected(
    spark, tmp_path, encoder
):
    store = write_token_store(
        make_documents(spark, [None]), tmp_path, replace(encoder, end_id=70_000)
    )
    assert (store.id_bytes, store.get(0).tolist()) == (4, [70_000])
    with pytest.raises(FileExistsError):
        write_token_store(make_documents(spark, ["other"]), tmp_path, encoder)


def test_empty_and_missing_stores(spark, tmp_path, encoder):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, tmp_path)
    store = write_token_store(make_documents(spark, []), tmp_path, encoder)
    assert (
        store.get(0) is None
        and store.fetch(make_documents(spark, ["absent"])).collect() == []
    )


def test_query_matches_tokenizer(spark, folder, corpus_texts, plain_ids):
    expected, start = {}, 0
    for doc_id, text in sorted(corpus_texts.items()):
        ids = np.array(plain_ids(text), "<u4")
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    assert (
        collect_by_id(
            queries.stored_tokens(spark, folder), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
