import zlib
from collections import Counter

import numpy as np
import pytest

from exospark.llm import queries
from exospark.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from exospark.runtime import create_local_table
from tests.comparison import rows
from tests.llm.corpora import make_documents, make_edge_case_corpus, random_text


def expected_pieces(texts: dict[int, str], tokenize, capacity: int) -> list[tuple]:
    encoded = {
        doc_id: np.array(tokenize(text), "<u4")
        for doc_id, text in sorted(texts.items())
    }
    return [
        (doc_id, i, i * capacity, len(chunk), zlib.crc32(chunk))
        for doc_id, ids in encoded.items()
        for i, chunk in enumerate(np.split(ids, range(capacity, len(ids), capacity)))
    ]


def sequence_lengths(packed_df) -> Counter:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "`offset`", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return lengths


def test_packing_preserves_token_ids_with_multiple_pools_and_edge_cases(
    spark, encoder, plain_ids, scattered
):
    docs, texts_by_id = make_edge_case_corpus(
        spark, [*(random_text(i, i % 70) for i in range(400)), "a " * 127, "a " * 128]
    )
    chunks_df = chunk_documents(docs, encoder, 128)
    packed_df = pack_chunks(chunks_df, 128, pool_size=300)
    assert rows(
        packed_df, "doc_id", "piece", "start", "length", "crc32(ids)"
    ) == expected_pieces(texts_by_id, plain_ids, 128)
    lengths = sequence_lengths(packed_df)
    assert max(lengths.values()) == 128 and len(lengths) <= 1.02 * lengths.total() / 128
    assert rows(pack_chunks(packed_df.repartition(3), 128, pool_size=300)) == rows(
        packed_df
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(Exception, match="doesn't fit"):
        pack_chunks(
            create_local_table(
                spark, [(1, 0, 11)], "doc_id bigint, piece int, length bigint"
            ),
            10,
        ).collect()


def test_no_documents(spark, encoder):
    assert (
        pack_chunks(chunk_documents(make_documents(spark, []), encoder)).collect() == []
    )


def test_query_matches_tokenizer_and_packs_near_optimally(
    spark, folder, corpus_texts, plain_ids
):
    packed_df = queries.packed_pieces(spark, folder)
    assert [row[:5] for row in rows(packed_df)] == expected_pieces(
        corpus_texts, plain_ids, 4096
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths.values()) <= 4096 and len(lengths) <= lengths.total() // 4096 + 2
