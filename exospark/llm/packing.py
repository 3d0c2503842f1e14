"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.arrays import places
from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.llm.blocks import pack_binary
from exospark.llm.corpus import prepare_texts
from exospark.llm.scratch import settle
from exospark.llm.tokenizing import Encoder
from exospark.runtime import broadcast_object

MAX_SEQUENCE_LENGTH = 4096


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian 32-bit integers). Null or empty text yields one chunk containing the end token. Rows with a
    null id are dropped, and the rest are deduplicated by id.
    """
    broadcast_encoder = broadcast_object(docs.sparkSession, encoder)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in broadcast_encoder.value.encode(batches):
            n_chunks = -(-np.diff(offsets) // capacity)
            chunk_indices = places(n_chunks)
            bounds = np.append(
                np.repeat(offsets[:-1], n_chunks) + chunk_indices * capacity,
                len(token_ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_chunks),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": pack_binary(token_ids, bounds),
                }
            )

    return prepare_texts(docs).mapInArrow(
        encode_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin. ``lengths`` must be sorted ascending.

    A bin holds at most two items larger than a third of its capacity, so these are paired first. Pairing the longest
    remaining item with the longest that fits alongside it gives a maximum matching. Smaller items are then placed
    using best-fit decreasing.
    """
    n_small = bisect_right(lengths, capacity // 3)
    large_items = list(range(n_small, len(lengths)))
    bins = []
    while large_items:
        item = large_items.pop()
        n_fitting = bisect_right(
            large_items, capacity - lengths[item], key=lengths.__getitem__
        )
        bins.append([item, large_items.pop(n_fitting - 1)] if n_fitting else [item])

    free_space = sorted(
        (capacity - sum(lengths[item] for item in items), bin_index)
        for bin_index, items in enumerate(bins)
    )
    for item in reversed(range(n_small)):
        best_fit = bisect_left(free_space, (lengths[item], 0))
        if best_fit == len(free_space):
            free_space.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_index = free_space.pop(best_fit)
        bins[bin_index].append(item)
        insort(free_space, (remaining - lengths[item], bin_index))
    return bins


def pack_chunks(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, pool_size: int = 1 << 15
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from ``chunk_documents`` using ``pack_bins``.

    Chunks are hash-partitioned into pools of about ``pool_size``, each packed independently using only lengths. Every
    pool has the corpus's length distribution, regardless of sources or duplicates, and adds about one partially
    filled sequence. Ties are broken by id, so the result doesn't depend on partitioning. Empty input yields an
    empty result, and existing ``sequence_id`` or ``offset`` columns are replaced.
    """
    chunks = settle(chunks.drop("sequence_id", "offset"))
    n_pools = chunks.count() // pool_size + 1

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        lengths = pool["length"].to_pylist()
        if lengths[-1] > capacity:
            raise ValueError(
                f"A piece of {lengths[-1]} ids doesn't fit a sequence of {capacity}."
            )
        sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
        for bin_index, items in enumerate(pack_bins(lengths, capacity)):
            offset = 0
            for item in items:
                sequence_ids[item], offsets[item] = (
                    bin_index * n_pools + key[0].as_py(),
                    offset,
                )
                offset += lengths[item]
        return pa.table(
            {
                "doc_id": pool["doc_id"],
                "piece": pool["piece"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    pooled = with_sql_columns(
        chunks.select("doc_id", "piece", "length"),
        pool=f"pmod(xxhash64(doc_id, piece), {n_pools})",
    )
    assignments = pooled.groupBy("pool").applyInArrow(
        pack_pool, "doc_id bigint, piece int, sequence_id bigint, `offset` bigint"
    )
    return chunks.join(assignments.hint("shuffle_hash"), ["doc_id", "piece"])


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``offsets`` needed for an attention mask."""
    sequences = aggregate_by(
        packed_chunks,
        ["sequence_id"],
        parts="sort_array(collect_list((`offset`, doc_id, ids)))",
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> joined || ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.`offset` AS offsets",
    )
