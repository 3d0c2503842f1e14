"""Stupid-backoff language model scoring (Brants et al. 2007) using hash-partitioned count tables.

The model is never collected to one node. Documents are exploded into n-grams, which are joined to the count table
partitions by hash, and the resulting counts are aggregated into one score per document. Both sides are shuffled in
the packed row format of ``exchange``. Within a partition, n-grams are keyed by 48 bits of their hash, so a collision
occurs about once per billion lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from exospark.functions.arrays import slice_batches, places
from exospark.llm.blocks import (
    BLOCK_BYTES,
    slice_batches_by_bytes,
    decode_blocks,
    to_blocks,
    unpack_binary,
)
from exospark.llm.corpus import prepare_texts, total
from exospark.llm.exchange import RESPONSES_SCHEMA, ENTRIES_SCHEMA, Exchange
from exospark.llm.hashing import (
    WordHashes,
    hash_to_bucket,
    run_start_mask,
    lookup_sorted,
)
from exospark.llm.scratch import ScratchDirectory, settle

# Approximate bytes of input text per count table partition.
PARTITION_BYTES = 2 << 20

# Join key for ``explode_counts`` and ``explode_ngrams``: n-gram order, partition, and hash within the partition.
NGRAM_KEY = ["n", "bucket", "key"]

_KEY_BYTES = 6
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double"


@dataclass(frozen=True)
class NgramModel:
    """One count table per n-gram order, starting at 1, with ``bucket``, sorted ``keys``, ``counts`` and ``total``."""

    tables: tuple[DataFrame, ...]
    exchange: Exchange


def _sum_counts(counts: np.ndarray, heads: np.ndarray) -> np.ndarray:
    return np.add.reduceat(counts, heads, dtype=np.float64)


def _explode_block_ngrams(
    blocks: DataFrame, order: int, exchange: Exchange
) -> DataFrame:
    """Return each block's distinct n-grams of the given order and their per-block counts, bucketed by hash."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in decode_blocks(batches):
            words = WordHashes(rows["text"])
            *_, ngram_hashes = words.ngrams(order)
            yield exchange.deal(
                block_id,
                *np.unique(ngram_hashes[words.ends_ngram(order)], return_counts=True)
            )

    return blocks.mapInArrow(explode, ENTRIES_SCHEMA)


def _build_count_table(
    ngrams: GroupedData, exchange: Exchange, min_count: int
) -> DataFrame:
    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        keys, counts, _ = exchange.gather(rows)
        is_frequent = counts >= min_count
        return pa.table(
            {
                "bucket": rows["bucket"][:1],
                "keys": [exchange.sent_bytes(keys[is_frequent]).tobytes()],
                "counts": [counts[is_frequent].astype("<u8").tobytes()],
                "total": [int(counts.sum())],
            }
        )

    return ngrams.applyInArrow(
        aggregate_bucket, "bucket int, keys binary, counts binary, total bigint"
    )


def _join_counts(
    ngrams: GroupedData, table: DataFrame, exchange: Exchange
) -> DataFrame:
    """Left join exploded n-grams to a count table, partition by partition. Unmatched n-grams get a count of 0."""

    def join_partition(requests: pa.Table, partition: pa.Table) -> pa.Table:
        counts, _ = unpack_binary(partition["counts"], "<u8")
        return exchange.answer(
            requests,
            lookup_sorted(
                exchange.keys_of(partition), counts, exchange.keys_of(requests)
            ),
        )

    return ngrams.cogroup(table.groupBy("bucket")).applyInArrow(
        join_partition, RESPONSES_SCHEMA
    )


def _count_within_document(
    ngram_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Count each n-gram's occurrences in its own document. Most occur only once per block and skip the sort."""
    counts = np.bincount(ngram_ids)[ngram_ids]
    repeat_indices = np.flatnonzero(counts > 1)
    sorted_keys = np.sort(ngram_ids[repeat_indices] << 32 | repeat_indices)
    repeat_indices = sorted_keys & 0xFFFFFFFF
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(sorted_keys >> 32, doc_indices[repeat_indices])),
        append=len(repeat_indices),
    )
    counts[repeat_indices] = np.repeat(run_lengths, run_lengths)
    return counts


def _aggregate_scores(
    blocks: DataFrame,
    counts_by_order: list[DataFrame],
    exchange: Exchange,
    n_corpus_words: int,
    backoff: float,
    held_out: bool,
) -> DataFrame:
    """Compute per-document scores from the counts joined to each block's n-grams of every order."""
    n_orders = len(counts_by_order)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ((_, docs),) = decode_blocks([block])
        words = WordHashes(docs["text"])
        doc_indices = words.rows()
        context_counts = np.maximum(n_corpus_words - held_out * words.counts, 1.0)[
            doc_indices
        ]
        word_scores = 1 / context_counts
        backed_off = np.zeros(len(doc_indices), bool)
        for order, ngram_hashes in enumerate(words.ngrams(n_orders), 1):
            mask = words.ends_ngram(order)
            counts = exchange.answered(
                responses.filter(pc.equal(responses["n"], order))
            )
            _, ngram_ids = np.unique(ngram_hashes[mask], return_inverse=True)
            ngram_counts = counts[ngram_ids] - (
                _count_within_document(ngram_ids, doc_indices[mask]) if held_out else 0
            )
            word_scores[mask] = np.where(
                ngram_counts > 0,
                ngram_counts / np.maximum(context_counts[mask], 1),
                backoff * word_scores[mask],
            )
            backed_off[mask] = ngram_counts <= 0
            if order == 1:
                is_unknown = backed_off.copy()
            context_counts[mask] = ngram_counts
            context_counts = np.roll(context_counts, 1)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_backoffs": np.bincount(doc_indices[backed_off], minlength=len(docs)),
                "n_unknown": np.bincount(doc_indices[is_unknown], minlength=len(docs)),
                "log10_score": np.bincount(
                    doc_indices, np.log10(word_scores), len(docs)
                ).astype(np.float64),
            }
        )

    tagged_counts = (
        joined.withColumn("n", F.lit(order))
        for order, joined in enumerate(counts_by_order, 1)
    )
    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, tagged_counts).groupBy("block")
    )
    scores = cogrouped.applyInArrow(score_block, _SCORES_SCHEMA)
    return settle(
        scores.withColumn(
            "perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))")
        )
    )


def _build_blocks(
    docs: DataFrame, block_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    return scratch.table(
        to_blocks(prepare_texts(docs).withColumn("text", F.lower("text")), block_bytes)
    )


def _create_exchange(blocks: DataFrame) -> Exchange:
    n_buckets = max(
        total(blocks, "n_bytes") // PARTITION_BYTES,
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    return Exchange(n_buckets, _KEY_BYTES, "<f4", _sum_counts)


def _count_corpus_words(blocks: DataFrame) -> int:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in decode_blocks(batches):
            yield pa.record_batch({"n_words": WordHashes(rows["text"]).offsets[-1:]})

    return total(blocks.mapInArrow(count_words, "n_words bigint"), "n_words")


def count_ngrams(
    docs: DataFrame, order: int = 3, min_count: int = 1, block_bytes: int = BLOCK_BYTES
) -> NgramModel:
    """Count n-grams up to ``order`` in the documents (``doc_id``, ``text``), pruning counts below ``min_count``.

    Text is lowercased and split on ASCII whitespace. N-grams do not cross document boundaries.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        blocks = _build_blocks(docs, block_bytes, scratch)
        exchange = _create_exchange(blocks)
        ngrams_by_order = (
            exchange.by_bucket(_explode_block_ngrams(blocks, n, exchange))
            for n in range(1, order + 1)
        )
        return NgramModel(
            tuple(
                settle(_build_count_table(ngrams, exchange, min_count))
                for ngrams in ngrams_by_order
            ),
            exchange,
        )


def explode_counts(model: NgramModel) -> DataFrame:
    """Explode the count tables into one row per n-gram (``NGRAM_KEY``, ``count``). An empty corpus yields no rows."""
    exchange = model.exchange

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in map(pa.table, slice_batches(batches, 1)):
            keys, (counts, _) = exchange.keys_of(partition), unpack_binary(
                partition["counts"], "<i8"
            )
            partition_columns = {
                name: pa.repeat(partition[name][0], len(keys))
                for name in ("n", "bucket")
            }
            yield pa.record_batch(
                {**partition_columns, "key": keys.view(np.int64), "count": counts}
            )

    tables = (
        table.withColumn("n", F.lit(order))
        for order, table in enumerate(model.tables, 1)
    )
    return reduce(DataFrame.union, tables).mapInArrow(
        unpack, "n int, bucket int, key bigint, count bigint"
    )


def explode_ngrams(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Explode documents into n-grams of every order in the model, for joining to ``explode_counts`` on ``NGRAM_KEY``.

    Also returns ``doc_id`` and ``word_no``, the zero-based position of the n-gram's last word. Null or empty text
    yields no rows. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    exchange = model.exchange
    n_orders = len(model.tables)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            words = WordHashes(batch["text"])
            for order, ngram_hashes in enumerate(words.ngrams(n_orders), 1):
                mask = words.ends_ngram(order)
                keys = np.zeros(np.count_nonzero(mask), np.int64)
                exchange.sent_bytes(keys)[:] = exchange.sent_bytes(ngram_hashes[mask])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(words.rows()[mask]),
                        "word_no": places(words.counts)[mask],
                        "n": np.full(len(keys), order, np.int32),
                        "bucket": hash_to_bucket(
                            ngram_hashes[mask], exchange.n_buckets
                        ),
                        "key": keys,
                    }
                )

    texts = prepare_texts(docs).withColumn("text", F.lower("text"))
    return texts.mapInArrow(
        explode, "doc_id bigint, word_no bigint, n int, bucket int, key bigint"
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document (``doc_id``, ``text``) using n-gram counts from another corpus.

    A word's score is the count of the longest known n-gram ending at that word divided by the count of its context,
    multiplied by ``backoff`` for each context word dropped. An unknown word uses a count of one and one extra backoff.

    Returns ``doc_id``, ``n_words``, ``n_backoffs`` (words that backed off or are unknown), ``n_unknown``,
    ``log10_score`` (summed over all words) and ``perplexity``. Null or empty text scores 0 and has a null
    perplexity. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        blocks = _build_blocks(docs, block_bytes, scratch)
        exchange = model.exchange
        lookups = (
            partial(_join_counts, table=table, exchange=exchange)
            for table in model.tables
        )
        counts_by_order = [
            scratch.table(
                exchange.ask(_explode_block_ngrams(blocks, n, exchange), lookup)
            )
            for n, lookup in enumerate(lookups, 1)
        ]
        return _aggregate_scores(
            blocks,
            counts_by_order,
            exchange,
            total(model.tables[0], "total"),
            backoff,
            held_out=False,
        )


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document as in ``score_documents``, using counts from all other documents.

    A document's own n-grams are excluded because it would otherwise never back off. N-grams that occur only once
    appear in no other document, so pruning them does not affect scores. Duplicates with different ids are counted.
    The same exploded n-grams are used to build and to probe each count table, so they are shuffled only once.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        blocks = _build_blocks(docs, block_bytes, scratch)
        exchange = _create_exchange(blocks)

        def count_and_join(ngrams: GroupedData) -> DataFrame:
            return _join_counts(
                ngrams, _build_count_table(ngrams, exchange, min_count=2), exchange
            )

        counts_by_order = [
            scratch.table(
                exchange.ask(
                    _explode_block_ngrams(blocks, n + 1, exchange), count_and_join
                )
            )
            for n in range(order)
        ]
        return _aggregate_scores(
            blocks,
            counts_by_order,
            exchange,
            _count_corpus_words(blocks),
            backoff,
            held_out=True,
        )
