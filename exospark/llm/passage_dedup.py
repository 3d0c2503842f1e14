"""Exact substring deduplication across documents (Lee et al. 2022) by merging Burrows-Wheeler transforms (BWTs).

``passage_routing`` partitions candidate duplicate text into independent batches. One stage builds the BWT of each
shard in a batch, and the next merges the batch's BWTs using only their symbols. Rows of the merged BWT that share a
window-length prefix form a repeated interval, and the window is retained in the document with the smallest id.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.arrays import Ragged, prefix_sums
from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    aggregate_by,
)
from exospark.llm import bwt
from exospark.llm.blocks import BLOCK_BYTES, slice_batches_by_bytes
from exospark.llm.corpus import prepare_texts
from exospark.llm.hashing import run_start_mask
from exospark.llm.passage_routing import route_passages
from exospark.llm.scratch import ScratchDirectory, settle, broadcast_if_small
from exospark.runtime import default_task_count

_SHARD_SCHEMA = "batch bigint, shard bigint, bwt binary, passages array<struct<digest binary, doc_id bigint, length bigint>>"
_SECTION_BYTES = 1024
_NARROW_SECTION_BYTES = 128

# Match the remainder of a word. Longer runs are assumed to be a script without spaces and are split in place.
_WORD_BYTE, _LONGEST_REST = rb"[\w\x80-\xff]", 24
_REST_OF_WORD = re.compile(
    rb"(?<=%b)%b{1,%d}+(?!%b)|" % (_WORD_BYTE, _WORD_BYTE, _LONGEST_REST, _WORD_BYTE)
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. ``window`` is the minimum match length in bytes; the other fields only affect performance."""

    window: int = 50
    anchor: int = 32
    block_bytes: int = BLOCK_BYTES
    batch_bytes: int = 128 << 10
    max_group_bytes: int = 1 << 20
    n_shards: int = 4

    def __post_init__(self):
        if not 8 <= self.anchor <= self.window:
            raise ValueError("An anchor needs at least 8 bytes and at most a window.")


def _compute_shard_bwt(passages: pa.Table) -> pa.Table:
    texts = Ragged(passages["text"].combine_chunks())
    # UTF-8 never uses byte 255, so adding one frees the lowest symbol for the end-of-string marker.
    symbols = np.insert(texts.values + np.uint8(1), texts.offsets[1:], bwt.END_MARKER)
    metadata = passages.select(["digest", "doc_id"]).append_column(
        "length", pa.array(texts.lengths)
    )
    return pa.table(
        {
            "batch": passages["batch"][:1],
            "shard": passages["shard"][:1],
            "bwt": [bwt.compute_bwt(symbols).tobytes()],
            "passages": pa.ListArray.from_arrays(
                [0, len(metadata)], metadata.to_struct_array().combine_chunks()
            ),
        }
    )


def _find_repeated_intervals(shards: pa.Table, window_bytes: int) -> pa.Table:
    """Return runs of passage windows with the same earliest document (``digest``, ``start``, ``end``, ``first_doc``)."""
    transforms = [np.frombuffer(value.as_buffer(), np.uint8) for value in shards["bwt"]]
    shard_passages = [value.values for value in shards["passages"]]
    shard_offsets = prefix_sums([len(transform) for transform in transforms])
    suffixes = np.concatenate(
        [
            offset
            + bwt.recover_suffix_array(transform, passages.field("length").to_numpy())
            for offset, transform, passages in zip(
                shard_offsets, transforms, shard_passages
            )
        ]
    )
    interleave, common_prefix_lengths = bwt.merge(transforms, window_bytes)
    suffixes = suffixes[interleave]
    interval_starts = np.flatnonzero(common_prefix_lengths < window_bytes)

    passages = pa.concat_arrays(shard_passages)
    lengths = passages.field("length").to_numpy()
    passage_indices = np.repeat(np.arange(len(lengths)), lengths + 1)
    first_doc_ids = np.empty(len(suffixes), np.int64)
    min_doc_ids = np.minimum.reduceat(
        passages.field("doc_id").to_numpy()[passage_indices[suffixes]], interval_starts
    )
    first_doc_ids[suffixes] = np.repeat(
        min_doc_ids, np.diff(interval_starts, append=len(suffixes))
    )

    run_starts = np.flatnonzero(run_start_mask(passage_indices, first_doc_ids))
    passage_indices = passage_indices[run_starts]
    starts = run_starts - prefix_sums(lengths + 1)[passage_indices]
    ends = np.minimum(
        starts + np.diff(run_starts, append=len(suffixes)),
        lengths[passage_indices] - window_bytes + 1,
    )
    runs = {
        "digest": passages.field("digest").take(passage_indices),
        "start": starts,
        "end": ends,
        "first_doc": first_doc_ids[run_starts],
    }
    return pa.table(runs).filter(starts < ends)


def _merge_batches(
    unique_passages: DataFrame, n_bytes: int, config: PassageSearchConfig
) -> DataFrame:
    n_tasks = default_task_count(unique_passages.sparkSession)
    sharded = with_sql_columns(
        unique_passages,
        batch=f"pmod(xxhash64(passage_group), {n_bytes // config.batch_bytes + 1})",
        shard=f"pmod(xxhash64(digest), {config.n_shards})",
    )
    by_shard = sharded.repartition(n_tasks, "batch", "shard").groupBy("batch", "shard")
    by_batch = (
        by_shard.applyInArrow(_compute_shard_bwt, _SHARD_SCHEMA)
        .repartition(n_tasks, "batch")
        .groupBy("batch")
    )
    return by_batch.applyInArrow(
        lambda shards: _find_repeated_intervals(shards, config.window),
        "digest binary, start bigint, end bigint, first_doc bigint",
    )


def _find_earliest_documents(
    texts: DataFrame,
    config: PassageSearchConfig,
    anchor_bytes: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return runs of windows that first occur in a smaller ``doc_id`` (``origin``, ``start``, ``end``, ``first_doc``).

    Passages are deduplicated before building the BWTs, keeping the smallest id. Groups that are still oversized, such
    as the text around a very common phrase, are rerouted using full windows as anchors. The resulting groups can only
    contain substrings of one short section, which bounds their size.
    """
    is_final_pass = anchor_bytes == config.window
    section_bytes = _NARROW_SECTION_BYTES if is_final_pass else _SECTION_BYTES
    block_bytes = config.block_bytes // 8 if is_final_pass else config.block_bytes
    passages = route_passages(
        texts, config.window, anchor_bytes, section_bytes, block_bytes, scratch
    )
    passages = scratch.table(
        with_sql_columns(passages, digest="unhex(sha2(text, 256))")
    )
    unique_passages = scratch.table(
        aggregate_by(
            passages, ["digest", "passage_group", "text"], doc_id="min(doc_id)"
        )
    )

    group_sizes = aggregate_by(
        unique_passages, ["passage_group"], n_bytes="sum(length(text))"
    )
    group_sizes = scratch.table(
        with_sql_columns(
            group_sizes,
            crowded="false" if is_final_pass else f"n_bytes > {config.max_group_bytes}",
        )
    )
    n_bytes, has_skew = group_sizes.selectExpr(
        "coalesce(sum(n_bytes), 0)", "bool_or(crowded)"
    ).first()
    if has_skew:
        skewed_groups = broadcast_if_small(
            group_sizes.where("crowded").select("passage_group")
        )
        skewed_passages = unique_passages.join(skewed_groups, "passage_group", "semi")
        rerouted_runs = _find_earliest_documents(
            with_sql_columns(skewed_passages, origin="digest", start="0L"),
            config,
            config.window,
            scratch,
        )
        full_passage_runs = skewed_passages.selectExpr(
            "digest", "0L", f"length(text) - {config.window - 1}L", "doc_id"
        )
        runs = (
            _merge_batches(
                unique_passages.join(skewed_groups, "passage_group", "anti"),
                n_bytes,
                config,
            )
            .union(rerouted_runs)
            .union(full_passage_runs)
        )
    else:
        runs = _merge_batches(unique_passages, n_bytes, config)

    occurrences = passages.selectExpr("digest", "origin", "doc_id", "start AS shift")
    duplicates = occurrences.join(runs.hint("merge"), "digest").where(
        "first_doc < doc_id"
    )
    return duplicates.selectExpr(
        "origin", "shift + start AS start", "shift + end AS end", "first_doc"
    )


def _compute_repeats(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    stride = config.block_bytes // 2
    binary_texts = with_sql_columns_once(texts, text="binary(text)").where(
        f"length(text) >= {config.window}"
    )
    chunks = with_sql_columns(
        binary_texts,
        start=f"explode(sequence(0L, length(text) - {config.window}L, {stride}L))",
    )
    chunks = with_sql_columns(
        chunks,
        origin="doc_id",
        text=f"substring(text, start + 1, {stride + config.window - 1})",
    )
    with ScratchDirectory(texts.sparkSession) as scratch:
        runs = _find_earliest_documents(chunks, config, config.anchor, scratch)
        return settle(
            runs.selectExpr(
                "origin AS doc_id",
                "start",
                f"end + {config.window - 1} AS end",
                "first_doc",
            )
        )


def find_repeats(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return byte ranges (``doc_id``, ``start``, ``end``, ``first_doc``) whose windows all occur in ``first_doc``.

    Ranges may overlap. Together they cover exactly the windows that first occur in a document with a smaller id.
    """
    return _compute_repeats(prepare_texts(docs), config)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    schema = pa.schema(
        {"spans": pa.list_(span_type), "kept": pa.binary(), "text": pa.string()}
    )
    for batch in slice_batches_by_bytes(batches):
        results = []
        for data, repeats in zip(
            batch["text"].to_pylist(), batch["repeats"].to_pylist()
        ):
            spans, parts, offset = [], [], 0
            for repeat in repeats or ():
                if not spans or repeat["start"] > offset:
                    parts.append(data[offset : repeat["start"]])
                    spans.append(repeat)
                offset = spans[-1]["end"] = max(offset, repeat["end"])
            parts.append(data[offset:])
            text = "".join(part.decode(errors="ignore") for part in parts)
            results.append({"spans": spans, "kept": b"".join(parts), "text": text})
        result_batch = pa.RecordBatch.from_pylist(results, schema)
        yield pa.record_batch(
            [batch["doc_id"], batch["n_bytes"], *result_batch.columns],
            ["doc_id", "n_bytes", *schema.names],
        )


def remove_repeats(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove from each document (``doc_id``, ``text``) all UTF-8 byte windows found in a document with a smaller id.

    Windows are matched against the original input, never cross document boundaries, and are retained if they only
    repeat within one document. Returns ``doc_id``, ``n_bytes`` (original size), the merged ``spans`` that were removed,
    the ``kept`` bytes, and those bytes decoded as ``text``, dropping partial characters at span boundaries.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with a null id are dropped,
    and the rest are deduplicated by id so that rows sharing an id don't remove each other's text.
    """
    texts = prepare_texts(docs)
    repeats = aggregate_by(
        _compute_repeats(texts, config),
        ["doc_id"],
        repeats="sort_array(collect_list((start, end)))",
    )
    joined = with_sql_columns(
        texts, n_bytes="bigint(octet_length(text))", text="binary(text)"
    ).join(repeats, "doc_id", "left")
    spans_ddl = "spans array<struct<start bigint, end bigint>>"
    return joined.mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, {spans_ddl}, kept binary, text string",
    )


def _remove_whole_words(data: bytes, repeats: list[dict]) -> str:
    spans = []
    for repeat in repeats:
        if not spans or repeat["start"] > spans[-1][1]:
            spans.append([repeat["start"], repeat["end"]])
        spans[-1][1] = max(spans[-1][1], repeat["end"])
    parts, offset, reversed_data = [], 0, data[::-1]
    for start, end in spans:
        start += len(_REST_OF_WORD.match(data, start)[0])
        end -= len(_REST_OF_WORD.match(reversed_data, len(data) - end)[0])
        if start < end:
            parts.append(data[offset:start])
            offset = end
    segments = list(
        filter(None, (part.decode(errors="ignore") for part in (*parts, data[offset:])))
    )
    separators = [
        " " * (left[-1].isalnum() and right[0].isalnum())
        for left, right in pairwise(segments)
    ]
    return "".join(
        separator + segment for separator, segment in zip(["", *separators], segments)
    )


def remove_repeated_words(
    docs: DataFrame, *columns: str, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the same spans as ``remove_repeats``, trimmed to word boundaries.

    Returns ``doc_id``, ``text`` and ``columns``. Partially covered words are kept, and a space is inserted where a
    removal would join two words, so no new words are created. Nulls, short texts and duplicate ids are handled as in
    ``remove_repeats``. Documents whose text is entirely removed are dropped.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            yield batch.filter(batch["repeats"].is_null()).drop_columns(["repeats"])
            matched = batch.filter(batch["repeats"].is_valid())
            texts_and_repeats = (
                matched["text"].cast(pa.binary()).to_pylist(),
                matched["repeats"].to_pylist(),
            )
            cleaned = pa.array(
                [text or None for text in map(_remove_whole_words, *texts_and_repeats)],
                matched["text"].type,
            )
            yield matched.set_column(1, matched.field(1), cleaned).filter(
                cleaned.is_valid()
            ).drop_columns(["repeats"])

    texts = prepare_texts(docs, *columns)
    repeat_ranges = _compute_repeats(texts.select("doc_id", "text"), config)
    repeats = aggregate_by(
        repeat_ranges, ["doc_id"], repeats="sort_array(collect_list((start, end)))"
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        deduplicate_batches, texts.schema
    )
