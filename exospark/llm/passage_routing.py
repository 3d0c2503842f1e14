"""Split a corpus into passages and partition them so identical byte windows always share the same small group.

This allows suffixes to be sorted per group instead of globally. Routing only generates candidates: it misses no
duplicates, but does not confirm them. A window's anchor is the minimum hash of its fixed-length substrings (winnowing,
Schleimer et al. 2003), so identical windows have identical anchors, and a window whose anchor is unique to one document
is also unique to it. Each shared anchor is assigned to one of the text sections containing it. Adjacent windows usually
map to the same section, so duplicated text is shuffled as a few long passages to the group of the section it repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.arrays import Ragged, places
from exospark.llm.blocks import decode_blocks, to_blocks
from exospark.llm.corpus import total
from exospark.llm.exchange import RESPONSES_SCHEMA, ENTRIES_SCHEMA, Exchange
from exospark.llm.hashing import GOLDEN_RATIO, run_start_mask, mix64, uint64_windows
from exospark.llm.scratch import ScratchDirectory

_ANCHORS_PER_BUCKET = 400_000
_MAX_PASSAGE_WINDOWS = 2048
_WINDOW_BATCH_SIZE = 1 << 15
_UNSHARED = 0


def _compute_window_anchors(
    view: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return each window's anchor from a ``uint64_windows`` view. The last element contributes only its eight bytes."""
    words = view * GOLDEN_RATIO
    words ^= words >> np.uint64(32)
    n_hashes = len(view) - (anchor_bytes - 8)
    hashes = words[anchor_bytes - 8 :].copy()
    for offset in range(0, anchor_bytes - 8, 8):
        hashes *= GOLDEN_RATIO
        hashes += words[offset : offset + n_hashes]
    n_covered = 1
    while step := min(n_covered, window_bytes - anchor_bytes + 1 - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


class _AnchorRuns:
    """Runs of consecutive windows sharing an anchor in a block: ``starts``, ``ends``, ``rows`` and anchor ``keys``."""

    def __init__(self, texts: Ragged, window_bytes: int, anchor_bytes: int):
        view = uint64_windows(texts.values)
        n_windows = len(texts.values) - window_bytes + 1
        is_text_start = np.zeros(len(view), bool)
        is_text_start[texts.starts] = True
        starts, anchors = [], []
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE, n_windows)
            batch_anchors = _compute_window_anchors(
                view[batch_start : batch_end + window_bytes - 8],
                window_bytes,
                anchor_bytes,
            )
            run_starts = np.flatnonzero(
                run_start_mask(batch_anchors) | is_text_start[batch_start:batch_end]
            )
            starts.append(batch_start + run_starts)
            anchors.append(batch_anchors[run_starts])
        starts, keys = np.concatenate(starts), mix64(np.concatenate(anchors))
        rows = texts.row_of(starts)
        ends = np.minimum(
            np.append(starts[1:], n_windows), texts.offsets[rows + 1] - window_bytes + 1
        )
        self.starts, self.ends, self.rows, self.keys = (
            values[starts < ends] for values in (starts, ends, rows, keys)
        )


def _merge_anchor_marks(marks: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Merge the marks of each anchor. A mark is twice the first section id, plus one if documents may share the anchor."""
    return np.minimum.reduceat(marks, heads) | (np.diff(heads, append=len(marks)) > 1)


def _find_shared_anchors(
    blocks: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    section_bytes: int,
    exchange: Exchange,
) -> DataFrame:
    """Return the corpus-wide mark of each distinct anchor in each block, or ``_UNSHARED`` if it is not shared.

    Colliding anchor keys or section ids are treated as equal, which can only make a group larger.
    """

    def emit_anchor_marks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, rows in decode_blocks(batches):
            runs = _AnchorRuns(Ragged(rows["text"]), window_bytes, anchor_bytes)
            order = np.argsort(runs.keys)
            key_starts = np.flatnonzero(run_start_mask(runs.keys[order]))
            doc_ids = rows["doc_id"].to_numpy()[runs.rows[order]]
            is_shared = np.minimum.reduceat(doc_ids, key_starts) != np.maximum.reduceat(
                doc_ids, key_starts
            )
            first_sections = (
                mix64(np.array([block_id])).view(np.int64)
                + np.minimum.reduceat(runs.starts[order], key_starts) // section_bytes
            )
            yield exchange.deal(
                block_id, runs.keys[order[key_starts]], 2 * first_sections + is_shared
            )

    def assign_groups(requests: pa.Table) -> pa.Table:
        _, marks, anchor_indices = exchange.gather(requests)
        return exchange.answer(
            requests, np.where(marks & 1, marks, _UNSHARED)[anchor_indices]
        )

    return exchange.ask(
        blocks.mapInArrow(emit_anchor_marks, ENTRIES_SCHEMA),
        lambda buckets: buckets.applyInArrow(assign_groups, RESPONSES_SCHEMA),
    )


def route_passages(
    texts: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    section_bytes: int,
    block_bytes: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Split texts (``origin``, ``start``, ``doc_id``, binary ``text`` at least one window long) into passages.

    Returns the same columns, with ``start`` set to the passage's offset, plus ``passage_group``. Each occurrence of a
    window shared by two documents falls in exactly one passage, and all those passages belong to the same group.
    """
    blocks = scratch.table(
        to_blocks(texts.select("origin", "start", "doc_id", "text"), block_bytes)
    )
    n_anchors = 2 * total(blocks, "n_bytes") // (window_bytes - anchor_bytes + 2)
    n_buckets = max(
        n_anchors // _ANCHORS_PER_BUCKET,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    exchange = Exchange(n_buckets, 4, "<u4", _merge_anchor_marks)

    def extract_passages(block: pa.Table, responses: pa.Table) -> pa.Table:
        ((_, rows),) = decode_blocks([block])
        data = Ragged(rows["text"])
        runs = _AnchorRuns(data, window_bytes, anchor_bytes)
        groups = exchange.answered(responses)[
            np.unique(runs.keys, return_inverse=True)[1]
        ]

        group_starts = np.flatnonzero(run_start_mask(runs.rows, groups))
        starts, ends = runs.starts[group_starts], np.maximum.reduceat(
            runs.ends, group_starts
        )
        n_passages = -((starts - ends) // _MAX_PASSAGE_WINDOWS) * (
            groups[group_starts] != _UNSHARED
        )
        group_starts, starts = (
            np.repeat(group_starts, n_passages),
            np.repeat(starts, n_passages) + places(n_passages) * _MAX_PASSAGE_WINDOWS,
        )
        ends = (
            np.minimum(np.repeat(ends, n_passages), starts + _MAX_PASSAGE_WINDOWS)
            + window_bytes
            - 1
        )
        row_indices = runs.rows[group_starts]
        content = data.values.tobytes()
        return pa.table(
            {
                "origin": rows["origin"].take(row_indices),
                "start": rows["start"].to_numpy()[row_indices]
                + starts
                - data.starts[row_indices],
                "doc_id": rows["doc_id"].take(row_indices),
                "text": pa.array(
                    [
                        content[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                ),
                "passage_group": groups[group_starts].astype(np.int64),
            }
        )

    responses = scratch.table(
        _find_shared_anchors(
            blocks, window_bytes, anchor_bytes, section_bytes, exchange
        )
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    origin_type = texts.schema["origin"].dataType.simpleString()
    return cogrouped.applyInArrow(
        extract_passages,
        f"origin {origin_type}, start bigint, doc_id bigint, text binary, passage_group bigint",
    )
