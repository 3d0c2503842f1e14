"""Batched search for the nearest codebook entry of each subvector, using a lexicographic trie.

Sorted distinct subvectors form an implicit trie: a node at depth d is a run of subvectors sharing their first d
components, identified by the run's first row. Each node stores the squared distances from its prefix to the
same-length prefix of every entry. Each distance is the parent's plus one term, so shared prefixes are computed once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of adjacent nodes at the same depth to process in one batch.
NODE_BATCH_SIZE = 1024


class LeafBatch(NamedTuple):
    """A contiguous slice of subvector ``rows``, with the index of and distance to each row's nearest codebook entry."""

    rows: slice
    nearest: np.ndarray
    distances: np.ndarray


def deduplicate_subvectors(subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows in lexicographic order and the inverse indices mapping input rows to them."""
    order = np.lexsort(subvectors.T[::-1])
    sorted_rows = subvectors[order]
    inverse = np.empty(len(subvectors), np.int64)
    is_first = np.append(True, (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1))
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_rows[is_first], inverse


def traverse_trie(
    subvectors: np.ndarray, codebook: np.ndarray, batch_size: int = NODE_BATCH_SIZE
) -> Iterator[LeafBatch]:
    """Yield the trie leaves of sorted, distinct integer ``subvectors`` in order. Ties go to the lower codebook index.

    Traversal is depth-first, so only distances for one path of node batches are held in memory, whatever the input size.
    """
    common_prefix_lengths = np.append(
        0, (subvectors[1:] != subvectors[:-1]).argmax(axis=1)
    )

    def iter_children(
        depth: int, nodes: np.ndarray, end: int, distances: np.ndarray
    ) -> Iterator[tuple]:
        children = nodes[0] + np.flatnonzero(
            common_prefix_lengths[nodes[0] : end] <= depth
        )
        for start in range(0, len(children), batch_size):
            batch, lookahead = np.split(
                children[start : start + batch_size + 1], [batch_size]
            )
            deltas = subvectors[batch, depth, None] - codebook[:, depth]
            parent_distances = distances[
                np.searchsorted(nodes, batch, side="right") - 1
            ]
            yield batch, (
                lookahead[0] if len(lookahead) else end
            ), parent_distances + deltas * deltas

    stack = [
        iter_children(
            0,
            np.zeros(1, np.int64),
            len(subvectors),
            np.zeros((1, len(codebook)), np.int64),
        )
    ]
    while stack:
        node_batch = next(stack[-1], None)
        if node_batch is None:
            stack.pop()
        elif len(stack) < subvectors.shape[1]:
            stack.append(iter_children(len(stack), *node_batch))
        else:
            nodes, end, distances = node_batch
            yield LeafBatch(
                slice(nodes[0], end), distances.argmin(axis=1), distances.min(axis=1)
            )
