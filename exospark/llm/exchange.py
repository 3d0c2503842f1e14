"""Hash shuffle for very large numbers of small entries, such as one per word, packed into arrays instead of rows.

A block of texts sends each bucket one row with all its distinct keys for that bucket and their values, so an entry
costs a few bytes. No block emits more than ``FAN_OUT`` rows. With more buckets than that, rows pass through relays,
each of which partially aggregates several blocks' entries for a range of buckets and repartitions them like a block.
This keeps rows large and growth linear in the corpus size, and bounds skew: a key present in every block reaches any
task at most about ``FAN_OUT`` times. Responses take the reverse route in request key order, so they can omit the keys.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from exospark.functions.arrays import find_run_starts, prefix_sums
from exospark.functions.expressions import with_sql_columns
from exospark.llm.blocks import pack_binary, unpack_binary
from exospark.llm.hashing import hash_to_bucket, run_start_mask

FAN_OUT = 512

ENTRIES_SCHEMA = "block bigint, bucket int, keys binary, values binary"
RESPONSES_SCHEMA = "block bigint, bucket int, values binary"


class AggregatedEntries(NamedTuple):
    """Sorted distinct ``keys``, their aggregated ``values``, and each input entry's index into ``keys``."""

    keys: np.ndarray
    values: np.ndarray
    key_nos: np.ndarray


@dataclass(frozen=True)
class Exchange:
    """Partitions 64-bit hash keys and their values of dtype ``kind`` into buckets.

    ``combine`` reduces each key's values given the run start offsets, like a ufunc's ``reduceat``. When a row is sent
    directly to its bucket, the bucket implies the keys' high bits, so only their low ``key_bytes`` bytes are stored.
    """

    n_buckets: int
    key_bytes: int
    kind: str
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    @property
    def _widths(self) -> list[int]:
        """The number of buckets covered by one row at each hop."""
        n_hops = next(n for n in count(1) if self.fan_out**n >= self.n_buckets)
        return [
            ceil(self.n_buckets ** (1 / n_hops)) ** n for n in reversed(range(n_hops))
        ]

    def sent_bytes(self, keys: np.ndarray) -> np.ndarray:
        """Return a view of the bytes of each key that are included in the shuffle."""
        return np.ndarray(
            len(keys),
            f"V{self.key_bytes if self.n_buckets <= self.fan_out else 8}",
            keys,
            strides=(8,),
        )

    def deal(
        self, block: int, keys: np.ndarray, values: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Partition a block's sorted, distinct keys and their values into ``ENTRIES_SCHEMA`` rows."""
        width = self._widths[hop]
        buckets = hash_to_bucket(keys, self.n_buckets) // width * width
        offsets = np.append(find_run_starts(buckets), len(keys))
        return pa.record_batch(
            {
                "block": np.full(len(offsets) - 1, block, np.int64),
                "bucket": buckets[offsets[:-1]],
                "keys": pack_binary(self.sent_bytes(keys), offsets),
                "values": pack_binary(values.astype(self.kind), offsets),
            }
        )

    def keys_of(self, rows: pa.Table) -> np.ndarray:
        """Unpack and concatenate the keys of ``rows``, zero-filling any truncated high bytes."""
        shuffled_bytes, _ = unpack_binary(
            rows["keys"], self.sent_bytes(np.empty(0, "<u8")).dtype
        )
        keys = np.zeros(len(shuffled_bytes), "<u8")
        self.sent_bytes(keys)[:] = shuffled_bytes
        return keys

    def gather(self, rows: pa.Table) -> AggregatedEntries:
        """Aggregate the entries of one bucket or relay by key."""
        keys, (values, _) = self.keys_of(rows), unpack_binary(rows["values"], self.kind)
        order = np.argsort(keys)
        key_indices = np.empty(len(keys), np.int32)
        keys = keys[order]
        is_run_start = run_start_mask(keys)
        key_indices[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
        return AggregatedEntries(
            keys[is_run_start],
            self.combine(values[order], np.flatnonzero(is_run_start)),
            key_indices,
        )

    def answer(self, rows: pa.Table, values: np.ndarray) -> pa.Table:
        """Build ``RESPONSES_SCHEMA`` rows from one value per entry of ``rows``."""
        offsets = (
            prefix_sums(pc.binary_length(rows["values"]).to_numpy())
            // np.dtype(self.kind).itemsize
        )
        return rows.select(["block", "bucket"]).append_column(
            "values", pack_binary(values.astype(self.kind), offsets)
        )

    def answered(self, responses: pa.Table) -> np.ndarray:
        """Unpack all response values for one block, in the order of the keys it sent."""
        return unpack_binary(responses.sort_by("bucket")["values"], self.kind)[0]

    def _relays(self, entries: DataFrame, hop: int) -> GroupedData:
        return with_sql_columns(
            entries, relay=f"bucket + pmod(xxhash64(block), {self._widths[hop]})"
        ).groupBy("relay")

    def _hops(self, entries: DataFrame) -> list[DataFrame]:
        def make_relay_udf(hop: int) -> Callable[[tuple, pa.Table], pa.Table]:
            return lambda relay_key, rows: pa.table(
                self.deal(relay_key[0].as_py(), *self.gather(rows)[:2], hop)
            )

        hops = [entries]
        for hop in range(len(self._widths) - 1):
            hops.append(
                self._relays(hops[hop], hop).applyInArrow(
                    make_relay_udf(hop + 1), ENTRIES_SCHEMA
                )
            )
        return hops

    def by_bucket(self, entries: DataFrame) -> GroupedData:
        """Route the partitioned entries through any relays and group them by bucket."""
        return self._hops(entries)[-1].groupBy("bucket")

    def ask(
        self, entries: DataFrame, respond: Callable[[GroupedData], DataFrame]
    ) -> DataFrame:
        """Apply ``respond`` to the buckets and route its ``RESPONSES_SCHEMA`` rows back to the source blocks."""

        def relay_responses(requests: pa.Table, received: pa.Table) -> pa.Table:
            return self.answer(
                requests, self.answered(received)[self.gather(requests).key_nos]
            )

        *relay_hops, last_hop = self._hops(entries)
        responses = respond(last_hop.groupBy("bucket"))
        for hop in reversed(range(len(relay_hops))):
            responses = (
                self._relays(relay_hops[hop], hop)
                .cogroup(responses.groupBy("block"))
                .applyInArrow(relay_responses, RESPONSES_SCHEMA)
            )
        return responses
