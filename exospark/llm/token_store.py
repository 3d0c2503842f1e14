"""Token ids in flat binary shards, with a perfect-hash index for constant-time document lookup.

A store is a directory containing:

* ``shard-N.ids``: raw little-endian unsigned token ids. Documents are sorted by ascending id within and across shards.
* ``index-N.hash`` and ``index-N.slots``: the ``PerfectHash`` of index partition N, and a ``SLOT_DTYPE`` record per key.
* ``manifest.json``: the token id width, index partition count and document count. It is written last.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from exospark.functions.arrays import prefix_sums
from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.llm.blocks import pack_binary, slice_by_size
from exospark.llm.corpus import prepare_texts, total
from exospark.llm.hashing import hash_to_bucket, run_start_mask, mix64
from exospark.llm.perfect_hash import PerfectHash
from exospark.llm.scratch import ScratchDirectory
from exospark.llm.tokenizing import Encoder
from exospark.operators.ordering import sort_by_range
from exospark.runtime import broadcast_object, prepare_lookup, default_task_count
from exospark.sources.files import (
    exists,
    resolve_filesystem,
    qualify_path,
    read_metadata_file,
    replacing,
    write_note,
)

# ``offset`` is the token offset within the shard; ``start`` is the token offset within the whole store.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
    ]
)

_LOCATION_FIELDS = SLOT_DTYPE.names[1:]
_MANIFEST_FILE = "manifest.json"
_IDS_PER_READ = 1 << 19


def _compute_fingerprints(doc_ids: pa.Array | list[int]) -> np.ndarray:
    """Hash document ids to 64-bit fingerprints. The hash is bijective, so lookups have no false positives."""
    return mix64(np.asarray(doc_ids, np.int64))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store, holding its directory and manifest fields."""

    folder: str
    id_bytes: int
    n_parts: int
    n_documents: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open a store completed by ``write_token_store``."""
        folder = qualify_path(spark, folder)
        if (manifest := read_metadata_file(f"{folder}/{_MANIFEST_FILE}")) is None:
            raise FileNotFoundError(f"{folder} holds no finished token store.")
        return cls(folder, **json.loads(manifest))

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07d}.ids"

    def index_file(self, partition_id: int, extension: str) -> str:
        return f"{self.folder}/index-{partition_id:07d}.{extension}"

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add a ``part`` column with the index partition of each ``doc_id``."""

        def add_partition_id(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "part",
                    pa.array(
                        hash_to_bucket(
                            _compute_fingerprints(batch["doc_id"]), self.n_parts
                        )
                    ),
                )

        return df.mapInArrow(add_partition_id, f"{df.schema.toDDL()}, part int")

    def _find(
        self, partition_id: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints in one index partition and return the indices and slots of those found.

        Only the byte range spanning the candidate slots is read from the slots file.
        """
        slot_indices = np.full(len(fingerprints), -1)
        if exists(self.index_file(partition_id, "hash")):
            with _open(self.index_file(partition_id, "hash")) as file:
                slot_indices = PerfectHash.from_bytes(file.read()).slots(fingerprints)
        candidates = np.flatnonzero(slot_indices >= 0)
        if not len(candidates):
            return candidates, np.empty(0, SLOT_DTYPE)
        start = int(slot_indices[candidates].min())
        end = int(slot_indices.max()) + 1
        with _open(self.index_file(partition_id, "slots")) as file:
            span = np.frombuffer(
                file.read_at(
                    (end - start) * SLOT_DTYPE.itemsize, start * SLOT_DTYPE.itemsize
                ),
                SLOT_DTYPE,
            )
        slots = span[slot_indices[candidates] - start]
        is_match = slots["fingerprint"] == fingerprints[candidates]
        return candidates[is_match], slots[is_match]

    def _read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        with _open(self.shard_file(shard)) as file:
            data = file.read_at(
                int(n_tokens) * self.id_bytes, int(offset) * self.id_bytes
            )
        return np.frombuffer(data, f"<u{self.id_bytes}", n_tokens).astype("<u4")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return one document's token ids, or None if it is not in the store.

        Runs no Spark job and needs three reads, whose sizes do not grow with the store.
        """
        fingerprint = _compute_fingerprints([doc_id])
        _, slots = self._find(hash_to_bucket(fingerprint, self.n_parts)[0], fingerprint)
        return (
            self._read_ids(slots["shard"][0], slots["offset"][0], slots["n_tokens"][0])
            if len(slots)
            else None
        )

    def places(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``shard``, ``n_tokens``, ``offset`` and ``start`` for each distinct ``doc_id`` found."""

        def lookup_partition(key: tuple, requested: pa.Table) -> pa.Table:
            found_indices, slots = self._find(
                key[0].as_py(), _compute_fingerprints(requested["doc_id"])
            )
            fields = {name: slots[name].astype(np.int64) for name in _LOCATION_FIELDS}
            return pa.table(
                {"doc_id": requested["doc_id"].take(found_indices), **fields}
            )

        keys_df = (
            keys_df.selectExpr("bigint(doc_id) AS doc_id")
            .where("doc_id IS NOT NULL")
            .distinct()
        )
        schema = ", ".join(f"`{name}` bigint" for name in ("doc_id", *_LOCATION_FIELDS))
        return (
            self.with_part(keys_df)
            .groupBy("part")
            .applyInArrow(lookup_partition, schema)
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the ``places`` columns plus each document's ``ids``, packed as little-endian 32-bit integers.

        Reads of adjacent documents are coalesced.
        """

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[span]
                for batch in batches
                for span in slice_by_size(batch["n_tokens"].to_numpy(), _IDS_PER_READ)
            ):
                shards, offsets = rows["shard"].to_numpy(), rows["offset"].to_numpy()
                bounds = prefix_sums(rows["n_tokens"].to_numpy())
                runs = pairwise(
                    [
                        *np.flatnonzero(run_start_mask(shards, offsets - bounds[:-1])),
                        len(rows),
                    ]
                )
                ids = [
                    self._read_ids(
                        shards[start], offsets[start], bounds[end] - bounds[start]
                    )
                    for start, end in runs
                ]
                yield rows.append_column(
                    "ids", pack_binary(np.concatenate(ids), bounds)
                )

        locations_df = (
            self.places(keys_df)
            .repartition(default_task_count(keys_df.sparkSession), "shard")
            .sortWithinPartitions("start")
        )
        return locations_df.mapInArrow(
            read_batches, f"{locations_df.schema.toDDL()}, ids binary"
        )


def _write_shards(
    store: TokenStore, texts_df: DataFrame, encoder: Encoder, n_shards: int
) -> DataFrame:
    broadcast_encoder = broadcast_object(texts_df.sparkSession, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, encoded in groupby(
            broadcast_encoder.value.encode(batches),
            key=lambda chunk: chunk[0]["shard"][0].as_py(),
        ):
            with replacing(store.shard_file(shard)) as file:
                for rows, ids, offsets in encoded:
                    columns = {
                        "n_tokens": np.diff(offsets),
                        "offset": offsets[:-1] + file.tell() // store.id_bytes,
                    }
                    file.write(ids.astype(f"<u{store.id_bytes}").tobytes())
                    yield pa.record_batch(
                        {"doc_id": rows["doc_id"], "shard": rows["shard"], **columns}
                    )

    sharded_df = with_sql_columns(
        sort_by_range(texts_df, ["doc_id"], n_shards), shard="spark_partition_id()"
    )
    return sharded_df.mapInArrow(
        write_partition, "doc_id bigint, shard int, n_tokens bigint, `offset` bigint"
    )


def _write_index(store: TokenStore, locations_df: DataFrame) -> DataFrame:
    def write_partition(key: tuple, rows: pa.Table) -> pa.Table:
        fingerprints = _compute_fingerprints(rows["doc_id"])
        perfect_hash = PerfectHash.build(fingerprints)
        slots = np.empty(len(rows), SLOT_DTYPE)
        fields = [fingerprints, *(rows[name].to_numpy() for name in _LOCATION_FIELDS)]
        slots[perfect_hash.slots(fingerprints)] = np.rec.fromarrays(fields, SLOT_DTYPE)
        for extension, data in (
            ("slots", slots.tobytes()),
            ("hash", perfect_hash.to_bytes()),
        ):
            with replacing(store.index_file(key[0].as_py(), extension)) as file:
                file.write(data)
        return pa.table({"n_keys": [len(rows)]})

    shard_sizes_df = aggregate_by(locations_df, ["shard"], size="sum(n_tokens)")
    shard_starts_df = prepare_lookup(
        shard_sizes_df.selectExpr(
            "shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start"
        )
    )
    locations_df = with_sql_columns(
        locations_df.join(shard_starts_df, "shard"), start="shard_start + `offset`"
    )
    return (
        store.with_part(locations_df)
        .groupBy("part")
        .applyInArrow(write_partition, "n_keys bigint")
    )


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    encoder: Encoder,
    shard_bytes: int = 32 << 20,
    part_keys: int = 1 << 16,
) -> TokenStore:
    """Tokenize documents (``doc_id``, ``text``) into a new store in a directory shared by all executors.

    Each shard holds the token ids for about ``shard_bytes`` of text, and each index partition covers about
    ``part_keys`` documents. Every file is written by a single task under a temporary name, and task retries are
    idempotent. An incomplete store can be rewritten; a completed one is never overwritten.

    A null or empty text is encoded as just the end id. Rows with a null ``doc_id`` are dropped and the rest are
    deduplicated by ``doc_id``. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    texts_df = prepare_texts(docs_df)
    folder = qualify_path(spark, folder)
    if exists(f"{folder}/{_MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds a token store.")
    n_documents, n_bytes = texts_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text) + 1), 0)"
    ).first()
    store = TokenStore(
        folder,
        2 if encoder.largest_id() < 1 << 16 else 4,
        n_documents // part_keys + 1,
        n_documents,
    )
    n_shards = max(n_bytes // shard_bytes + 1, spark.sparkContext.defaultParallelism)
    with ScratchDirectory(spark) as scratch:
        locations_df = scratch.table(_write_shards(store, texts_df, encoder, n_shards))
        if total(_write_index(store, locations_df), "n_keys") != n_documents:
            raise RuntimeError("The documents changed while they were being written.")
    write_note(
        f"{folder}/{_MANIFEST_FILE}",
        json.dumps({k: v for k, v in asdict(store).items() if k != "folder"}),
    )
    return store
