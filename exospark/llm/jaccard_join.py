"""Near-duplicate clustering using a Jaccard similarity self-join on documents' word shingles.

``chosen_path`` assigns the distinct texts to leaves. Small leaves are brute-forced on sketches, and the candidates
are verified on their full shingle sets. A pair appears in many leaves but is never materialised as a row: every text
has a ``home`` bucket, usually shared with its near duplicates, and a pair is verified once, in a bounded-size tile
between its two home buckets. In an oversized bucket, the texts close to its consensus shingle set are all linked by
the triangle inequality, without pairwise comparisons.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exospark.functions.arrays import (
    Ragged,
    slice_batches,
    places,
    prefix_sums,
    matrix_to_strings,
)
from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.llm.blocks import slice_batches_by_bytes, unpack_binary
from exospark.llm.chosen_path import (
    N_TOKENS,
    ChosenPathConfig,
    binomial,
    assign_leaves,
    pack_tokens,
)
from exospark.llm.components import connected_components
from exospark.llm.corpus import prepare_texts
from exospark.llm.hashing import WordHashes, run_start_mask, mix64
from exospark.llm.scratch import ScratchDirectory, settle, broadcast_if_small
from exospark.runtime import default_task_count

_SKETCH_BITS = 4
_SIGNATURE_BATCH_BYTES = 512 << 10
_COLUMN_BATCH_SIZE = 2048

# Target number of texts per tile side; a side holds fewer if it reaches the shingle target first.
_TEXTS_PER_TILE_SIDE = 256
_SHINGLES_PER_TILE_SIDE = 1 << 18
_CONSENSUS_SAMPLE_SIZE = 24


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the count per text. A text shorter than ``n_words`` forms a single shingle."""
    words = WordHashes(texts)
    *_, ngram_hashes = words.ngrams(n_words)
    n_skipped = np.clip(words.counts - 1, 0, n_words - 1)
    return (
        ngram_hashes[places(words.counts) >= np.repeat(n_skipped, words.counts)],
        words.counts - n_skipped,
    )


def _compute_minhash_signatures(texts: DataFrame, n_words: int, seed: int) -> DataFrame:
    """Compute a content ``digest``, MinHash ``tokens`` and a b-bit MinHash ``sketch`` for each text with words."""
    multipliers = mix64(np.arange(N_TOKENS) + seed * N_TOKENS) | np.uint64(1)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, _SIGNATURE_BATCH_BYTES):
            shingles, counts = _hash_shingles(batch["text"], n_words)
            if not len(shingles):
                continue
            offsets = prefix_sums(counts[counts > 0])
            min_hashes = np.stack(
                [
                    np.minimum.reduceat(shingles * multiplier, offsets[:-1])
                    for multiplier in multipliers
                ],
                axis=1,
            )
            tokens = mix64(min_hashes).astype("<u4")
            sketches = np.hstack(
                [np.packbits(tokens >> bit & 1, axis=1) for bit in range(_SKETCH_BITS)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].filter(counts > 0),
                    "digest": [
                        blake2b(shingles[start:end], digest_size=16).digest()
                        for start, end in pairwise(offsets)
                    ],
                    "n_shingles": np.diff(offsets),
                    "tokens": matrix_to_strings(pack_tokens(tokens), pa.binary()),
                    "sketch": matrix_to_strings(sketches, pa.binary()),
                    "probe": sketches.view(np.int64)[:, 0].copy(),
                }
            )

    schema = "doc_id bigint, digest binary, n_shingles bigint, tokens binary, sketch binary, probe bigint"
    return texts.mapInArrow(compute_signatures, schema)


def _deduplicate_texts(
    texts: DataFrame, n_words: int, seed: int, scratch: ScratchDirectory
) -> tuple[DataFrame, ...]:
    """Return each document's ``digest``, each digest's minimum ``id`` and ``n_copies``, and those ids' signatures."""
    with ScratchDirectory(texts.sparkSession) as signature_scratch:
        signatures = signature_scratch.table(
            _compute_minhash_signatures(texts, n_words, seed)
        )
        digests = scratch.table(signatures.select("doc_id", "digest"))
        digest_counts = scratch.table(
            aggregate_by(digests, ["digest"], id="min(doc_id)", n_copies="count(*)")
        )
        deduplicated = signatures.join(
            broadcast_if_small(digest_counts.where("n_copies > 1")), "digest", "left"
        )
        deduplicated = with_sql_columns(
            deduplicated.where("id IS NULL OR id = doc_id"),
            id="doc_id",
            n_copies="nvl(n_copies, 1)",
        )
        return (
            digests,
            digest_counts,
            scratch.table(deduplicated.drop("doc_id", "digest")),
        )


def _find_sketch_candidates(
    small_leaf_members: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return ``id``, ``home``, ``other`` for each home bucket in which a member of a small leaf has a sketch match."""
    match_probability = config.threshold + (1 - config.threshold) / 2**_SKETCH_BITS
    max_mismatches = N_TOKENS - int(
        np.searchsorted(np.cumsum(binomial(match_probability)), config.allowed_miss)
    )

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            homes, ids, sketches = batch["members"].flatten().flatten()
            ids, homes = ids.to_numpy(), homes.to_numpy()
            bit_planes = (
                Ragged(sketches)
                .values.view(np.uint64)
                .reshape(len(ids), _SKETCH_BITS, -1)
                .T.copy()
            )
            member_indices, other_indices = [], []
            for start, end in pairwise(
                prefix_sums(batch["members"].value_lengths().to_numpy()).tolist()
            ):
                leaf = bit_planes[:, :, start:end]
                mismatches = np.bitwise_count(
                    np.bitwise_or.reduce(leaf[..., None] ^ leaf[..., None, :], axis=1)
                )
                is_candidate = mismatches.sum(axis=0, dtype=np.uint8) <= max_mismatches
                np.fill_diagonal(is_candidate, False)
                home_starts = np.flatnonzero(run_start_mask(homes[start:end]))
                member_idx, home_idx = np.nonzero(
                    np.logical_or.reduceat(is_candidate, home_starts, axis=1)
                )
                member_indices.append(start + member_idx)
                other_indices.append(start + home_starts[home_idx])
            member_indices = np.concatenate(member_indices)
            other_indices = np.concatenate(other_indices)
            yield pa.record_batch(
                {
                    "id": ids[member_indices],
                    "home": homes[member_indices],
                    "other": homes[other_indices],
                }
            )

    by_leaf = aggregate_by(
        small_leaf_members,
        ["leaf"],
        members="sort_array(collect_list((home, id, sketch)))",
    )
    return by_leaf.mapInArrow(compare_sketches, "id bigint, home bigint, other bigint")


def _find_candidates(
    signatures: DataFrame, config: ChosenPathConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return one ``id``, ``home``, ``other`` row per text and home bucket that may contain its near duplicates."""
    members = with_sql_columns(
        assign_leaves(signatures, config, scratch), small=f"size <= {config.leaf_size}"
    )
    texts = aggregate_by(
        members,
        ["id"],
        home="coalesce(min(first) FILTER (WHERE NOT small), min(first))",
        small_leaves="collect_set(leaf) FILTER (WHERE small)",
        dense_leaves="collect_set(leaf) FILTER (WHERE NOT small)",
    )
    texts = scratch.table(texts.join(signatures.select("id", "sketch"), "id"))
    homes = texts.selectExpr("home", "explode(dense_leaves) AS leaf").distinct()
    home_pairs = scratch.table(
        homes.join(homes.withColumnRenamed("home", "other"), "leaf")
        .drop("leaf")
        .distinct()
    )
    dense_candidates = (
        texts.where("size(dense_leaves) > 0")
        .join(home_pairs, "home")
        .select("id", "home", "other")
    )
    return (
        _find_sketch_candidates(
            with_sql_columns(texts, leaf="explode(small_leaves)"), config
        )
        .union(dense_candidates)
        .distinct()
    )


def _n_tile_sides_expr() -> str:
    return f"ceil(sum(1 / {_TEXTS_PER_TILE_SIDE} + least(n_shingles / {_SHINGLES_PER_TILE_SIDE}, 1)))"


def _with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each id to its text, broadcasting ``df`` when it is small to avoid shuffling the texts."""
    return texts.withColumnRenamed("doc_id", "id").join(broadcast_if_small(df), "id")


def _find_core_members(
    members: DataFrame, homes: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``id``, ``home``, ``n_copies`` of members within half the maximum distance of their bucket's consensus.

    Jaccard distance is a metric, so any two of them are linked. This holds for any centre set, so the consensus (the
    shingles found in a majority of a small sample of members) only affects how many comparisons are saved.
    """
    min_similarity = (1 + threshold) / 2

    def get_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
        shingles, counts = _hash_shingles(rows["text"].combine_chunks(), n_words)
        return [
            np.unique(shingles[start:end])
            for start, end in pairwise(prefix_sums(counts))
        ]

    def compute_consensus(sample: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            np.concatenate(get_shingle_sets(sample)), return_counts=True
        )
        return pa.table(
            {
                "home": sample["home"][:1],
                "consensus": [shingles[2 * doc_freqs > len(sample)].tobytes()],
            }
        )

    def filter_core_members(side: pa.Table, consensus_rows: pa.Table) -> pa.Table:
        (consensus, _), shingle_sets = unpack_binary(
            consensus_rows["consensus"], "<u8"
        ), get_shingle_sets(side)
        overlaps = [
            len(np.intersect1d(shingles, consensus, assume_unique=True))
            for shingles in shingle_sets
        ]
        is_core = [
            n >= min_similarity * (len(shingles) + len(consensus) - n)
            for n, shingles in zip(overlaps, shingle_sets)
        ]
        return side.select(["id", "home", "n_copies"]).filter(
            pa.array(is_core, pa.bool_())
        )

    sample = members.where(f"pmod(xxhash64(id), n_texts) < {_CONSENSUS_SAMPLE_SIZE}")
    consensus_sets = (
        sample.groupBy("home")
        .applyInArrow(compute_consensus, "home bigint, consensus binary")
        .join(homes, "home")
    )
    sides = with_sql_columns(members, side="pmod(xxhash64(id), n_sides)").groupBy(
        "home", "side"
    )
    consensus_sets = with_sql_columns(
        consensus_sets, side="explode(sequence(0, n_sides - 1))"
    ).groupBy("home", "side")
    return sides.cogroup(consensus_sets).applyInArrow(
        filter_core_members, "id bigint, home bigint, n_copies bigint"
    )


def _assign_tiles(
    candidates: DataFrame, texts: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Join candidates to their texts and replicate each to every tile (``one``, ``two``) that it belongs to."""
    side_counts = scratch.table(
        aggregate_by(candidates, ["home", "other"], n_own=_n_tile_sides_expr())
    )
    opposite_counts = side_counts.selectExpr(
        "other AS home", "home AS other", "n_own AS n_facing"
    )
    replicated = with_sql_columns(
        _with_texts(candidates, texts).join(
            scratch.table(side_counts.join(opposite_counts, ["home", "other"])),
            ["home", "other"],
        ),
        own="(home, pmod(xxhash64(id), n_own) AS side)",
        facing="explode(transform(sequence(0, n_facing - 1), side -> (other AS home, side)))",
    )
    tiled = with_sql_columns(
        replicated, one="least(own, facing)", two="greatest(own, facing)"
    )
    return tiled.selectExpr(
        "one",
        "two",
        "own = one AS on_one",
        "own = two AS on_two",
        "id",
        "n_copies",
        "text",
    )


def _count_shared_shingles(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts, as the incidence matrix times its transpose."""
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(counts)), counts)[order]
    is_run_start = run_start_mask(shingles[order])
    is_singleton = is_run_start & np.append(is_run_start[1:], True)
    overlaps = np.diag(np.bincount(rows[is_singleton], minlength=len(counts)))
    rows = rows[~is_singleton]
    columns = np.cumsum(is_run_start[~is_singleton]) - 1
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _COLUMN_BATCH_SIZE)), len(columns)]
    ):
        incidence = np.zeros(
            (len(counts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _verify_tile(tile: pa.Table, n_words: int, threshold: Fraction) -> pa.Table:
    """For each text linked in this tile, return its linked document count and the minimum id in its component."""
    tile = tile.sort_by("id")
    ids, n_copies, on_one, on_two = (
        tile[name].to_numpy() for name in ("id", "n_copies", "on_one", "on_two")
    )
    overlaps = _count_shared_shingles(
        *_hash_shingles(tile["text"].combine_chunks(), n_words)
    )
    union_sizes = overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
    is_cross_pair = on_one[:, None] & on_two
    adjacency = (
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    ) & (is_cross_pair | is_cross_pair.T)
    np.fill_diagonal(adjacency, False)

    roots = np.arange(len(ids))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return pa.table(
        {"id": ids, "n_links": adjacency @ n_copies, "root": ids[roots]}
    ).filter(adjacency.any(axis=1))


def _find_links(
    candidates: DataFrame,
    texts: DataFrame,
    n_words: int,
    threshold: Fraction,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return ``id``, ``n_links``, ``root``: partial link counts per text, and edges that connect all linked texts."""
    same_home = candidates.where("home = other")
    large_homes = aggregate_by(
        same_home, ["home"], n_texts="count(*)", n_sides=_n_tile_sides_expr()
    ).where(f"n_texts > {_TEXTS_PER_TILE_SIDE}")
    core_links = []
    if not (large_homes := scratch.table(large_homes)).isEmpty():
        members = _with_texts(scratch.table(same_home.join(large_homes, "home")), texts)
        core_members = scratch.table(
            _find_core_members(members, large_homes, n_words, threshold)
        )
        core_totals = scratch.table(
            aggregate_by(core_members, ["home"], total="sum(n_copies)", root="min(id)")
        )
        core_links = [
            core_members.join(core_totals, "home").selectExpr(
                "id", "total - n_copies AS n_links", "root"
            )
        ]
        # Split each core into its own home bucket, which is compared with other buckets but not with itself.
        split_candidates = with_sql_columns(
            candidates.join(
                core_members.selectExpr("id", "true AS in_core"), "id", "left"
            ),
            home="(home AS id, in_core IS NOT NULL AS core)",
            other="explode(array((other AS id, false AS core), (other AS id, true AS core)))",
        )
        candidates = scratch.table(
            split_candidates.where("NOT (home.core AND home = other)")
        )
    tiles = _assign_tiles(candidates, texts, scratch).repartition(
        default_task_count(texts.sparkSession), "one", "two"
    )
    verified_links = tiles.groupBy("one", "two").applyInArrow(
        lambda tile: _verify_tile(tile, n_words, threshold),
        "id bigint, n_links bigint, root bigint",
    )
    return scratch.table(reduce(DataFrame.union, core_links, verified_links))


def find_near_duplicates(
    docs: DataFrame, n_words: int = 5, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose sets of ``n_words``-shingles meet the configured Jaccard threshold.

    Text is lowercased and split on ASCII whitespace. Returns, for every document, ``doc_id``, ``class_id`` (the
    minimum id in its connected component) and ``n_links`` (the number of other documents linked to it, including exact
    duplicates). There are no false positives, and the threshold is inclusive. Exact duplicates cost as much as one
    text, and the cost of slight variants is linear in their number. Only texts near the threshold are compared
    pairwise with all similar texts, and that work is distributed across many tasks.

    A text shorter than a shingle is linked only to its exact duplicates. A null or wordless text forms a singleton
    cluster. Rows with a null id are dropped, and rows with the same id count once.
    """
    spark = docs.sparkSession
    texts = prepare_texts(docs).withColumn("text", F.lower("text"))
    threshold = Fraction(config.threshold).limit_denominator(10**6)
    with ScratchDirectory(spark) as scratch:
        digests, digest_counts, signatures = _deduplicate_texts(
            texts, n_words, config.seed, scratch
        )
        candidates = _find_candidates(signatures, config, scratch).join(
            signatures.select("id", "n_copies", "n_shingles"), "id"
        )
        links = _find_links(
            scratch.table(candidates), texts, n_words, threshold, scratch
        )

        components = connected_components(links, "id", "root").withColumnRenamed(
            "node", "id"
        )
        degrees = aggregate_by(links, ["id"], n_links="sum(n_links)")
        by_digest = digest_counts.join(degrees, "id", "left").join(
            components, "id", "left"
        )
        by_doc = digests.join(by_digest, "digest")
        return settle(
            texts.join(by_doc, "doc_id", "left").selectExpr(
                "doc_id",
                "coalesce(component, id, doc_id) AS class_id",
                "coalesce(n_copies - 1, 0) + coalesce(n_links, 0) AS n_links",
            )
        )
