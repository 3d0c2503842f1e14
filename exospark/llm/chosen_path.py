"""Recursive bucketing for the chosen-path similarity join (Christiani, Pagh and Sivertsen 2018).

Each set is represented by ``N_TOKENS`` MinHash tokens. Two sets match on a given token with probability equal to their
Jaccard similarity. A run buckets all sets by one token, then recursively splits oversized buckets on an average of
1/threshold newly sampled tokens. A similar pair therefore keeps one common path in expectation, while less similar
pairs are pruned. A bucket becomes a leaf once it is small, or too dense for splitting to reduce its size.

Only buckets too large for one task are split with a shuffle. The rest finish their recursion within a task. Deep
recursion misses more pairs, so it is repeated within the task instead of adding runs over all sets.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.arrays import Ragged
from exospark.functions.expressions import with_sql_columns, double, aggregate_by
from exospark.llm.hashing import run_start_mask
from exospark.llm.scratch import ScratchDirectory, broadcast_if_small
from exospark.runtime import default_task_count

N_TOKENS = 128

# Maximum number of members sampled to estimate a bucket's density.
_MEMBER_SAMPLE_SIZE = 48
# A bucket is dense if its members' mean similarity is at least this fraction of the similarity threshold.
_DENSITY_THRESHOLD = 0.8
# Size the run count for this many levels beyond the shuffled ones; otherwise tasks would need many repeats.
_EXTRA_LEVELS = 3
# After this many splits within a task, any bucket becomes a leaf. This bounds the repeats without reducing recall.
_TASK_LEVELS = 20

_LEAF_COLUMNS = ("leaf", "size", "first", "id")


@dataclass(frozen=True)
class ChosenPathConfig:
    """Settings for the chosen-path similarity join.

    A pair with similarity ``threshold`` is found with probability at least ``recall``; more similar pairs are missed
    far less often. A single task processes a bucket of up to ``task_size`` members, at under 300 bytes per member.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 256
    seed: int = 0
    task_size: int = 1 << 16

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )

    @property
    def allowed_miss(self) -> float:
        """The false negative rate allowed for the recursion. The sketch filter in the leaves has the same budget."""
        return (1 - self.recall) / 2

    def miss_probability(
        self, n_runs: int, depth: int, n_repeats: int = 1, level: int = 1
    ) -> float:
        """Return the probability that a pair at the threshold shares no leaf if every path is split ``depth`` times.

        The recursion below a bucket at depth ``level`` runs ``n_repeats`` times.
        """
        match_rate = np.arange(N_TOKENS + 1) / N_TOKENS
        min_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_miss = 1 - match_rate
        for n_splits in reversed(range(1, depth)):
            p_subtree_miss = p_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_miss
            )
            p_miss = 1 - match_rate * (
                1 - p_subtree_miss ** (n_repeats if n_splits == level else 1)
            )
        return float(binomial(self.threshold) @ p_miss**n_runs)

    def runs_for(self, depth: int) -> int:
        """Return the minimum number of runs needed to reach the target recall with trees of this depth."""
        for n_runs in range(1, 100 * N_TOKENS):
            if self.miss_probability(n_runs, depth) <= self.allowed_miss:
                return n_runs
        raise ValueError(
            f"{N_TOKENS} tokens can't reach a recall of {self.recall} at {self.threshold}."
        )


def binomial(probability: float) -> np.ndarray:
    """Return the binomial PMF for 0 to ``N_TOKENS`` matching tokens."""
    counts = range(N_TOKENS + 1)
    return np.array(
        [
            comb(N_TOKENS, n) * probability**n * (1 - probability) ** (N_TOKENS - n)
            for n in counts
        ]
    )


def pack_tokens(tokens: np.ndarray) -> np.ndarray:
    """Pack rows of 32-bit tokens for ``assign_leaves``: low halves (sufficient within a task), then high halves."""
    return np.hstack([tokens, tokens >> 16]).astype("<u2").view(np.uint8)


def _split_buckets(members: DataFrame, branches_expr: str) -> DataFrame:
    """Assign each member to one child bucket per branch, keyed by the member's token for that branch."""
    branched = with_sql_columns(members, branch=f"explode({branches_expr})")
    branched = with_sql_columns(
        branched, at=f"2 * int(pmod(xxhash64(bucket, branch), {N_TOKENS})) + 1"
    )
    token_expr = f"substring(tokens, at, 2), substring(tokens, at + {2 * N_TOKENS}, 2)"
    return branched.selectExpr(
        "id", "probe", f"xxhash64(bucket, branch, {token_expr}) AS bucket"
    )


def _summarize_buckets(paths: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return the ``size``, ``first`` id, membership hash (``leaf``) and ``split`` flag of each non-singleton bucket.

    Density is estimated from the one-bit sketches (``probe``) of sampled members and affects only performance.
    """
    sampled = paths.where(
        f"pmod(xxhash64(id), {config.leaf_size}) < {_MEMBER_SAMPLE_SIZE}"
    )
    strata = with_sql_columns(
        sampled, stratum=f"pmod(xxhash64(id, bucket), {_MEMBER_SAMPLE_SIZE})"
    )
    strata = aggregate_by(
        strata, ["bucket", "stratum"], probe="min_by(probe, xxhash64(bucket, id))"
    )
    sketches = aggregate_by(
        strata, ["bucket"], probes="sort_array(collect_list((stratum, probe))).probe"
    )
    distances_expr = "transform(slice(probes, 2, size(probes)), (probe, i) -> bit_count(probe ^ probes[i]))"
    similarity_expr = f"1 - aggregate({distances_expr}, 0, (sum, each) -> sum + each) / (32 * (size(probes) - 1))"
    densities = sketches.where("size(probes) > 1").selectExpr(
        "bucket", f"{similarity_expr} AS similarity"
    )

    sizes = aggregate_by(
        paths,
        ["bucket"],
        size="count(*)",
        first="min(id)",
        leaf="bit_xor(xxhash64(id))",
    )
    should_split = f"size > {config.leaf_size} AND nvl(similarity, 1) < {double(_DENSITY_THRESHOLD * config.threshold)}"
    return with_sql_columns(
        sizes.where("size > 1").join(densities, "bucket", "left"), split=should_split
    ).drop("similarity")


def _split_bucket_locally(
    bucket: pa.Table, level: int, n_runs: int, config: ChosenPathConfig
) -> pa.Table:
    """Split a bucket into leaves within one task, using the rules of ``_split_buckets`` and ``_summarize_buckets``.

    The recursion repeats until ``n_runs`` runs with the same depth and repeat count would reach the target recall.
    By Holder's inequality, any mix of runs that each meet this condition also reaches it.
    """
    bucket = bucket.sort_by("id")
    ids, id_hashes, sketches = (
        bucket[name].to_numpy() for name in ("id", "name", "probe")
    )
    tokens = (
        Ragged(bucket["tokens"].combine_chunks())
        .values.view("<u2")
        .reshape(len(ids), N_TOKENS)
    )
    rng = np.random.default_rng(bucket["bucket"][0].as_py() % 2**64)

    def is_dense(rows: np.ndarray) -> bool:
        sampled = sketches[
            rng.choice(rows, min(len(rows), _MEMBER_SAMPLE_SIZE), replace=False)
        ].view(np.uint64)
        return (
            1 - np.bitwise_count(sampled[1:] ^ sampled[:-1]).mean() / 32
            >= _DENSITY_THRESHOLD * config.threshold
        )

    to_split = []
    leaf_chunks = []
    max_depth = level + 1
    n_repeats = 0
    while (
        to_split
        or config.miss_probability(n_runs, max_depth, n_repeats, level)
        > config.allowed_miss
    ):
        if not to_split:
            to_split = [(np.arange(len(ids)), level + 1)]
            n_repeats = n_repeats + 1
        rows, depth = to_split.pop()
        max_depth = max(max_depth, depth)
        for token_index in rng.integers(
            N_TOKENS, size=int(1 / config.threshold + rng.random())
        ):
            sorted_rows = rows[np.argsort(tokens[rows, token_index], kind="stable")]
            starts = np.flatnonzero(run_start_mask(tokens[sorted_rows, token_index]))
            sizes = np.diff(starts, append=len(rows))
            is_leaf = sizes > 1
            for i in (
                np.flatnonzero(sizes > config.leaf_size)
                if depth < level + _TASK_LEVELS
                else ()
            ):
                if not is_dense(child := sorted_rows[starts[i] : starts[i] + sizes[i]]):
                    to_split.append((child, depth + 1))
                    is_leaf[i] = False
            children = np.array(
                [
                    np.bitwise_xor.reduceat(id_hashes[sorted_rows], starts),
                    sizes,
                    ids[sorted_rows[starts]],
                ]
            )
            member_ids = ids[sorted_rows[np.repeat(is_leaf, sizes)]]
            leaf_chunks.append(
                np.vstack([np.repeat(children, sizes * is_leaf, axis=1), member_ids])
            )
    return pa.table(dict(zip(_LEAF_COLUMNS, np.hstack(leaf_chunks))))


def _build_trees(
    sets: DataFrame, runs: range, config: ChosenPathConfig, scratch: ScratchDirectory
) -> tuple[list[DataFrame], int]:
    """Build trees for several runs at once. Return their leaves and the total run count the target recall requires."""
    paths = _split_buckets(
        with_sql_columns(sets, bucket=f"{config.seed}L"),
        f"sequence({runs[0]}, {runs[-1]})",
    )
    leaf_dfs = []
    branches_expr = f"sequence(1, int({double(1 / config.threshold)} + pmod(xxhash64(bucket), 1000000) / 1000000))"
    needs_local_split = f"split AND size <= {config.task_size}"
    needs_shuffle = f"split AND size > {config.task_size}"
    schema = ", ".join(f"{name} bigint" for name in _LEAF_COLUMNS)

    def join_sets(members: DataFrame) -> DataFrame:
        buckets_by_id = scratch.table(
            aggregate_by(members, ["id"], buckets="collect_list(bucket)")
        )
        return with_sql_columns(
            sets.join(broadcast_if_small(buckets_by_id), "id"),
            bucket="explode(buckets)",
        )

    for level in count(1):
        n_runs = max(runs.stop, config.runs_for(level + _EXTRA_LEVELS))
        buckets = scratch.table(_summarize_buckets(paths, config))
        members = scratch.table(
            paths.drop("probe").join(broadcast_if_small(buckets), "bucket")
        )
        leaf_dfs.append(members.where("NOT split"))
        n_local, n_oversized = buckets.selectExpr(
            f"count_if({needs_local_split})", f"count_if({needs_shuffle})"
        ).first()
        if n_local:
            local_members = join_sets(members.where(needs_local_split)).selectExpr(
                "bucket",
                "id",
                "xxhash64(id) AS name",
                "probe",
                f"substring(tokens, 1, {2 * N_TOKENS}) AS tokens",
            )
            grouped = local_members.repartition(
                default_task_count(sets.sparkSession), "bucket"
            ).groupBy("bucket")
            leaf_dfs.append(
                scratch.table(
                    grouped.applyInArrow(
                        lambda bucket: _split_bucket_locally(
                            bucket, level, n_runs, config
                        ),
                        schema,
                    )
                )
            )
        if not n_oversized:
            return [df.select(*_LEAF_COLUMNS) for df in leaf_dfs], n_runs
        paths = _split_buckets(join_sets(members.where(needs_shuffle)), branches_expr)


def assign_leaves(
    sets: DataFrame, config: ChosenPathConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Assign sets (``id``, ``tokens``, ``probe``) to leaf buckets.

    Returns ``leaf``, its ``size`` and ``first`` id, and each member's ``id``. Runs are added until the target recall is
    reached at the actual tree depth. Leaves with the same members have the same ``leaf`` hash.
    """
    leaf_dfs = []
    n_runs = 0
    required_runs = config.runs_for(1 + _EXTRA_LEVELS)
    while n_runs < required_runs:
        (new_leaf_dfs, required_runs), n_runs = (
            _build_trees(sets, range(n_runs, required_runs), config, scratch),
            required_runs,
        )
        leaf_dfs += new_leaf_dfs
    return reduce(DataFrame.union, leaf_dfs)
