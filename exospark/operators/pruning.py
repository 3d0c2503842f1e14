"""LD-prune variants to a nearly independent set by variance inflation factor (VIF) in sliding windows.

Each window depends on earlier removals, which would force a whole chromosome into one task. However, the only state
passed from one block of windows to the next is the keep mask of their overlapping variants. All blocks therefore run
speculatively in parallel, each estimating that boundary state from a short warm-up, and only the chains of blocks
after a wrong estimate are recomputed. Chains grow with every pass, so even a propagating error takes few passes.
The result is identical to a sequential scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.expressions import bins, with_sql_columns, aggregate_by
from exospark.functions.ordinal import COLLINEARITY_TOLERANCE
from exospark.operators.genotypes import (
    LOCUS,
    GenotypeSet,
    decode_dosages,
    mean_dosages,
    impute_mean_dosages,
)
from exospark.operators.ordering import number_loci
from exospark.runtime import materialize, default_task_count

_CHAIN_GROWTH_FACTOR = 4
_TIE_TOLERANCE = 1e-9
_EPSILON = 1e-12
_BLOCK_KEY = ["contig", "block"]
_BLOCK_RESULT_SCHEMA = "contig string, block bigint, assumed array<boolean>, alive array<boolean>, positions array<bigint>"


@dataclass(frozen=True)
class PruneSettings:
    """Settings for windows of ``window`` variants sliding by ``step``. Block sizes, in steps, only affect speed."""

    window: int = 50
    step: int = 5
    max_inflation: float = 2.0
    block_steps: int = 200
    run_up_steps: int = 30

    def __post_init__(self):
        if (
            not 1 <= self.step <= self.window <= self.block_size + self.step
            or self.max_inflation < 1
        ):
            raise ValueError(
                f"Need 1 <= step <= window, blocks as long as a window and max_inflation >= 1: {self}"
            )

    @property
    def block_size(self) -> int:
        return self.block_steps * self.step

    @property
    def shared(self) -> int:
        """The number of variants by which a block's last window overlaps the next block."""
        return self.window - self.step


def _find_independent_variants(correlation: np.ndarray) -> np.ndarray:
    """Return a mask of the variants that are neither constant nor a linear combination of earlier independent ones."""
    residual = correlation.copy()
    is_independent = np.zeros(len(correlation), bool)
    for index in range(len(residual)):
        column = residual[index, index:]
        is_independent[index] = column[0] >= COLLINEARITY_TOLERANCE
        if is_independent[index]:
            residual[index:, index:] -= column[:, None] * (column / column[0])
    return is_independent


def _variance_inflation_factors(correlation: np.ndarray) -> np.ndarray:
    try:
        return np.abs(np.linalg.inv(correlation).diagonal())
    except np.linalg.LinAlgError:
        return np.full(len(correlation), np.inf)


def _prune_window(normalized: np.ndarray, max_inflation: float) -> np.ndarray:
    """Return the row indices to keep from a window of centred, unit-norm dosages."""
    correlation = normalized @ normalized.T
    keep_indices = np.arange(len(normalized))
    vifs = _variance_inflation_factors(correlation)
    # A collinear variant has a VIF of at least 1 / COLLINEARITY_TOLERANCE, so most windows skip this step.
    if not vifs.max(initial=0) < 0.01 / COLLINEARITY_TOLERANCE:
        keep_indices = keep_indices[_find_independent_variants(correlation)]
        vifs = _variance_inflation_factors(correlation[keep_indices][:, keep_indices])
    while (highest_vif := vifs.max(initial=0)) > max_inflation * (1 + _EPSILON):
        keep_indices = np.delete(
            keep_indices, np.flatnonzero(vifs >= highest_vif * (1 - _TIE_TOLERANCE))[-1]
        )
        vifs = _variance_inflation_factors(correlation[keep_indices][:, keep_indices])
    return keep_indices


def _prune_sliding_windows(
    normalized: np.ndarray,
    keep_mask: np.ndarray,
    start: int,
    stop: int,
    settings: PruneSettings,
) -> None:
    """Prune the windows that begin in [start, stop), updating ``keep_mask`` in place."""
    for window_start in range(start, min(stop, len(normalized)), settings.step):
        candidates = window_start + np.flatnonzero(
            keep_mask[window_start : window_start + settings.window]
        )
        keep_mask[candidates] = False
        keep_mask[
            candidates[_prune_window(normalized[candidates], settings.max_inflation)]
        ] = True


def _prune_blocks(
    settings: PruneSettings, guessing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune each block, estimating its boundary state from the warm-up if ``guessing`` is set.

    Otherwise, use the block's ``handed_over`` state, falling back to the output of the preceding block.
    """
    boundary_mask = None
    for batch in batches:
        for block in batch.to_pylist():
            calls = decode_dosages(block["dosages"], len(block["positions"]))
            centred = impute_mean_dosages(calls) - mean_dosages(calls)
            normalized = centred / np.maximum(
                np.linalg.norm(centred, axis=1, keepdims=True), COLLINEARITY_TOLERANCE
            )
            keep_mask = np.ones(len(normalized), bool)
            block_start = block["run_up"]
            overlap = slice(block_start, block_start + settings.shared)
            if guessing:
                _prune_sliding_windows(normalized, keep_mask, 0, block_start, settings)
            else:
                keep_mask[overlap] = (
                    boundary_mask
                    if block["handed_over"] is None
                    else block["handed_over"]
                )
            assumed_mask = keep_mask[overlap].copy()
            _prune_sliding_windows(
                normalized,
                keep_mask,
                block_start,
                block_start + settings.block_size,
                settings,
            )
            boundary_mask = keep_mask[block_start + settings.block_size :]
            yield pa.record_batch(
                {
                    "contig": [block["contig"]],
                    "block": [block["block"]],
                    "assumed": [assumed_mask],
                    "alive": [keep_mask[block_start:]],
                    "positions": [block["positions"][block_start:]],
                }
            )


def _build_blocks(genotypes: GenotypeSet, settings: PruneSettings) -> DataFrame:
    """Group variants into one row per block, including its warm-up and its overlap with the next block."""
    block_size = settings.block_size
    warmup_size = settings.run_up_steps * settings.step
    block_ids = bins(
        f"locus_no - {settings.shared}",
        f"least(locus_no + {warmup_size + 1}, n_loci)",
        block_size,
    )
    exploded = number_loci(genotypes.variants.select(*LOCUS, "dosages")).selectExpr(
        "*", f"explode({block_ids}) AS block"
    )
    blocks = aggregate_by(
        exploded.repartition(default_task_count(exploded.sparkSession), *_BLOCK_KEY),
        _BLOCK_KEY,
        run_up=f"count_if(locus_no < block * {block_size})",
        members="sort_array(collect_list(struct(locus_no, pos, dosages)))",
    )
    return blocks.selectExpr(
        *_BLOCK_KEY,
        "run_up",
        "members.pos AS positions",
        "binary(array_join(members.dosages, '')) AS dosages",
    )


def _prune_speculatively(blocks: DataFrame, settings: PruneSettings) -> DataFrame:
    return blocks.mapInArrow(
        partial(_prune_blocks, settings, True), _BLOCK_RESULT_SCHEMA
    )


def _find_boundary_conflicts(results: DataFrame, settings: PruneSettings) -> DataFrame:
    """Return the blocks whose ``assumed`` boundary state differs from the previous block's output, ``handed_over``."""
    boundary_states = results.selectExpr(
        "contig",
        "block + 1 AS block",
        f"slice(alive, {settings.block_size + 1}, {settings.shared}) AS handed_over",
    )
    return boundary_states.join(
        results.select(*_BLOCK_KEY, "assumed"), _BLOCK_KEY
    ).where("assumed != handed_over")


def _resolve_boundary_conflicts(
    results: DataFrame,
    conflicts: DataFrame,
    blocks: DataFrame,
    chain_length: int,
    settings: PruneSettings,
) -> DataFrame:
    """Recompute each chain of ``chain_length`` blocks sequentially, from its first conflict to its end."""
    chain_id = f"block DIV {chain_length}"
    restarts = aggregate_by(
        with_sql_columns(conflicts, chain=chain_id),
        ["contig", "chain"],
        restart="min(struct(block, handed_over))",
    )
    stale_blocks = (
        with_sql_columns(blocks, chain=chain_id)
        .join(restarts, ["contig", "chain"])
        .where("block >= restart.block")
    )
    recomputed = (
        with_sql_columns(
            stale_blocks,
            handed_over="IF(block = restart.block, restart.handed_over, NULL)",
        )
        .repartition(default_task_count(blocks.sparkSession), "contig", "chain")
        .sortWithinPartitions(*_BLOCK_KEY)
        .mapInArrow(partial(_prune_blocks, settings, False), _BLOCK_RESULT_SCHEMA)
    )
    previous = with_sql_columns(results, chain=chain_id).join(
        restarts, ["contig", "chain"], "left"
    )
    return (
        previous.where("restart IS NULL OR block < restart.block")
        .select(*results.columns)
        .unionByName(recomputed)
    )


def _merge_block_results(results: DataFrame) -> DataFrame:
    """Mark a variant as kept only if every block that covers it kept it."""
    keep_flags = results.selectExpr(
        "contig", "inline(arrays_zip(positions, alive)) AS (pos, alive)"
    )
    return aggregate_by(keep_flags, LOCUS, kept="bool_and(alive)")


def ld_prune(
    genotypes: GenotypeSet, settings: PruneSettings = PruneSettings()
) -> DataFrame:
    """LD-prune materialized genotypes, returning a ``kept`` flag per (contig, pos). Missing dosages are mean-imputed.

    Each window first drops constant variants and those collinear with earlier ones. Then, while any variant's VIF,
    1 / (1 - R2) against all the others, exceeds the threshold, the highest is removed (the later variant on ties).
    """
    blocks = materialize(_build_blocks(genotypes, settings))
    results = materialize(_prune_speculatively(blocks, settings))
    chain_length = 1
    while not (conflicts := _find_boundary_conflicts(results, settings)).isEmpty():
        chain_length *= _CHAIN_GROWTH_FACTOR
        results = materialize(
            _resolve_boundary_conflicts(
                results, conflicts, blocks, chain_length, settings
            )
        )
    return _merge_block_results(results)


def ld_prune_single_pass(
    genotypes: GenotypeSet, settings: PruneSettings = PruneSettings()
) -> DataFrame:
    """Approximate ``ld_prune`` without resolving conflicts, which may drop a few extra variants at block boundaries.

    Every window still meets the threshold, because removing a variant never increases another's VIF.
    """
    return _merge_block_results(
        _prune_speculatively(_build_blocks(genotypes, settings), settings)
    )
