"""Ordinal quality classifier using cumulative-link regression (McCullagh 1980) on hashed text features.

All grades share one weight per feature and differ only in their ordered thresholds: P(grade > k) is the sigmoid of
the document's score minus threshold k. A single model therefore ranks documents consistently for every cut-off.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exospark.functions.arrays import Ragged, places, prefix_sums
from exospark.functions.expressions import aggregate_by
from exospark.llm.blocks import slice_batches_by_bytes, pack_binary, unpack_binary
from exospark.llm.corpus import prepare_texts
from exospark.llm.hashing import (
    ALPHANUMERIC,
    WordHashes,
    run_start_mask,
    lookup_sorted,
    mix64,
)
from exospark.llm.scratch import ScratchDirectory
from exospark.runtime import broadcast_object

FEATURE_BITS = 24

# Prefix lengths used as stems. A word's inflections and compounds share a prefix, and therefore its learned weight.
STEM_BYTES = (4, 6, 8)

_SYMBOLS = bytes(byte in b"#$%&*+<=>@[\\]^_`{|}~" for byte in range(256))
_STYLE_STEPS = 10
_BATCH_ROWS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch follow-the-regularized-leader (FTRL) training (McMahan et al. 2013).

    Training uses a uniform sample of the rated documents, capped at ``max_rows`` rows and ``max_entries`` total
    features to bound memory usage. ``l1`` is the L1 penalty per unit of weight, relative to the sample's total loss.
    """

    max_rows: int = 20_000
    max_entries: int = 6_000_000
    n_steps: int = 1500
    rate: float = 0.5
    l1: float = 4.0


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model: ascending ``grades``, ascending ``thresholds`` between them, and ``features`` with ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _pack_feature_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build keys with the row index in the high bits and the feature id in the low bits."""
    return rows << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).view(
        np.int64
    )


def _distinct_keys(*keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(np.concatenate(keys))
    return sorted_keys[run_start_mask(sorted_keys)]


def _duplicate_keys(*keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(np.concatenate(keys))
    return sorted_keys[~run_start_mask(sorted_keys)]


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of binary feature ids and each text's offsets into it.

    A text gets one feature per distinct word, per repeated stem (a single occurrence may be noise), and per threshold
    reached on four style metrics: shortness, symbols per word, consecutive duplicate words,
    and repeated trigrams.
    """
    words = WordHashes(texts, ALPHANUMERIC)
    text_bytes = Ragged(texts)
    rows, (*_, trigrams), n_words = (
        words.rows(),
        words.ngrams(3),
        np.maximum(words.counts, 1),
    )
    symbol_positions = np.flatnonzero(
        np.frombuffer(text_bytes.values.tobytes().translate(_SYMBOLS), bool)
    )
    n_trigrams = np.bincount(
        _distinct_keys(_pack_feature_keys(rows, trigrams)) >> FEATURE_BITS,
        minlength=len(texts),
    )
    style_metrics = np.stack(
        [
            1 - np.log2(n_words) / 8,
            np.diff(np.searchsorted(symbol_positions, text_bytes.offsets)) / n_words,
            np.bincount(rows[~run_start_mask(rows, words.hashes)], minlength=len(texts))
            / n_words,
            (words.counts - n_trigrams) / n_words,
        ]
    )
    metric, row, step = np.nonzero(
        style_metrics[..., None] * _STYLE_STEPS >= np.arange(1, _STYLE_STEPS + 1)
    )
    stems = _duplicate_keys(
        *(
            _pack_feature_keys(rows[long_words], hashes)
            for long_words, hashes in map(words.stems, STEM_BYTES)
        )
    )
    keys = _distinct_keys(
        _pack_feature_keys(rows, words.hashes),
        stems,
        _pack_feature_keys(row, mix64(metric * _STYLE_STEPS + step)),
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (keys & (1 << FEATURE_BITS) - 1).astype("<i4"), offsets


def likelihood_gradients(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the negative log-likelihood with respect to each row's score and each threshold."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[levels], bounds[levels + 1]
    gap_term = 1 / np.expm1(upper - lower)
    lower_grad = _sigmoid(lower - scores) + gap_term
    upper_grad = -_sigmoid(scores - upper) - gap_term
    bound_grad = np.bincount(levels, lower_grad, len(bounds)) + np.bincount(
        levels + 1, upper_grad, len(bounds)
    )
    return -lower_grad - upper_grad, bound_grad[1:-1]


def _fit(
    features: np.ndarray,
    offsets: np.ndarray,
    ratings: np.ndarray,
    config: TrainingConfig,
) -> OrdinalModel:
    grades, levels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    is_present = np.zeros(1 << FEATURE_BITS, bool)
    is_present[features] = True
    feature_ids = np.flatnonzero(is_present).astype(np.int32)
    if len(grades) == 1:
        return OrdinalModel(grades, np.empty(0), feature_ids[:0], np.empty(0))
    columns = np.searchsorted(feature_ids, features)

    # Parameterize the thresholds by the first threshold and the log of each gap, so updates preserve their order.
    cdf = np.cumsum(counts)[:-1] / len(levels)
    thresholds = np.log(cdf / (1 - cdf))
    params = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])
    param_sq_sums = np.ones(len(params))
    linear_terms = np.zeros(len(feature_ids))
    grad_sq_sums = np.ones(len(feature_ids))

    def compute_weights(idx: np.ndarray | slice, n_steps: int) -> np.ndarray:
        penalty = config.l1 * n_steps * _BATCH_ROWS / len(levels)
        return (
            -config.rate
            * (linear_terms[idx] - np.clip(linear_terms[idx], -penalty, penalty))
            / np.sqrt(grad_sq_sums[idx])
        )

    batches = np.resize(
        np.arange(len(levels)),
        (max(config.n_steps, -(-len(levels) // _BATCH_ROWS)), _BATCH_ROWS),
    )
    for step, batch in enumerate(batches):
        sizes = offsets[batch + 1] - offsets[batch]
        rows = np.repeat(np.arange(_BATCH_ROWS), sizes)
        active, inverse = np.unique(
            columns[offsets[batch][rows] + places(sizes)], return_inverse=True
        )
        weights = compute_weights(active, step)
        scores = np.bincount(rows, weights[inverse], _BATCH_ROWS)
        score_grad, threshold_grad = likelihood_gradients(
            scores, levels[batch], thresholds
        )

        weight_grad = np.bincount(inverse, score_grad[rows])
        new_sq_sums = grad_sq_sums[active] + weight_grad**2
        linear_terms[active] += (
            weight_grad
            - weights
            * (np.sqrt(new_sq_sums) - np.sqrt(grad_sq_sums[active]))
            / config.rate
        )
        grad_sq_sums[active] = new_sq_sums

        param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(params[1:])
        )
        param_sq_sums += param_grad**2
        params -= config.rate * param_grad / np.sqrt(param_sq_sums)
        thresholds = np.cumsum(np.append(params[0], np.exp(params[1:])))

    final_weights = compute_weights(slice(None), len(batches))
    return OrdinalModel(
        grades,
        thresholds,
        feature_ids[final_weights != 0],
        final_weights[final_weights != 0],
    )


def _lowercase_texts(docs: DataFrame) -> DataFrame:
    return prepare_texts(docs).withColumn("text", F.lower("text"))


def fit_ordinal_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel | None:
    """Fit the model to documents (``doc_id``, ``text``) and their ratings (``doc_id``, an integer ``grade``).

    Ratings with a null grade or no matching document are ignored. Documents with multiple ratings use the lower
    median. Returns None if no document is rated, and a constant model if there is only one grade.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            yield batch.select(["draw", "grade"]).append_column(
                "features", pack_binary(*extract_features(batch["text"]))
            )

    texts = _lowercase_texts(docs)
    median_expr = "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY grade))"
    labels = aggregate_by(
        ratings.where("grade IS NOT NULL"), ["doc_id"], grade=median_expr
    ).join(texts, "doc_id", "semi")
    sampled_labels = (
        labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(config.max_rows)
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        sample = texts.join(F.broadcast(sampled_labels), "doc_id")
        sample = scratch.table(
            sample.mapInArrow(featurize, "draw bigint, grade int, features binary")
        )
        sizes = (
            sample.selectExpr("draw", "length(features) DIV 4 AS size")
            .toArrow()
            .sort_by("draw")
        )
        if not len(sizes):
            return None
        n_rows = np.searchsorted(
            prefix_sums(sizes["size"].to_numpy())[1:], config.max_entries, side="right"
        )
        sample = (
            sample.where(F.col("draw") <= sizes["draw"][max(n_rows, 1) - 1].as_py())
            .toArrow()
            .sort_by("draw")
        )
    return _fit(
        *unpack_binary(sample["features"], "<i4"), sample["grade"].to_numpy(), config
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Grade every document (``doc_id``, ``text``) without a shuffle.

    Returns ``doc_id``, ``expected_grade``, ``tail_probability`` (the probability of ``min_grade`` or higher) and
    ``kept`` (whether that probability is at least ``min_probability``). Null text is treated as empty. If ``model`` is
    None, both scores are null and every document is kept. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    texts = _lowercase_texts(docs)
    if model is None:
        null_columns = (
            f"double(NULL) AS {name}" for name in ("expected_grade", "tail_probability")
        )
        return texts.selectExpr("doc_id", *null_columns, "true AS kept")
    broadcast_model = broadcast_object(docs.sparkSession, model)

    def grade_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        for batch in slice_batches_by_bytes(batches):
            features, offsets = extract_features(batch["text"])
            rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
            scores = np.bincount(
                rows,
                lookup_sorted(local_model.features, local_model.weights, features),
                len(batch),
            )
            probabilities = np.diff(
                _sigmoid(local_model.thresholds - scores[:, None]),
                prepend=0.0,
                append=1.0,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_grade": (probabilities * local_model.grades).sum(axis=1),
                    "tail_probability": probabilities[
                        :, local_model.grades >= min_grade
                    ].sum(axis=1),
                }
            )

    graded = texts.mapInArrow(
        grade_batches, "doc_id bigint, expected_grade double, tail_probability double"
    )
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)
