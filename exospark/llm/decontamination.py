"""Detect benchmark items in training documents using spaced seeds, allowing for word substitutions.

A phrase shared by many items, such as the question in a multiple-choice template, would make each of those items a
candidate for every document containing it. Common seeds are therefore not mapped to items directly. Their hits are
rehashed with extended masks, and only those that still match an item are verified against it.
"""

from pyspark.sql import DataFrame

from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    aggregate_by,
)
from exospark.llm.corpus import prepare_texts
from exospark.llm.scratch import settle, broadcast_if_small
from exospark.llm.spaced_seeds import (
    TOKENS_EXPR,
    OverlapConfig,
    extend_seeds,
    generate_seeds,
    with_token_hashes,
)

# A seed is common if it occurs at more than this many positions across the benchmark's distinct token sequences.
_MAX_PLACES = 8

_ALIGNMENT_KEY = "(wording, n_tokens, at - item_at AS shift)"


class _BenchmarkIndex:
    """Materialised benchmark ``items`` and an inverted index of their seed positions."""

    def __init__(self, benchmark: DataFrame, config: OverlapConfig):
        items = benchmark.selectExpr("item_id", "make_valid_utf8(text) AS text").where(
            "text IS NOT NULL"
        )
        items = items.selectExpr("item_id", f"{TOKENS_EXPR} AS tokens").distinct()
        items = with_sql_columns(
            items, wording="xxhash64(tokens)", n_tokens="size(tokens)"
        ).where("n_tokens > 0")
        items = settle(
            with_sql_columns(items, width=f"least(n_tokens, {config.window})")
        )
        (widths,) = items.selectExpr("sort_array(collect_set(width))").first()
        shapes = [
            (mask, width)
            for width in widths or [config.window]
            for mask in config.masks_for(width)
        ]
        self.items = broadcast_if_small(items)
        self._overlap = config
        self._masks = sorted({mask for mask, _ in shapes})

        item_extensions, self._extensions = {}, {}
        for mask, width in shapes:
            has_mask = f"mask = {self._masks.index(mask)}"
            offsets = config.extensions(mask, width)
            item_extensions[f"{has_mask} AND width = {width}"] = offsets
            self._extensions[has_mask] = self._extensions.get(has_mask, set()) | offsets

        position_cols = ("wording", "n_tokens", "at AS item_at")
        item_seeds = generate_seeds(
            items, self._masks, "wording", "n_tokens", "width", "hashes"
        ).where(" OR ".join(item_extensions))
        seed_positions = settle(
            item_seeds.selectExpr(*position_cols, "seed").distinct()
        )
        common_seeds = settle(
            seed_positions.groupBy("seed")
            .count()
            .where(f"count > {_MAX_PLACES}")
            .select("seed")
        )
        self._places = broadcast_if_small(seed_positions)
        self._extended_places = None
        if not common_seeds.isEmpty():
            self._places = broadcast_if_small(
                settle(
                    seed_positions.join(common_seeds, "seed", "anti").unionByName(
                        common_seeds, True
                    )
                )
            )
            extended_seeds = extend_seeds(
                item_seeds.join(broadcast_if_small(common_seeds), "seed"),
                item_extensions,
                *position_cols,
            )
            self._extended_places = broadcast_if_small(
                settle(extended_seeds.distinct())
            )

    def _placements(self, texts: DataFrame) -> DataFrame:
        """Return the distinct candidate item alignments (``placements``) for each document with seed hits."""
        hits = generate_seeds(
            with_sql_columns(texts, tokens=TOKENS_EXPR), self._masks, "doc_id"
        ).join(self._places, "seed")
        hits_by_doc = aggregate_by(
            hits,
            ["doc_id"],
            placements=f"collect_set({_ALIGNMENT_KEY}) FILTER (WHERE wording IS NOT NULL)",
            common="collect_list((at, mask, seed)) FILTER (WHERE wording IS NULL)",
        )
        hits_by_doc = settle(hits_by_doc)
        if self._extended_places is None:
            return hits_by_doc
        common_seed_docs = with_token_hashes(
            with_sql_columns(
                texts.join(hits_by_doc.where("size(common) > 0"), "doc_id"),
                tokens=TOKENS_EXPR,
            )
        )
        extended_seeds = extend_seeds(
            common_seed_docs.selectExpr("doc_id", "hashes", "inline(common)"),
            self._extensions,
            "doc_id",
            "at",
        )
        extended_alignments = extended_seeds.join(
            self._extended_places, "seed"
        ).selectExpr("doc_id", f"{_ALIGNMENT_KEY} AS placement")
        alignments = extended_alignments.union(
            hits_by_doc.selectExpr("doc_id", "explode(placements)")
        )
        return settle(
            aggregate_by(alignments, ["doc_id"], placements="collect_set(placement)")
        )

    def overlaps(self, texts: DataFrame) -> DataFrame:
        """Compute the matches for ``find_overlaps``. Hits with the same alignment are verified together."""
        excerpt_expr = "slice(tokens, greatest(shift, 0) + 1, n_tokens + least(shift, 0)) AS excerpt"
        excerpts = (
            with_sql_columns_once(
                texts.join(self._placements(texts), "doc_id"), tokens=TOKENS_EXPR
            )
            .selectExpr("doc_id", "tokens", "inline(placements)")
            .selectExpr("doc_id", "wording", "shift", excerpt_expr)
        )
        compared = with_sql_columns_once(
            excerpts.join(self.items, "wording"),
            differs="transform(excerpt, (token, i) -> NOT token <=> get(tokens, i - least(shift, 0)))",
            allowed=f"{self._overlap.substitutions} * width DIV {self._overlap.window}",
        )
        is_window_match = "i + width <= size(differs) AND size(array_remove(slice(differs, i + 1, width), false)) <= allowed"
        windows_expr = f"transform(filter(sequence(0, size(differs) - 1), i -> {is_window_match}), i -> sequence(i, i + width - 1))"
        matched = with_sql_columns_once(
            compared,
            matched=f"filter(array_distinct(flatten({windows_expr})), i -> NOT differs[i])",
        )
        return matched.where("size(matched) > 0").selectExpr(
            "doc_id",
            "item_id",
            "greatest(shift, 0) + array_min(matched) AS token_start",
            "greatest(shift, 0) + array_max(matched) + 1 AS token_end",
            "size(matched) AS n_matched",
            "size(matched) / n_tokens AS item_share",
            "n_tokens",
            "tokens",
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find all overlaps between documents (``doc_id``, ``text``) and items (``item_id``, ``text``) of any length.

    Tokens are lowercased runs of letters and digits, or single characters in scripts written without spaces. Document
    seeds are joined to the benchmark seeds, which are broadcast to avoid a shuffle if they are small enough. Each hit
    is then verified by comparing the surrounding tokens.

    Returns ``doc_id``, ``item_id``, the document's ``token_start`` and ``token_end``, ``n_matched`` (matching tokens
    within overlapping windows), ``item_share`` (the fraction of the item matched) and the item's ``n_tokens``. Items
    with null text or no tokens never match. Duplicate items count once, and ``item_id`` may be null.
    """
    return (
        _BenchmarkIndex(benchmark, config).overlaps(prepare_texts(docs)).drop("tokens")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Aggregate ``find_overlaps`` by document into ``contaminated``, sorted ``item_ids`` and the max ``item_share``.

    Items shorter than ``min_item_tokens`` don't count as contamination and are listed separately in ``short_item_ids``.
    Null or empty texts are never flagged, and an empty benchmark flags nothing. Rows with a null ``doc_id`` are
    dropped, and the rest are deduplicated by ``doc_id``.
    """
    texts = prepare_texts(docs)
    meets_min_length = f"n_tokens >= {config.min_item_tokens}"
    overlaps_by_doc = aggregate_by(
        _BenchmarkIndex(benchmark, config).overlaps(texts),
        ["doc_id"],
        item_ids=f"sort_array(collect_set(item_id) FILTER (WHERE {meets_min_length}))",
        item_share=f"max(item_share) FILTER (WHERE {meets_min_length})",
        short_item_ids=f"sort_array(collect_set(item_id) FILTER (WHERE NOT {meets_min_length}))",
    )
    return texts.join(overlaps_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "item_share IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(item_share, 0) AS item_share",
        "coalesce(short_item_ids, array()) AS short_item_ids",
    )


def find_contaminated_after_edits(
    docs: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    ngram_size: int = 4,
) -> DataFrame:
    """Return the ``doc_id`` of each contaminated document, including those where edits have hidden the overlap.

    Removing a question from a text may leave an answer that is too short to detect. An edited document is therefore
    also flagged if its original overlaps an item and it still contains ``ngram_size`` consecutive tokens of that item.
    Documents with no original are checked as is. Edge cases are handled as in ``flag_contaminated``.
    """
    texts = prepare_texts(docs)
    original_texts = prepare_texts(originals)
    index = _BenchmarkIndex(benchmark, config)
    meets_min_length = f"n_tokens >= {config.min_item_tokens}"
    current_hashes, original_hashes = (
        df.selectExpr("doc_id", f"xxhash64(text) AS hash{i}")
        for i, df in enumerate((texts, original_texts))
    )
    changed_ids = settle(
        current_hashes.join(original_hashes, "doc_id")
        .where("hash0 != hash1")
        .select("doc_id")
    )
    original_overlaps = index.overlaps(
        original_texts.join(broadcast_if_small(changed_ids), "doc_id")
    ).where(meets_min_length)
    original_overlaps = settle(
        original_overlaps.selectExpr("doc_id", "tokens AS item_tokens").distinct()
    )

    candidates = with_sql_columns_once(
        texts.join(broadcast_if_small(original_overlaps), "doc_id"),
        spaced=f"concat_ws(' ', '', {TOKENS_EXPR}, '')",
    )
    ngram_expr = f"concat_ws(' ', '', slice(item_tokens, first, {ngram_size}), '')"
    starts_expr = f"sequence(1, greatest(size(item_tokens) - {ngram_size - 1}, 1))"
    ngram_matches = candidates.where(
        f"exists({starts_expr}, first -> contains(spaced, {ngram_expr}))"
    )
    return (
        index.overlaps(texts)
        .where(meets_min_length)
        .select("doc_id")
        .union(ngram_matches.select("doc_id"))
        .distinct()
    )
