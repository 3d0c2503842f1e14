"""Quality rules with adaptive thresholds per language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    double,
    decimal_literal,
    aggregate_by,
    text,
)
from exospark.llm.corpus import prepare_texts
from exospark.llm.quantile_sketch import estimate_quantiles, build_sketch
from exospark.llm.scratch import settle, broadcast_if_small

REPEAT_WINDOW = 8

_WORD = text(r"[^\x20\x09-\x0D]+")
_SYMBOL = text("[#*$%&|<>]")

# Grouping levels for thresholds, most specific first. Join keys are wrapped in structs to make the joins null-safe.
_GROUPING_LEVELS = (["language", "origin"], ["language"], [])
_GROUPING_KEYS = {"language": "struct(lang)", "origin": "struct(source)"}


@dataclass(frozen=True)
class QualitySignal:
    """A non-negative SQL expression over ``compute_text_statistics`` columns whose high outliers indicate low quality.

    ``min_spread`` is a lower bound on the interquartile range, so a signal that is nearly constant within a source
    doesn't reject every small deviation.
    """

    name: str
    sql: str
    min_spread: float
    low_is_poor_too: bool = False


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.75, low_is_poor_too=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.04),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.2),
    QualitySignal("stutter", "n_stutters / n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the fixed base rules and the adaptive thresholds.

    Each threshold is ``reach`` interquartile ranges beyond a quartile (Tukey's outer fence). Unlike a fixed percentile
    cut-off, it removes nothing from a clean source and is robust to up to 25% low-quality documents in a source.
    """

    min_words: int = 20
    max_repeat_share: float = 0.3
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 3.0
    min_documents: int = 100


def _repeated_words_expr() -> str:
    """Build SQL that counts words covered by repeated n-grams. N-grams are sorted only if a text has duplicate hashes."""
    starts = f"sequence(1, size(words) - {REPEAT_WINDOW - 1})"
    n_hashes = f"size(array_distinct(transform({starts}, at -> xxhash64(slice(hashes, at, {REPEAT_WINDOW})))))"
    sorted_ngrams = f"sort_array(transform({starts}, at -> (array_join(slice(words, at, {REPEAT_WINDOW}), ' ') AS run, at)))"
    repeated_ngrams = "filter(runs, (each, i) -> each.run = get(runs, i - 1).run OR each.run = get(runs, i + 1).run)"
    n_covered = f"""aggregate(sort_array({repeated_ngrams}.at), (0 AS n, -{REPEAT_WINDOW} AS last),
        (seen, at) -> (seen.n + least(at - seen.last, {REPEAT_WINDOW}) AS n, at AS last)).n"""
    return f"""CASE WHEN size(words) <= {REPEAT_WINDOW} THEN 0 WHEN {n_hashes} > size(words) - {REPEAT_WINDOW} THEN 0
        ELSE transform(array({sorted_ngrams}), runs -> {n_covered})[0] END"""


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over each document's full text, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``#*$%&|<>``, ``n_lines`` the non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text, and ``n_stutters``
    counts words equal to the next word.
    """
    tokenized = with_sql_columns_once(
        prepare_texts(docs, "lang", "source"),
        words=f"regexp_extract_all(text, {_WORD}, 0)",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {_WORD})",
        n_symbols=f"regexp_count(text, {_SYMBOL})",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "n_symbols",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_expr(),
        "n_lines": "size(lines)",
        "n_stutters": "size(filter(hashes, (each, i) -> each = get(hashes, i + 1)))",
    }
    return with_sql_columns_once(
        tokenized.drop("text"), hashes="transform(words, word -> xxhash64(word))"
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        *(f"CAST({sql} AS bigint) AS {name}" for name, sql in count_exprs.items()),
    )


def _fails_base_rules(rules: QualityRules) -> str:
    return f"(n_words < {max(rules.min_words, 1)} OR n_repeat_words > {decimal_literal(rules.max_repeat_share)} * n_words)"


def build_signal_sketches(
    statistics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from documents that pass the base rules."""
    stack_args = ", ".join(
        f"{text(signal.name)}, double({signal.sql})" for signal in rules.signals
    )
    valid_docs = statistics.where(f"NOT {_fails_base_rules(rules)}")
    unpivoted = valid_docs.selectExpr(
        "lang",
        "source",
        f"stack({len(rules.signals)}, {stack_args}) AS (signal, value)",
    )
    return build_sketch(unpivoted, ["lang", "source", "signal"])


def compute_adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the accepted range (``low``, ``high``) for each ``lang``, ``source`` and ``signal``.

    A source with fewer than ``min_documents`` falls back to the merged sketches of its language, then of the corpus.
    """
    sketches = with_sql_columns(sketches, **_GROUPING_KEYS)
    groups = sketches.select("lang", "source", *_GROUPING_KEYS, "signal").distinct()
    for i, keys in enumerate(_GROUPING_LEVELS):
        quartiles = estimate_quantiles(
            sketches, [*keys, "signal"], lower=0.25, upper=0.75
        )
        quartiles = quartiles.where(f"n_values >= {rules.min_documents if keys else 0}")
        quartiles = quartiles.selectExpr(
            *keys, "signal", f"(lower, upper) AS scope_{i}"
        )
        groups = groups.join(quartiles, [*keys, "signal"], "left")

    min_spreads = ", ".join(
        f"{text(signal.name)}, {double(signal.min_spread)}" for signal in rules.signals
    )
    two_sided = ", ".join(
        f"{text(signal.name)}, {signal.low_is_poor_too}" for signal in rules.signals
    )
    margin = f"{double(rules.reach)} * greatest(box.upper - box.lower, map({min_spreads})[signal])"
    return with_sql_columns(
        groups,
        box=f"coalesce({', '.join(f'scope_{i}' for i in range(len(_GROUPING_LEVELS)))})",
    ).selectExpr(
        "lang",
        "source",
        "signal",
        f"IF(map({two_sided})[signal], box.lower - {margin}, 0) AS low",
        f"box.upper + {margin} AS high",
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    previous_sketches: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each document (``doc_id``, ``text``, ``lang``, ``source``) against its language and source group.

    Returns the ``compute_text_statistics`` columns plus ``base_failed`` (too short or too repetitive), ``outliers``
    (comma-separated signals outside their ``compute_adaptive_thresholds`` range) and ``kept`` (passes both checks).
    Bounds are inclusive. ``previous_sketches``, the ``build_signal_sketches`` output for other batches, is merged
    with the sketches of ``docs``.

    Null or empty text has no words and fails the base rules. A null language or source forms its own group.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    statistics = settle(compute_text_statistics(docs))
    sketches = build_signal_sketches(statistics, rules)
    sketches = settle(
        sketches
        if previous_sketches is None
        else sketches.unionByName(previous_sketches)
    )
    thresholds = with_sql_columns(
        compute_adaptive_thresholds(sketches, rules), **_GROUPING_KEYS
    )
    range_exprs = {
        f"{signal.name}_range": f"max((low, high)) FILTER (WHERE signal = '{signal.name}')"
        for signal in rules.signals
    }
    thresholds = broadcast_if_small(
        settle(aggregate_by(thresholds, list(_GROUPING_KEYS), **range_exprs))
    )

    outlier_exprs = ", ".join(
        f"IF(({signal.sql}) NOT BETWEEN {range_col}.low AND {range_col}.high, {text(signal.name)}, NULL)"
        for signal, range_col in zip(rules.signals, range_exprs)
    )
    evaluated = with_sql_columns(
        statistics, base_failed=_fails_base_rules(rules), **_GROUPING_KEYS
    )
    evaluated = evaluated.join(thresholds, list(_GROUPING_KEYS), "left")
    evaluated = with_sql_columns(
        evaluated,
        outliers=f"IF(base_failed, NULL, nullif(concat_ws(',', {outlier_exprs}), ''))",
    )
    return evaluated.selectExpr(
        *statistics.columns,
        "base_failed",
        "outliers",
        "NOT base_failed AND outliers IS NULL AS kept",
    )
