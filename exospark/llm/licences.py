"""Licence detection by matching digests of normalised text."""

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    concat_distinct,
    aggregate_by,
    text,
)
from exospark.llm.corpus import create_literal_table, prepare_texts
from exospark.llm.licence_texts import LONG_TEXT_DIGESTS, iter_licence_texts
from exospark.llm.scratch import settle, broadcast_if_small

# Spelling variants mapped to their canonical form. Applied after spaces and punctuation are stripped.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Patterns for owner names and addresses in normalised text, mapped to fixed replacements.
VARIABLE_PARTS = {
    "neitherthenames?of.{1,120}?northenamesof.{0,60}?contributors": "neitherthenameofnorthenamesofcontributors",
    "softwareisprovidedby.{1,120}?asisandany": "softwareisprovidedbyasisandany",
    "innoeventshall.{1,120}?beliablefor": "innoeventshallbeliablefor",
    "foundationinc(?:51franklin|59temple|675mass).{1,60}?usa": "foundationinchttpfsforg",
}

# Match a source file's header comment, skipping any shebang or encoding lines.
_PREAMBLE = r"\A(?:\s|#!.*|<\?.*|\W{1,4}-\*-.*)*+"
_LEADING_COMMENT = text(
    rf"{_PREAMBLE}(/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:\h*+(?:#|//|--|;).*\R?)++)"
)

# Phrases that start the licence terms. A copyright statement ends before one of these or at the end of the line.
_TERMS_START = (
    "all rights reserved|permission (?:is hereby|to use)|redistribution and use|spdx-licen[sc]e"
    r"|this (?:work|project|program|software) is|(?<=[.;]\h)(?:licen[sc]ed|released|distributed|available) under"
)
_COPYRIGHT = r"(?:copyright\h*+(?:\(c\)|©|[\d<\[])|©|\(c\)\h*+\d)"
# The delimiter after a list item number. The lookahead avoids treating "v. 2.0" as a list item.
_LIST_ITEM_DELIMITER = r"[.)](?=\s++\D)"
_LIST_ITEM_NUMBER = rf"(?:\d{{1,2}}|[a-z]){_LIST_ITEM_DELIMITER}"
# Match a copyright statement or list item number at the start of a line, after any comment markers.
_LINE_START = text(
    rf"(?m)^[^\p{{L}}\p{{N}}\v(©]*+(?:{_COPYRIGHT}.*?(?={_TERMS_START}|$)|\(?{_LIST_ITEM_NUMBER})"
)
# Without line breaks, detect copyright statements by the terms that follow and item numbers by the preceding sentence.
_INLINE_COPYRIGHT = text(rf"{_COPYRIGHT}.{{0,300}}?(?={_TERMS_START})")
_INLINE_ITEM_NUMBER = text(
    rf"\d(?<=(?:[:;]|\p{{L}}{{4}}\.)\h{{1,2}}\d){_LIST_ITEM_DELIMITER}"
)
_PUNCTUATION = text(r"[^\p{L}\p{N}\n]+")
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def _with_canonical_lines(df: DataFrame) -> DataFrame:
    """Replace ``text`` with normalised ``lines``. Separate regexes are faster than a single alternation."""
    lines = f"regexp_replace(replace(lower(text), '&', 'and'), {_LINE_START}, '')"
    has_copyright = " OR ".join(
        f"contains(lines, '{marker}')" for marker in ("copyright", "©", "(c)")
    )
    without_copyright = (
        f"IF({has_copyright}, regexp_replace(lines, {_INLINE_COPYRIGHT}, ''), lines)"
    )
    normalised = f"regexp_replace(regexp_replace({without_copyright}, {_INLINE_ITEM_NUMBER}, ''), {_PUNCTUATION}, '')"
    return with_sql_columns_once(
        with_sql_columns_once(df, lines=lines).drop("text"), lines=normalised
    )


def _concat_lines(lines: str) -> str:
    return f"replace({lines}, '\\n', '')"


def _with_digests(units: DataFrame) -> DataFrame:
    """Add a ``digest`` of each normalised ``unit``, ignoring 'All rights reserved' as part of the copyright statement."""
    spelling_expr = f"replace(unit, '{_ALL_RIGHTS_RESERVED}', '')"
    masked_expr = "spelled"
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        spelling_expr = f"replace({spelling_expr}, {text(variant)}, {text(spelling)})"
    for pattern, replacement in VARIABLE_PARTS.items():
        masked_expr = (
            f"regexp_replace({masked_expr}, {text(pattern)}, {text(replacement)})"
        )
    # Prefilter: every licence with variable parts has a warranty disclaimer, and few other texts do.
    canonical_expr = f"IF(contains(spelled, 'warrant'), {masked_expr}, spelled)"
    return with_sql_columns(
        with_sql_columns_once(units, spelled=spelling_expr),
        digest=f"sha2({canonical_expr}, 256)",
    )


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue (``licence``, ``text``). Union it with other texts to extend it."""
    return create_literal_table(spark, iter_licence_texts(), "licence", "text")


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue (``licence``, ``text``) from a folder with one file per licence, named by its identifier.

    This is the layout of the SPDX licence list. Any ``.txt`` suffix is stripped from the identifier.
    """
    file_name = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    files = spark.read.text(str(folder), wholetext=True)
    return files.selectExpr(
        f"regexp_replace({file_name}, '[.]txt$', '') AS licence",
        "make_valid_utf8(value) AS text",
    )


def compute_licence_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct (``licence``, ``digest``) pairs, skipping entries with a null licence or empty normalised text."""
    normalised = _with_canonical_lines(catalogue.select("licence", "text"))
    digests = _with_digests(with_sql_columns(normalised, unit=_concat_lines("lines")))
    return (
        digests.where("licence IS NOT NULL AND spelled != ''")
        .select("licence", "digest")
        .distinct()
    )


def _build_default_digests(spark: SparkSession) -> DataFrame:
    precomputed = [
        (licence, digest)
        for licence, digests in LONG_TEXT_DIGESTS.items()
        for digest in digests
    ]
    return compute_licence_digests(build_default_catalogue(spark)).union(
        create_literal_table(spark, precomputed, "licence", "digest")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match documents (``doc_id``, ``text``) against a ``catalogue`` (``licence``, ``text``) by digest.

    The digest ignores case, spacing, line breaks, punctuation, list numbers, copyright statements,
    ``EQUIVALENT_SPELLINGS`` and ``VARIABLE_PARTS``; any other difference in wording prevents a match. The full text is
    matched to detect licence files. The header comment and each complete line are also matched, to detect notices
    embedded in source files or other documents.

    Returns ``doc_id``, the full-text ``digest``, ``is_licence_text`` (whether that digest matched), ``n_notices``
    (matching lines, counted once per licence) and ``licences``: the full-text matches, falling back to comment and
    line matches, sorted and comma-separated, or null if there are none. ``rights_reserved`` flags a line containing
    only 'All rights reserved' and an optional copyright statement. Open licences also use that phrase, so it does
    not identify a licence.

    Null or empty text matches nothing. If several licences share a text in the catalogue, all are reported.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    digests = (
        _build_default_digests(docs.sparkSession)
        if catalogue is None
        else compute_licence_digests(catalogue)
    )
    header_comment = f"nullif(regexp_extract(text, {_LEADING_COMMENT}), '')"
    candidates = with_sql_columns_once(prepare_texts(docs), text="text").selectExpr(
        "doc_id", f"stack(2, true, text, false, {header_comment}) AS (is_text, text)"
    )
    lines = "IF(is_text, split(lines, '\\n'), array())"
    units = _with_canonical_lines(candidates.where("text IS NOT NULL")).selectExpr(
        "doc_id",
        "is_text",
        f"posexplode(array({_concat_lines('lines')}) || {lines}) AS (line_no, unit)",
    )
    units = with_sql_columns(
        units,
        is_entire="is_text AND line_no = 0",
        reserves=f"unit = '{_ALL_RIGHTS_RESERVED}'",
    )

    def collect_licences(condition: str) -> str:
        return concat_distinct(f"collect_set(licence) FILTER (WHERE {condition})", ",")

    joined = (
        _with_digests(units)
        .drop("unit", "spelled")
        .join(broadcast_if_small(settle(digests)), "digest", "left")
    )
    return aggregate_by(
        joined.where("is_entire OR reserves OR licence IS NOT NULL"),
        ["doc_id"],
        digest="max(digest) FILTER (WHERE is_entire)",
        is_licence_text="bool_or(is_entire AND licence IS NOT NULL)",
        n_notices="count(licence) FILTER (WHERE line_no > 0)",
        licences=f"coalesce({collect_licences('is_entire')}, {collect_licences('NOT is_entire')})",
        rights_reserved="bool_or(reserves)",
    )
