"""Detect credentials in text using regex patterns and structural validation of encoded data.

Long base64 or hex strings are mostly images, digests and certificates. A candidate is reported only if its decoded
bytes parse as a private key or a signed token, or are text that itself contains a credential.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from exospark.functions.arrays import prefix_sums
from exospark.functions.expressions import with_sql_columns_once, text as literal
from exospark.llm.blocks import slice_batches_by_bytes
from exospark.llm.corpus import prepare_texts
from exospark.llm.key_structures import (
    KEY_FIRST_BYTES,
    from_base64,
    detect_private_key,
    signed_token,
)

# Reported without structural validation. Maps kind to (regex, minimum secret length); the last group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)

# Maximum bytes to decode per candidate key, several times the size of the largest keys in use.
_MAX_KEY_BYTES = 1 << 16

# Matches a line break, raw or escaped in a string literal, plus the next line's indentation.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
_NOT_AN_ESCAPE = r"(?!(?<=\\)[nrt])"
_JWT_PATTERN = re.compile(
    r"(?<![A-Za-z0-9_-])(?=(e[wy][A-Za-z0-9_-]{14,}+(?:\.[A-Za-z0-9_-]*){2,4}))"
)
_PLAIN_TEXT = re.compile(rb"[\t\r\n\x20-\x7e]*")


class SecretSpan(NamedTuple):
    """A secret's kind and its half-open range of code points."""

    kind: str
    start: int
    end: int


class _Encoding(NamedTuple):
    """A binary-to-text encoding: its alphabet, bits per character, and minimum candidate length."""

    letter: str
    bits: int
    shortest: int
    decode: Callable[[str], bytes]

    @property
    def run(self) -> str:
        return f"{self.letter}{{{self.shortest},}}"

    def blocks(self, text: str) -> Iterator[list[tuple[int, int]]]:
        """Yield the line ranges of each candidate: one or more long encoded lines and an optional short final line."""
        block_pattern = f"{_NOT_AN_ESCAPE}{self.run}(?:{_LINE_BREAK}{self.run})*+(?:{_LINE_BREAK}{self.letter}+)?"
        for block in re.finditer(block_pattern, text):
            matches = re.compile(f"{_LINE_BREAK}|({self.letter}+)").finditer(
                text, *block.span()
            )
            yield [match.span() for match in matches if match[1]]

    def n_letters(self, n_bytes: int) -> int:
        return -(-8 * n_bytes // self.bits)


def _from_hex(letters: str) -> bytes:
    return bytes.fromhex(letters[: len(letters) & ~1])


_ENCODINGS = (
    _Encoding("[A-Za-z0-9+/_-]", 6, 24, from_base64),
    _Encoding("[0-9A-Fa-f]", 4, 32, _from_hex),
)

# Matches every text with a finding, with few false positives.
_PREFILTER_PATTERN = "|".join(
    [
        SECRET_PATTERNS["assign"][0],
        "AKIA[A-Z0-9]{12}",
        _ENCODINGS[0].run,
        r"e[wy][A-Za-z0-9_-]{14,}\.[A-Za-z0-9_-]*\.",
    ]
)


def _find_pattern_spans(text: str, whole_matches: bool) -> Iterator[SecretSpan]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.re.groups]) >= min_length:
                yield SecretSpan(
                    kind, *match.span(0 if whole_matches else match.re.groups)
                )


def _find_jwt_spans(text: str) -> Iterator[SecretSpan]:
    for candidate in _JWT_PATTERN.finditer(text):
        parts = candidate[1].split(".")
        if jwt := signed_token(parts):
            kind, n_parts = jwt
            yield SecretSpan(
                kind,
                candidate.start(),
                candidate.start() + len(".".join(parts[:n_parts])),
            )


def _find_encoded_spans(
    text: str, lines: list[tuple[int, int]], encoding: _Encoding
) -> Iterator[SecretSpan]:
    """Yield the secrets in an encoded block. A key can start on any line, and its length fields determine its end."""
    letters = "".join(text[start:end] for start, end in lines)
    offsets = list(accumulate((end - start for start, end in lines), initial=0))

    def build_span(kind: str, first_line: int, n_bytes: int) -> SecretSpan:
        end_offset = offsets[first_line] + encoding.n_letters(n_bytes)
        last_line = bisect_left(offsets, end_offset) - 1
        end = lines[last_line][0] + end_offset - offsets[last_line]
        padding = text[end : end + 2] if encoding.bits == 6 else ""
        return SecretSpan(
            kind, lines[first_line][0], end + len(padding) - len(padding.lstrip("="))
        )

    resume_offset = 0
    for line_idx, offset in enumerate(offsets[:-1]):
        prefix = encoding.decode(letters[offset : offset + encoding.shortest])
        if offset < resume_offset or not prefix:
            continue
        if _PLAIN_TEXT.fullmatch(prefix):
            decoded_text = _decode_ascii_prefix(letters, offset, encoding)
            resume_offset = (
                offset + encoding.n_letters(len(decoded_text)) - encoding.shortest + 1
            )
            if any(span.kind != "hex" for span in find_secret_spans(decoded_text)):
                yield build_span("encoded_secret", line_idx, len(decoded_text))
        elif prefix[0] in KEY_FIRST_BYTES:
            if key := detect_private_key(
                encoding.decode(
                    letters[offset : offset + encoding.n_letters(_MAX_KEY_BYTES)]
                )
            ):
                resume_offset = offset + encoding.n_letters(key[1])
                yield build_span(key[0], line_idx, key[1])


def _decode_ascii_prefix(letters: str, offset: int, encoding: _Encoding) -> str:
    """Decode the ASCII text starting at ``offset``, doubling the window each time to limit unnecessary decoding."""
    window_size = 4 * encoding.shortest
    while True:
        decoded = encoding.decode(letters[offset : offset + window_size])
        ascii_prefix = _PLAIN_TEXT.match(decoded)[0]
        if len(ascii_prefix) < len(decoded) or offset + window_size >= len(letters):
            return ascii_prefix.decode()
        window_size *= 2


def find_secret_spans(text: str, whole_matches: bool = False) -> list[SecretSpan]:
    """Return a text's secret spans sorted by start. On ties, ``SECRET_PATTERNS`` come first, in definition order."""
    spans = [*_find_pattern_spans(text, whole_matches), *_find_jwt_spans(text)]
    for encoding in _ENCODINGS:
        for lines in encoding.blocks(text):
            spans += _find_encoded_spans(text, lines, encoding)
    return sorted(spans, key=lambda span: span.start)


def _with_spans(
    texts: DataFrame, *columns: str, whole_matches: bool = False
) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            is_candidate = pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
            findings = [
                find_secret_spans(text, whole_matches)
                for text in batch["text"].filter(is_candidate).to_pylist()
            ]
            counts = np.zeros(len(batch), np.int64)
            counts[is_candidate.to_numpy(zero_copy_only=False)] = [
                len(spans) for spans in findings
            ]
            spans = pa.array(
                [tuple(span) for spans in findings for span in spans], _SPAN_ARROW_TYPE
            )
            yield batch.select(columns).append_column(
                "spans", pa.ListArray.from_arrays(prefix_sums(counts), spans)
            )

    return texts.mapInArrow(
        scan_batches,
        texts.selectExpr(*columns, f"CAST(NULL AS {_SPANS_SCHEMA}) AS spans").schema,
    )


def scan_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (kind, start, end) for each document (``doc_id``, ``text``) in one scan.

    Each pattern in ``SECRET_PATTERNS`` is matched independently, leftmost first and without overlap; a match below the
    minimum length still consumes its text. An assignment's span covers its value. The structurally validated kinds are
    ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key``, ``pkcs12``, ``openssh_key`` and ``pgp_key``
    (with or without ASCII armour and line breaks), ``signed_token``, ``encrypted_token``, and ``encoded_secret``
    (encoded ASCII text containing any kind except ``hex``). Spans of different kinds may overlap. Encoded text and PGP
    keys have no overall length field, so without padding their span may include the first word of the next line.

    With ``whole_matches``, an assignment's span starts at its keyword; the minimum length applies only to its value.

    Null or empty text has no spans. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _with_spans(prepare_texts(docs), "doc_id", whole_matches=whole_matches)


def redact_secrets(docs: DataFrame, placeholder: str = "<secret>") -> DataFrame:
    """Replace each ``scan_secrets`` span with ``placeholder`` and return ``doc_id``, ``text`` and ``n_secrets``.

    Overlapping or adjacent spans are merged into one placeholder. Null text becomes an empty string.
    """
    scanned = _with_spans(prepare_texts(docs), "doc_id", "text")
    prev_end = "nvl(get(ends, no - 1), 0)"
    segment = (
        f"substring(text, {prev_end} + 1, start - {prev_end}) || {literal(placeholder)}"
    )
    segments = f"transform(spans.start, (start, no) -> IF(no = 0 OR start > {prev_end}, {segment}, ''))"
    redacted = f"array_join({segments}, '') || substring(text, nvl(array_max(ends), 0) + 1) AS text"
    return with_sql_columns_once(scanned, ends="sort_array(spans.end)").selectExpr(
        "doc_id", redacted, "size(spans) AS n_secrets"
    )
