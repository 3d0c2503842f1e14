"""Tests for secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

import base64
import json
import random
import re
import textwrap
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exospark.llm import queries
from exospark.llm.key_structures import detect_private_key
from exospark.llm.secret_scan import (
    SECRET_PATTERNS,
    redact_secrets,
    scan_secrets,
    find_secret_spans,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_edge_case_corpus,
    random_text,
)


def random_bytes(size: int) -> bytes:
    return random.Random(size).randbytes(size)


def encode_der(tag: int, *contents: bytes) -> bytes:
    size = sum(map(len, contents))
    return (
        bytes([tag])
        + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2))
        + b"".join(contents)
    )


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_algorithm_identifier(oid_hex: str) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)), encode_der(5))


def counted(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def make_openssh_key(check_ints: bytes) -> bytes:
    private = (
        check_ints + counted(b"ssh-ed25519", random_bytes(32), random_bytes(64), b"")
    ).ljust(136, b"\1")
    public = counted(b"ssh-ed25519", random_bytes(32))
    return (
        b"openssh-key-v1\0"
        + counted(b"none", b"none", b"")
        + (1).to_bytes(4)
        + counted(public, private)
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_jwt(header: object, *parts: bytes) -> str:
    return (
        b".".join(map(base64.urlsafe_b64encode, (json.dumps(header).encode(), *parts)))
        .decode()
        .replace("=", "")
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA_KEY = encode_der(
    0x30, integers(0, P * Q, 65537, P * Q // 3, P, Q, P // 3, Q // 3, P // 5)
)
PGP_PUBLIC = (
    b"\x04"
    + random_bytes(4)
    + b"\x16\x09"
    + random_bytes(9)
    + b"\x01\x07\x40"
    + random_bytes(32)
)
KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(0x30, integers(0, 2 * P * Q + 1, P, 2, Q, P // 7)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
        encode_der(0xA1, encode_der(3, random_bytes(66))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        integers(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(4, random_bytes(160)),
    ),
    "pkcs12": encode_der(
        0x30,
        integers(3),
        encode_der(
            0x30,
            encode_der(6, bytes.fromhex("2a864886f70d010701")),
            encode_der(0xA0, encode_der(4, RSA_KEY)),
        ),
    ),
    "openssh_key": make_openssh_key(b"samesame"),
    "pgp_key": bytes([0x94, len(PGP_PUBLIC) + 37])
    + PGP_PUBLIC
    + b"\0"
    + random_bytes(36),
}
NON_SECRETS = {
    "random bytes": random_bytes(300),
    "public key": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d010101"),
        encode_der(3, b"\0" + encode_der(0x30, integers(P * Q, 65537))),
    ),
    "digest": encode_der(
        0x30,
        encode_algorithm_identifier("608648016503040201"),
        encode_der(4, random_bytes(32)),
    ),
    "wrong factors": encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 3, 3, 3)),
    "cut short": RSA_KEY[:-9],
    "inner length off by one": RSA_KEY[:5] + bytes([RSA_KEY[5] + 1]) + RSA_KEY[6:],
    "unequal check words": make_openssh_key(b"thisthat"),
    "public packet": bytes([0x98, len(PGP_PUBLIC)]) + PGP_PUBLIC,
    "harmless text": b"Nothing to see here but a commit: "
    + random_bytes(20).hex().encode(),
}
ENCODERS = {
    "one line": b64,
    "url-safe": lambda data: base64.urlsafe_b64encode(data).decode().strip("="),
    "wrapped": lambda data: "\r\n    ".join(
        textwrap.wrap(b64(data), 70, break_on_hyphens=False)
    ),
    "escaped": lambda data: "\\n".join(textwrap.wrap(b64(data), 64)),
    "hex": lambda data: "\n".join(textwrap.wrap(data.hex().upper(), 60)),
}
SIGNED_JWT = make_jwt(
    {"alg": "HS256", "typ": "JWT"}, b'{"sub": "nobody"}', random_bytes(32)
)


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_secret_spans(text)
        if kind not in SECRET_PATTERNS
    ]


def find_reference_matches(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    keywords = "|".join(("password", "passwd", "secret", "token", "apikey", "api_key"))
    case_insensitive_keywords = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", keywords
    )
    assignments = re.finditer(
        f"""({case_insensitive_keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    spans = [
        ("assign", *match.span(group)) for match in assignments if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("layout", ENCODERS)
def test_detects_private_keys_and_ignores_non_secrets(layout):
    for kind, key in KEYS.items():
        encoded = ENCODERS[layout](key)
        for template in (
            "語 key: {} end",
            "-----BEGIN KEY-----\n{}\n-----END KEY-----",
            "{0}\n{0}\nThat was all",
        ):
            if kind != "pgp_key" or "\n" not in template or encoded.endswith("="):
                assert find_validated_secrets(template.format(encoded)) == [
                    (kind, encoded)
                ] * template.count("{"), (kind, template)
    for name, data in NON_SECRETS.items():
        assert find_validated_secrets(f"data: {ENCODERS[layout](data)}.") == [], name


def test_detects_key_after_escaped_newline_in_json_string():
    body = ENCODERS["escaped"](RSA_KEY)
    assert find_validated_secrets(
        f'{{"pem": "-----BEGIN KEY-----\\n{body}\\n-----END KEY-----\\n"}}'
    ) == [("rsa_key", body)]


def test_jwt_requires_valid_header_and_matching_signature_length():
    encrypted = make_jwt(
        {"alg": "dir", "enc": "A256GCM"},
        b"",
        random_bytes(12),
        random_bytes(50),
        random_bytes(16),
    )
    assert find_validated_secrets(f"Bearer {SIGNED_JWT}.Then {encrypted}.") == [
        ("signed_token", SIGNED_JWT),
        ("encrypted_token", encrypted),
    ]
    for header, size in (
        ({"alg": "HS256"}, 31),
        ({"alg": "none"}, 0),
        ({"typ": "JWT"}, 32),
        ({"alg": []}, 32),
    ):
        assert find_validated_secrets(make_jwt(header, b"{}", random_bytes(size))) == []


def test_scans_encoded_text_recursively():
    pem = f"-----BEGIN KEY-----\n{ENCODERS['wrapped'](RSA_KEY)}\n-----END KEY-----\n".encode()
    for encoded in (
        b64(pem),
        b64(b64(b"user=ann password=made-up-1").encode()),
        SIGNED_JWT.encode().hex(),
    ):
        assert find_validated_secrets(f"data: {encoded} and so on") == [
            ("encoded_secret", encoded)
        ]


@given(
    st.sampled_from(list(KEYS.values())),
    st.integers(0, 90),
    st.binary(max_size=3),
    st.integers(0, 3),
)
def test_parsers_handle_corrupted_keys(key, offset, inserted, n_dropped):
    corrupted = key[:offset] + inserted + key[offset + n_dropped :]
    assert (detect_private_key(corrupted) or ("", 0))[1] <= len(corrupted)


_TEXT_FRAGMENTS = (
    "token",
    "PassWD",
    "api_Key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "X" * 6,
    "0a" * 8,
    "é😀",
    "\n",
    "-",
)


@settings(deadline=None)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join))
def test_patterns_match_reference_implementation(text):
    assert [
        span for span in find_secret_spans(text) if span.kind in SECRET_PATTERNS
    ] == find_reference_matches(text)


def test_long_candidates_take_linear_time():
    start_time = time.process_time()
    for fragment in (
        "eyJ" * 9,
        "eyJhbGciOiJIUzI1NiJ9.",
        "MIIE" * 16 + "\n",
        b64(b"plain text, and more" * 3) + "\n",
    ):
        assert find_validated_secrets(fragment * (500_000 // len(fragment))) == []
    assert time.process_time() - start_time < 20


def test_scan_and_redaction_with_edge_cases(spark, scattered):
    padding = random_text(1, 400_000)
    rng = random.Random(5)
    texts = [
        f"😀 token = '{'ab' * 20}', {SIGNED_JWT}!",
        f"{padding} {b64(RSA_KEY)}",
        make_jwt({"alg": "HS256"}, b"", random_bytes(32)),
    ]
    docs, texts_by_id = make_edge_case_corpus(
        spark, texts + ["".join(rng.choices(_TEXT_FRAGMENTS, k=12)) for _ in range(300)]
    )
    spans_by_id = collect_by_id(scan_secrets(docs), "spans")
    assert {
        doc_id: list(map(tuple, spans)) for doc_id, spans in spans_by_id.items()
    } == {doc_id: find_secret_spans(texts_by_id[doc_id]) for doc_id in texts_by_id}
    redacted = collect_by_id(redact_secrets(docs, "…"), "text", "n_secrets")
    assert [redacted[doc_id] for doc_id in range(3)] == [
        ("😀 token = '…', …!", 3),
        (f"{padding} …", 1),
        ("…", 1),
    ]
    assert all(
        redacted[doc_id] == (texts_by_id[doc_id], 0)
        for doc_id in texts_by_id
        if not spans_by_id[doc_id]
    )
    assert (
        scan_secrets(make_documents(spark, [])).count()
        == redact_secrets(make_documents(spark, [])).count()
        == 0
    )


def test_query_matches_reference_implementation(spark, folder, corpus_texts):
    def build_expected_row(text: str) -> tuple:
        spans = find_reference_matches(text, group=0)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, sha256(formatted_spans.encode()).hexdigest(), formatted_spans, 0

    results_df = queries.secret_spans(spark, folder)
    assert collect_by_id(results_df, *results_df.columns[1:]) == {
        doc_id: build_expected_row(text) for doc_id, text in corpus_texts.items()
    }
    assert results_df.where("n_assign > 0").count()


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    texts = [
        f"😀 Token = '{'ab' * 16}'",
        "password=short",
        f"api_key:AKIA{'X' * 12}",
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = ["assign:2:43,hex:11:43", "", "assign:0:24,access:8:24", ""]
    actual = collect_by_id(
        queries.secret_spans(spark, str(tmp_path)), "spans", "base_sha256"
    )
    assert actual == {
        doc_id: (spans, sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected_spans)
    }
