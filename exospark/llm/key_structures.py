"""Detect private keys and JSON Web Tokens by validating decoded bytes against their format specifications.

Public keys, certificates and digests have as much entropy as secrets, but have a different structure or none at all.
"""

import base64
import json
import re
from collections.abc import Sequence
from typing import NamedTuple

# DER tags (ITU-T X.690) used by key formats, and the tag bit that marks constructed (nested) content.
_TAG_LETTERS = {0x02: "I", 0x03: "B", 0x04: "O", 0x05: "N", 0x06: "D", 0x30: "S"}
_SEQUENCE, _NESTED = 0x30, 0x20
_MAX_NESTING = 16

# OID prefixes for password-based encryption schemes (PKCS #5 and #12) and PKCS #7 content types.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_CONTENT_TYPES = bytes.fromhex("2a864886f70d0107")

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580): the possible first bytes of a secret-key packet, and the public fields of each public-key
# algorithm, where 'm' is an MPI (an integer with a two-byte bit length) and 'b' is bytes with a one-byte length prefix.
_PGP_SECRET_KEY = (0x94, 0x95, 0x96, 0xC5)
_PGP_PUBLIC_FIELDS = {
    1: "mm",
    2: "mm",
    3: "mm",
    16: "mmm",
    17: "mmmm",
    18: "bmb",
    19: "bm",
    22: "bm",
}

# Valid signature sizes in bytes for each JWT algorithm (RFC 7518 and 8037).
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025, 64)
    ),
}

# Every key format supported by ``detect_private_key`` starts with one of these bytes.
KEY_FIRST_BYTES = bytes([_SEQUENCE, _OPENSSH_MAGIC[0], *_PGP_SECRET_KEY])


class _ByteReader:
    """Reads fields sequentially from a byte buffer, raising ValueError if a field is truncated."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def take(self, size: int) -> bytes:
        if size > self.left:
            raise ValueError("A field reaches past the end.")
        self.at += size
        return self.data[self.at - size : self.at]

    def number(self, size: int = 1) -> int:
        return int.from_bytes(self.take(size))

    def counted(self, prefix_size: int) -> bytes:
        return self.take(self.number(prefix_size))

    @property
    def left(self) -> int:
        return len(self.data) - self.at


class _Element(NamedTuple):
    """A DER element. ``shape`` encodes its tag and nested tags, e.g. ``S(II)`` for a sequence of two integers."""

    shape: str
    content: bytes
    members: list["_Element"]

    @property
    def number(self) -> int:
        return int.from_bytes(self.content)


def _read_der_element(reader: _ByteReader, depth: int = 0) -> _Element:
    """Parse the next DER element, requiring child lengths to sum to the parent's length at every level."""
    tag, size = reader.number(), reader.number()
    if size == 0x80 or size > 0x84 or depth > _MAX_NESTING:
        raise ValueError("Not DER.")
    content = reader.counted(size - 0x80) if size > 0x80 else reader.take(size)
    shape = _TAG_LETTERS.get(tag, "x")
    members = []
    content_reader = _ByteReader(content)
    if tag & _NESTED:
        while content_reader.left:
            members.append(_read_der_element(content_reader, depth + 1))
        shape += f"({''.join(member.shape for member in members)})"
    return _Element(shape, content, members)


def _detect_der_key(reader: _ByteReader) -> str | None:
    shape, _, fields = _read_der_element(reader)
    if re.fullmatch(r"S\(I{9}(S\(.*\))?\)", shape):
        version, modulus, _, _, p, q = (field.number for field in fields[:6])
        return (
            "rsa_key"
            if version <= 1
            and min(p, q) > 1
            and modulus >= p * q
            and not modulus % (p * q)
            else None
        )
    if shape == "S(IIIIII)":
        version, p, q, _, _, secret = (field.number for field in fields)
        return "dsa_key" if version == 0 and 0 < secret < q < p and p % q == 1 else None
    if re.fullmatch(r"S\(IO(x\(.*\))?\)", shape):
        return (
            "ec_key"
            if fields[0].number == 1 and 20 <= len(fields[1].content) <= 72
            else None
        )
    if re.fullmatch(r"S\(IS\(D.*\)O(x.*)?\)", shape):
        key_reader = _ByteReader(fields[2].content)
        _read_der_element(key_reader)
        return "pkcs8_key" if fields[0].number <= 1 and not key_reader.left else None
    if re.fullmatch(r"S\(S\(D.*\)O\)", shape):
        return (
            "encrypted_key"
            if fields[0].members[0].content.startswith(_PASSWORD_SCHEMES)
            else None
        )
    if shape.startswith("S(IS(Dx("):
        return (
            "pkcs12"
            if fields[0].number == 3
            and fields[1].members[0].content.startswith(_CONTENT_TYPES)
            else None
        )
    return None


def _detect_openssh_key(reader: _ByteReader) -> str | None:
    if reader.take(len(_OPENSSH_MAGIC)) != _OPENSSH_MAGIC:
        return None
    cipher = reader.counted(4)
    _ = reader.counted(4)
    _ = reader.counted(4)
    n_keys = reader.number(4)
    key_type = _ByteReader(reader.counted(4)).counted(4)
    private_reader = _ByteReader(reader.counted(4))
    if n_keys != 1 or not private_reader.left or private_reader.left % 8:
        return None
    if cipher != b"none":
        reader.take(16 if b"gcm" in cipher or b"poly1305" in cipher else 0)
        return "openssh_key"
    return (
        "openssh_key"
        if private_reader.take(4) == private_reader.take(4)
        and private_reader.counted(4) == key_type
        else None
    )


def _detect_pgp_key(reader: _ByteReader) -> str | None:
    tag = reader.number()
    if not tag & 0x40:
        size = reader.number(1 << (tag & 3))
    elif (size := reader.number()) >= 192:
        size = (
            reader.number(4)
            if size == 255
            else ((size - 192) << 8) + reader.number() + 192
        )
    packet = _ByteReader(reader.take(size))
    version = packet.number()
    _ = packet.take(4)
    algorithm = packet.number()
    if version != 4 or algorithm not in _PGP_PUBLIC_FIELDS:
        return None
    for field in _PGP_PUBLIC_FIELDS[algorithm]:
        packet.take((packet.number(2) + 7) // 8 if field == "m" else packet.number())
    # Consume the remaining packets, which hold the subkeys.
    reader.take(reader.left)
    return (
        "pgp_key"
        if packet.number() in (0, 253, 254, 255) and packet.left >= 20
        else None
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of ``data``, or None."""
    if not data or data[0] not in KEY_FIRST_BYTES:
        return None
    reader = _ByteReader(data)
    try:
        key_type = (
            _detect_der_key
            if data[0] == _SEQUENCE
            else _detect_pgp_key if data[0] in _PGP_SECRET_KEY else _detect_openssh_key
        )(reader)
    except ValueError:
        return None
    return (key_type, reader.at) if key_type else None


def from_base64(letters: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping any incomplete trailing byte."""
    return base64.urlsafe_b64decode(
        letters[: -1 if len(letters) % 4 == 1 else None] + "=="
    )


def signed_token(segments: Sequence[str]) -> tuple[str, int] | None:
    """Return the type and segment count of the JWT at the start of the dot-separated ``segments``, or None.

    A signed token must declare an algorithm and have a signature of the matching size. Unsigned tokens are ignored
    because they grant no access.
    """
    try:
        header = json.loads(from_base64(segments[0]))
    except (ValueError, RecursionError):
        return None
    if not (isinstance(header, dict) and isinstance(header.get("alg"), str)):
        return None
    sizes = [len(segment) * 3 // 4 for segment in segments]
    if "enc" in header:
        return (
            ("encrypted_token", 5)
            if len(segments) >= 5 and sizes[2] in (12, 16) and sizes[4] in (16, 24, 32)
            else None
        )
    return (
        ("signed_token", 3)
        if len(segments) >= 3 and sizes[2] in _SIGNATURE_SIZES.get(header["alg"], ())
        else None
    )
