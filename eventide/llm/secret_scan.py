"""Secrets in texts: plain patterns, and encoded keys and tokens confirmed by their structure.

Three patterns find assignments to names like ``password``, access key ids
and long lower-case hex strings.  Beyond these, runs of base64 or hex are
decoded and parsed.  They are reported only if the bytes are a private key
(nested DER lengths that fill the value exactly, or an OpenSSH key with its
length-prefixed fields) or a signed web token with a readable header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.text_bytes import text_slices

#: Kinds of findings, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "web_token")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

_HEX_OF_ANY_CASE = re.compile(r"[0-9A-Fa-f]{24,}")
_BASE64_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
_ARMOURED = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END")
_WEB_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]{16,})")
_SSH_START = b"openssh-key-v1\0"
#: Object ids of encryption by a password begin so: PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

FINDINGS = "array<struct<kind: string, start: bigint, end: bigint>>"
_FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _decoded(run: str) -> bytes:
    """Base64 in either alphabet, with or without padding; empty if it isn't any."""
    plain = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and values of DER fields that fill ``data`` exactly, or None."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at:at + width], "big")
            at += width
        if at + size > len(data):
            return None
        fields.append((tag, data[at:at + size]))
        at += size
    return fields


def is_der_key(data: bytes) -> bool:
    """A private key: RSA or DSA integers, an elliptic-curve secret, or either in a PKCS #8 wrapper, open or encrypted."""
    outer = der_fields(data) if data[:1] == b"\x30" else None
    fields = der_fields(outer[0][1]) if outer and len(outer) == 1 else None
    if fields and [tag for tag, _ in fields] == [0x30, 4]:
        scheme = der_fields(fields[0][1])
        return bool(scheme) and scheme[0][0] == 6 and scheme[0][1].startswith(_PASSWORD_SCHEMES)
    if not fields or fields[0][0] != 2 or fields[0][1] not in (b"\x00", b"\x01"):
        return False
    tags = [tag for tag, _ in fields]
    if tags[1:3] == [0x30, 4]:
        algorithm = der_fields(fields[1][1])
        return bool(algorithm) and algorithm[0][0] == 6
    return len(tags) >= 6 and set(tags) == {2} or tags[1:2] == [4] and len(fields[1][1]) >= 16


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key: cipher, key-derivation name and options with their lengths, then a key count."""
    if not data.startswith(_SSH_START):
        return False
    at = len(_SSH_START)
    for _ in range(3):
        if at + 4 > len(data):
            return False
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at + 4 <= len(data) and 1 <= int.from_bytes(data[at:at + 4], "big") <= 16


def is_token_header(part: str) -> bool:
    """A JSON object that names a signature algorithm."""
    try:
        header = json.loads(_decoded(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and header["alg"].lower() != "none"


def _key_kind(data: bytes) -> str | None:
    return "der_key" if is_der_key(data) else "ssh_key" if is_ssh_key(data) else None


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All findings (kind, start, end) in code points, by start and then kind."""
    found = set(_findings(text))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _findings(text: str) -> Iterator[tuple[str, int, int]]:
    if ":" in text or "=" in text:
        for match in ASSIGNMENT.finditer(text):
            if len(match[2]) >= MIN_VALUE:
                yield "assign", *match.span()
    if "AKIA" in text:
        for match in ACCESS_KEY.finditer(text):
            yield "access", *match.span()
    for run in _HEX_OF_ANY_CASE.finditer(text):
        lower = list(HEX_RUN.finditer(text, *run.span()))
        for match in lower:
            yield "hex", *match.span()
        for match in (run, *lower):
            if len(match[0]) % 2 == 0 and (kind := _key_kind(bytes.fromhex(match[0]))):
                yield kind, *match.span()
    for match in _BASE64_RUN.finditer(text):
        if kind := _key_kind(_decoded(match[0])):
            yield kind, *match.span()
    if "-----BEGIN " in text:
        for match in _ARMOURED.finditer(text):
            if kind := _key_kind(_decoded("".join(match[1].split()))):
                yield kind, *match.span(1)
    if "eyJ" in text:
        for match in _WEB_TOKEN.finditer(text):
            if is_token_header(match[1]):
                yield "web_token", *match.span()


def _scan(texts: pa.Array) -> pa.Array:
    return pa.array([
        [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text.decode())]
        for part in text_slices(texts) for text in part
    ], _FINDINGS)


def secrets() -> Callable[..., Column]:
    """A function of a text column that returns its findings; NULL and empty texts have none."""
    return F.arrow_udf(_scan, FINDINGS).asNondeterministic()
