"""Find secrets in documents: by their look, and by decoding them.

Passwords in assignments, access key ids and long hexadecimal strings are reported by
their look.  Encoded keys and signed tokens are reported only if they hold what they
seem to: base64 or hexadecimal text must decode to a private key whose nested lengths add
up, and a token's first part to a header that names its signing algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.batches import map_batches, text_of

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

#: What parts the lines of a key inside a string: written line breaks, and quotes closed and opened again.
JOINT = r"""\\+[nrt]|\\(?=\s)|["'`][\s+.,\\]*["'`]"""
JOINTS = re.compile(JOINT, re.ASCII)
ARMOURED = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[^-]|-(?!----))+)-----END [A-Z ]*PRIVATE KEY-----")
HEADERS = re.compile(r"\s*(?:[A-Za-z0-9-]+:[^\n]*\n\s*)*", re.ASCII)
CIPHER = re.compile(r"^DEK-Info:\s*[A-Z0-9-]+,((?:[0-9A-Fa-f]{16}){1,2})\s*$", re.ASCII | re.MULTILINE)
#: The first line of a key in base64, and a line after it.
BASE64 = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))[A-Za-z0-9+/]{39,}={0,2}")
NEXT_LINE = re.compile(rf"(?:{JOINT}|\s)+([A-Za-z0-9+/]+)={{0,2}}", re.ASCII)
#: All lines that can follow each other in a key.
RUN = re.compile(rf"[A-Za-z0-9+/]++={{0,2}}(?:(?:{JOINT}|\s)++[A-Za-z0-9+/]++={{0,2}})*+", re.ASCII)
LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04
OPENSSH = b"openssh-key-v1\0"


class Span(NamedTuple):
    """A find, in code points; ``end`` is exclusive."""

    start: int
    order: int
    end: int


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that ``data`` is made of, or None if their lengths don't fill it exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: a version, then numbers, an octet string or a named algorithm and its key."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options, each behind its length
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data)
    outer = elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = elements(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags[:1] != [INTEGER] or len(parts[0][1]) != 1:
        return False
    if tags[1:3] == [SEQUENCE, OCTETS]:
        return elements(parts[1][1]) is not None
    return tags[1:2] == [OCTETS] or (len(tags) >= 9 and set(tags[:9]) == {INTEGER})


def from_base64(text: str) -> bytes:
    """Decoded bytes, or none if the text isn't base64."""
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_armoured_key(body: str) -> bool:
    """Whether the text between a key's markers holds one, as it is or encrypted by the cipher that its headers name."""
    lines = JOINTS.sub("\n", body)
    headers = HEADERS.match(lines)[0]
    data = from_base64("".join(lines[len(headers):].split()))
    cipher = CIPHER.search(headers)
    # The start value is as long as the cipher's blocks, which encrypted data fills.
    return is_private_key(data) or bool(cipher and data and len(data) % (len(cipher[1]) // 2) == 0)


def key_size(data: bytes) -> int:
    """How many bytes a key has by its own lengths, or how many it takes to know more; zero if it can't be one."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for part in range(5):  # cipher, key derivation, its options, public key and private key
            at += 4 * (part == 3)  # the number of keys
            if at + 4 > len(data):
                return at + 4
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at
    if data[0] != SEQUENCE:
        return 0
    size = data[1] & 0x7F if data[1] & 0x80 else 0
    if size > 4 or data[2 + size] != INTEGER:
        return 0
    return 2 + size + int.from_bytes(data[2:2 + size], "big") if size else 2 + data[1]


def key_end(text: str, first: re.Match, limit: int) -> int | None:
    """Where a key in base64 ends that starts with the line ``first``, or None if there is none before ``limit``."""
    lines, end = [first[0].rstrip("=")], first.end()
    count, wanted, more = len(lines[0]), 0, True
    while more:
        joined = "".join(lines)
        wanted = -(-4 * key_size(from_base64(joined[:-1] if count % 4 == 1 else joined)) // 3)
        if count == wanted and is_private_key(from_base64(joined)):
            return end
        more = count < wanted <= limit - first.start()
        while count < wanted and more:
            if more := NEXT_LINE.match(text, end):
                lines.append(more[1])
                count, end = count + len(more[1]), more.end()
    return first.end() if is_private_key(from_base64(lines[0])) else None


def signs(token: str) -> bool:
    """Whether a token's first part is a header that names an algorithm."""
    try:
        header = json.loads(from_base64(token.split(".")[0].replace("-", "+").replace("_", "/")))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def encoded_keys(text: str, armoured: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Keys in base64 outside the sorted spans in ``armoured``; each run of lines is measured once."""
    run_end = 0
    for first in BASE64.finditer(text):
        start = first.start()
        before = bisect_left(armoured, (start, 0))
        if before and start < armoured[before - 1][1]:
            continue
        if start >= run_end:
            run_end = RUN.match(text, start).end()
        if end := key_end(text, first, run_end):
            yield start, end


def find_secrets(text: str) -> list[Span]:
    """All finds in a text, in order of start and kind."""
    spans = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    armoured = [m.span() for m in ARMOURED.finditer(text) if is_armoured_key(m[1])]
    keys = armoured + list(encoded_keys(text, armoured))
    keys += [m.span() for m in LONG_HEX.finditer(text) if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    spans += {Span(start, 3, end) for start, end in keys}
    spans += [Span(m.start(), 4, m.end()) for m in TOKEN.finditer(text) if signs(m[0])]
    return sorted(spans)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of kind, start and end, for every row."""

    def start():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            found = [[{"kind": KINDS[s.order], "start": s.start, "end": s.end} for s in find_secrets(t)]
                     for t in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "secrets": found}

        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_of().alias("text")), start,
                       f"doc_id {kind}, secrets array<struct<kind string, start long, end long>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of secrets by look, a digest of their spans, and all spans as text.

    One row for every input row; a missing text has no secrets.
    """
    found = F.col("secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                    s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(found, lambda s: s["kind"].isin(*BASE_KINDS))
    return scan(docs).select("doc_id", *map(count, BASE_KINDS),
                             F.sha2(listed(base), 256).alias("base_sha256"), listed(found).alias("spans"))
