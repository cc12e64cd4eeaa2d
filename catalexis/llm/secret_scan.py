"""Finds credentials in documents and blanks them out.

Three patterns report assignments of passwords and tokens, access key ids and
long hex strings. Longer base64 and hex strings are decoded and reported only if
their structure confirms them: a DER private key whose nested lengths add up, an
OpenSSH key container, or a signed token with a proper header.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "token", "key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
#: A line break, real or written as an escape, and the next line's indent.
BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
#: The letter of an escape (n of \n) is no part of the base64 text after it.
BASE64 = re.compile(rf"(?:(?<![A-Za-z0-9+/])(?<!\\(?=[nrt]))|(?<=\\[nrt]))[A-Za-z0-9+/]{{40,}}(?:{BREAK}[A-Za-z0-9+/]+)*={{0,2}}")
LINE = re.compile(rf"(?:{BREAK})?([A-Za-z0-9+/]+)")
HEX_BYTES = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{2}){32,}(?![0-9A-Za-z])")
#: A text without a match of this holds no secret; it is tried on whole columns first.
MAY_HOLD = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|eyJ[A-Za-z0-9_-]+\."
    r"|[A-Za-z0-9+/]{40}|[0-9a-fA-F]{64}"
)
NO_SPANS = hashlib.sha256(b"").hexdigest()
REPORT = pa.schema([
    ("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
    ("base_sha256", pa.string()), ("spans", pa.string()),
])
Span = tuple[int, int, int]
#: A private key has ten parts at most.
MOST_ITEMS = 16


class Base64Bytes:
    """The bytes that base64 letters from ``start`` on stand for; only what is read gets decoded."""

    def __init__(self, letters: str, start: int):
        self.letters, self.start = letters, start
        self.size = (len(letters) - start) * 3 // 4

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, key: int | slice) -> int | bytes:
        if isinstance(key, int):
            return self[key : key + 1][0]
        first, last, _ = key.indices(self.size)
        at = self.start + first // 3 * 4
        letters = self.letters[at : self.start - (-last // 3) * 4]
        return decoded(letters[: len(letters) - (len(letters) % 4 == 1)])[first % 3 : first % 3 + last - first]

    def startswith(self, prefix: bytes) -> bool:
        return self[: len(prefix)] == prefix


def der_items(data: bytes | Base64Bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the DER values that fill data[start:end] exactly; None if they don't or are too many for a key."""
    items = []
    while start < end:
        if start + 2 > end or len(items) == MOST_ITEMS:
            return None
        tag, size, at = data[start], data[start + 1], start + 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > end:
                return None
            size, at = int.from_bytes(data[at : at + n], "big"), at + n
        if at + size > end:
            return None
        items.append((tag, at, at + size))
        start = at + size
    return items


def private_key_size(data: bytes | Base64Bytes) -> int:
    """Length of the private key encoding that ``data`` starts with; 0 if there is none."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each with its length before it
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        keys = int.from_bytes(data[at : at + 4], "big")
        at += 4
        for _ in range(keys + 1 if 1 <= keys <= 16 else 0):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at if 1 <= keys <= 16 and at <= len(data) else 0
    if len(data) < 16 or data[0] != 0x30:
        return 0
    long_form = data[1] & 0x7F if data[1] > 0x80 else 0
    if long_form > 4:
        return 0
    size = int.from_bytes(data[2 : 2 + long_form], "big") if long_form else data[1]
    end = 2 + long_form + size
    if end > len(data) or not (items := der_items(data, 2 + long_form, end)):
        return 0
    tags = [tag for tag, _, _ in items]
    version = int.from_bytes(data[items[0][1] : items[0][2]], "big") if tags[0] == 2 else -1
    rsa = tags == [2] * 9 and version == 0
    wrapped = tags[:3] == [2, 0x30, 4] and version in (0, 1) and (der_items(data, *items[1][1:]) or [(0, 0, 0)])[0][0] == 6
    curve = tags[:2] == [2, 4] and version == 1
    return end if rsa or wrapped or curve else 0


def decoded(text: str) -> bytes:
    """Bytes of base64 or base64url text without its padding; empty if it can't be decoded."""
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if re.search("[-_]", text) else None, validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(header: str, claims: str) -> bool:
    try:
        head, body = json.loads(decoded(header)), json.loads(decoded(claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def base64_keys(text: str, start: int, end: int) -> Iterator[Span]:
    """Private keys in the base64 lines text[start:end]; each begins with a line."""
    lines = [m.span(1) for m in LINE.finditer(text, start, end)]
    body = "".join(text[a:b] for a, b in lines)
    offsets = list(accumulate((b - a for a, b in lines), initial=0))
    done = 0
    for (first, _), offset in zip(lines, offsets, strict=False):
        head = decoded(body[offset : offset + 20])
        if offset < done or not (head.startswith(b"openssh-key-v1\0") or head[:1] == b"\x30" and 2 in head[2:7]):
            continue
        if size := private_key_size(Base64Bytes(body, offset)):
            done = offset + -(-size * 4 // 3)
            line = bisect_left(offsets, done) - 1
            last = lines[line][0] + done - offsets[line]
            while last < end and text[last] == "=":
                last += 1
            yield first, 4, last


def find_secrets(text: str) -> list[Span]:
    """(start, kind number, end) of all secrets in code points, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    for m in BASE64.finditer(text):
        spans += base64_keys(text, m.start(), m.end())
    for m in HEX_BYTES.finditer(text):
        if size := private_key_size(bytes.fromhex(m[0])):
            spans.append((m.start(), 4, m.start() + 2 * size))
    return sorted(spans)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _suspects(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts.fill_null(""), MAY_HOLD)).to_pylist()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, texts = batch.num_rows, batch.column("text")
        counts, base, spans = [[0] * n for _ in range(3)], [NO_SPANS] * n, [""] * n
        for i in _suspects(texts):
            found = find_secrets(texts[i].as_py())
            for kind in range(3):
                counts[kind][i] = sum(s[1] == kind for s in found)
            base[i] = hashlib.sha256(joined([s for s in found if s[1] < 3]).encode()).hexdigest()
            spans[i] = joined(found)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (*counts, base, spans))], schema=REPORT)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """The secrets of every document row (doc_id, text; other columns are ignored).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of these
    three kinds) and spans: ``kind:start:end`` of all kinds, by start, then kind,
    comma-joined, in code points with an exclusive end. A null text is empty.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _report, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def blanked(text: str, mark: str) -> str:
    """``text`` with every run of overlapping secrets replaced by ``mark``."""
    parts, done, covered = [], 0, -1
    for start, _, end in find_secrets(text):
        if start >= covered:
            parts += [text[done:start], mark]
        covered = done = max(covered, end)
    return "".join(parts) + text[done:]


def remove_secrets(documents: DataFrame, mark: str = "<secret>") -> DataFrame:
    """All document rows and columns, with the secrets in ``text`` replaced by ``mark``.

    Null texts stay null. A column n_chars, if there is one, is brought up to date.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, place = batch.column("text"), batch.schema.get_field_index("text")
            found = _suspects(texts)
            if found:
                fresh = pa.array([blanked(texts[i].as_py(), mark) for i in found], texts.type)
                mask = pc.is_in(pa.array(range(batch.num_rows)), pa.array(found))
                batch = batch.set_column(place, batch.schema.field(place), pc.replace_with_mask(texts, mask, fresh))
            yield batch

    cleaned = documents.mapInArrow(clean, documents.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else cleaned
