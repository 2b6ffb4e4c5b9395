"""Finds credentials in texts, and confirms encoded ones by their structure.

Patterns report assignments, access-key ids and long hexadecimal runs. Encoded
material is reported only once it has been taken apart: base64 and hexadecimal
candidates are decoded, and the bytes must parse as a key container (nested
lengths that add up exactly, a known key header) or, for signed tokens, as a
header naming its algorithm. Spans are in characters, end exclusive.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.tables import read_documents

#: Kinds of spans in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "signed_token", "private_key", "encoded_key")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
#: A match begins only where a run of its characters does, so that a long run is read once.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{2,}+\.[A-Za-z0-9_-]*+")
ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([^-]*)-----END \1-----")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
ANY_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
#: What may stand between the digits of an armoured key: white space and, where the
#: key is quoted in JSON or source code, escaped line breaks and other backslashes.
BREAKS = re.compile(r"\\+[nrt]?|\s+")

#: What a text must hold for any pattern above to match; linear-time, so that
#: most texts are passed over without being searched pattern by pattern.
TRIGGER = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]|[0-9a-f]{24}"
           r"|-----BEGIN |[A-Za-z0-9_-]{10}\.[A-Za-z0-9_-]{2,}\.|[A-Za-z0-9+/_-]{40}|[0-9A-Fa-f]{64}")

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def _unpacked(text: str) -> bytes | None:
    """Bytes of base64 text, of either alphabet and with or without padding."""
    body = re.sub(r"\s+", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _element(data: bytes, at: int, stop: int) -> tuple[int, int, int] | None:
    """Tag, content start and end of the length-prefixed element at ``at``, if
    it ends by ``stop``."""
    if at + 2 > stop:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > stop:
            return None
        length, start = int.from_bytes(data[start:start + size], "big"), start + size
        if length < 0x80:
            return None  # a long form where the short one is due
    return (tag, start, start + length) if start + length <= stop else None


def is_key_container(data: bytes) -> bool:
    """Whether bytes are a private key: an OpenSSH key header, or a sequence
    filling all bytes whose elements fill it and begin with a version number,
    followed by big integers, an algorithm or the key's octets."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return False
    at, tags, sizes = outer[1], [], []
    while at < outer[2]:
        part = _element(data, at, outer[2])
        if part is None:
            return False
        tags.append(part[0])
        sizes.append(part[2] - part[1])
        at = part[2]
    if len(tags) < 3 or tags[0] != 0x02 or sizes[0] != 1 or data[outer[1] + 2] > 1:
        return False
    return tags[1:3] == [0x30, 0x04] or tags[1] == 0x04 and sizes[1] >= 16 or (
        len(tags) >= 6 and set(tags[:6]) == {0x02} and max(sizes) >= 32)


def is_signed_token(text: str) -> bool:
    """Whether the first of a token's dotted parts is a header with an algorithm."""
    data = _unpacked(text.split(".", 1)[0])
    if not data or data[:1] != b"{":
        return False
    try:
        header = json.loads(data)
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Assignments, access-key ids and hexadecimal runs, leftmost first and
    never overlapping within a kind; those too short are dropped."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in LONG_HEX.finditer(text)]


def confirmed_spans(text: str) -> list[tuple[str, int, int]]:
    """Encoded secrets whose decoded structure confirms them."""
    spans = [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    covered = []
    for m in ARMOUR.finditer(text):
        if (data := _unpacked(BREAKS.sub("", m[2]))) and is_key_container(data):
            spans.append(("private_key", *m.span()))
            covered.append(m.span())
    found = [(m.span(), _unpacked(m[0])) for m in BASE64.finditer(text)]
    found += [(m.span(), bytes.fromhex(m[0][:len(m[0]) // 2 * 2])) for m in ANY_HEX.finditer(text)]
    taken = set()
    for (start, end), data in found:
        inside = any(a <= start and end <= b for a, b in covered)
        if data and not inside and (start, end) not in taken and is_key_container(data):
            taken.add((start, end))
            spans.append(("encoded_key", start, end))
    return spans


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of one text, by start and then in the order of KINDS."""
    if not text:
        return []
    return sorted(base_spans(text) + confirmed_spans(text),
                  key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _batch_spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    hit = pc.fill_null(pc.match_substring_regex(texts, TRIGGER), False).to_pylist()
    return [find_secrets(texts[i].as_py()) if is_hit else [] for i, is_hit in enumerate(hit)]


def secret_spans(text: Column | str) -> Column:
    """array<struct<kind, start, end>> for a text column; empty for null."""

    def spans_batch(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in _batch_spans(texts)]
        return pa.array(found, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(spans_batch, SPAN_TYPE, F.ArrowUDFType.SCALAR)(text)


def scan_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with column ``secrets``, replacing one of that name.

    Null and empty texts have none; repeated rows get the same spans; an empty
    table stays empty.
    """
    return docs.withColumn("secrets", secret_spans("text"))


def redact_documents(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    Overlapping spans become one mark. Only texts with secrets change. One function
    finds and masks them, so that a task needs one Python worker.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        changed = []
        for text, spans in zip(texts, _batch_spans(texts)):
            text, at, parts = text.as_py(), 0, []
            for _kind, start, end in spans:
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            changed.append("".join(parts) + text[at:] if parts else text)
        return pa.array(changed, pa.string())

    redact = F.arrow_udf(redact_batch, "string", F.ArrowUDFType.SCALAR)
    return docs.withColumn("text", redact("text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many pattern secrets it holds, and all spans as text."""
    scanned = scan_documents(read_documents(spark, data_dir).select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
    return scanned.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(F.filter(spans, lambda s: s.kind.isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))
