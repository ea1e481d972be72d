"""Find credentials in texts, and confirm encoded ones by their structure.

Three plain patterns report assignments to secret-like names, access key ids and long hex
runs. Encoded candidates are decoded and reported only if their structure holds: key files
and bare base64 or hex must be nested tag-length-value records (or length-prefixed key
fields) that fill their bytes exactly, and a signed token must begin with a JSON header that names its
algorithm. Spans count characters, their end exclusive. A null text is empty.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgrid.sources.tables import read_table

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
_KEY_FILE = re.compile(r"-----BEGIN ((?:[A-Z0-9]+ )*PRIVATE KEY)-----(?:(?:\\n|\s)+Proc-Type: 4,ENCRYPTED(?:\\n|\s)+DEK-Info: [A-Z0-9-]+,([0-9A-F]+))?"
                       r"([A-Za-z0-9+/=\s\\]+)-----END \1-----")
_BASE64 = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
_HEX_ANY = re.compile(r"[0-9A-Fa-f]{64,}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "token", "key_file", "key_base64", "key_hex")

_FOUND = T.StructType([*(T.StructField(f"n_{kind}", T.LongType()) for kind in BASE_KINDS),
                       T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])

_OPENSSH = b"openssh-key-v1\0"
# Object identifiers of password-based encryption begin like this: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))


def _decode(text: str) -> bytes:
    """Bytes of base64 text in either alphabet, or none."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _records(data: bytes, begin: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag, begin and end of the records that fill ``data[begin:end]``; None if they don't."""
    out = []
    while begin < end:
        if begin + 2 > end:
            return None
        tag, size, begin = data[begin], data[begin + 1], begin + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or begin + width > end:
                return None
            size, begin = int.from_bytes(data[begin:begin + width], "big"), begin + width
        if begin + size > end:
            return None
        out.append((tag, begin, begin + size))
        begin += size
    return out


def is_key(data: bytes) -> bool:
    """Whether the bytes are a private key: a sequence that begins with a small version number
    and holds key material, its nested lengths exact; the same encrypted, as a method of password-based
    encryption and the encrypted bytes; or named fields with length prefixes."""
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data)
    outer = _records(data, 0, len(data)) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _records(data, *outer[0][1:])
    if inner and [tag for tag, _, _ in inner] == [0x30, 4]:
        method = _records(data, *inner[0][1:])
        return bool(method) and method[0][0] == 6 and data[method[0][1]:method[0][2]].startswith(_PASSWORD_BASED)
    if not inner or len(inner) < 2 or inner[0][0] != 2 or inner[0][2] - inner[0][1] != 1:
        return False
    nested = all(tag != 0x30 or _records(data, begin, end) is not None for tag, begin, end in inner)
    return nested and any(tag in (2, 4) and end - begin >= 16 for tag, begin, end in inner[1:])


def _is_key_file(salt: str | None, body: str) -> bool:
    """Whether the body of a key file is a key. If the file names a cipher and its salt, the body has
    no structure of its own but fills whole cipher blocks."""
    data = _decode(re.sub(r"\\n|\s", "", body))
    return len(data) >= 16 and len(data) % 8 == 0 if salt else is_key(data)


def _is_signed_token(header: str, payload: str) -> bool:
    try:
        head = json.loads(_decode(header))
        json.loads(_decode(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the plain patterns match."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def confirmed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of encoded candidates whose structure holds."""
    found = []
    if "." in text and "ey" in text:
        found += [(m.start(), 3, m.end()) for m in _TOKEN.finditer(text) if _is_signed_token(m[1], m[2])]
    if "-----BEGIN " in text:
        found += [(m.start(), 4, m.end()) for m in _KEY_FILE.finditer(text) if _is_key_file(m[2], m[3])]
    files = [(begin, end) for begin, kind, end in found if kind == 4]
    for kind, pattern, decode in ((5, _BASE64, _decode), (6, _HEX_ANY, lambda x: bytes.fromhex(x[:len(x) // 2 * 2]))):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)
                  if is_key(decode(m[0])) and not any(a <= m.start() < b for a, b in files)]
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{begin}:{end}" for begin, kind, end in sorted(spans))


def scan_column(column: pa.Array) -> pa.Array:
    rows = []
    for text in column:
        text = text.as_py() or ""
        base = base_spans(text)
        counts = [sum(kind == k for _, kind, _ in base) for k in range(len(BASE_KINDS))]
        rows.append([*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + confirmed_spans(text))])
    columns = zip(*rows) if rows else [[]] * len(_FOUND)
    types = [pa.int64()] * len(BASE_KINDS) + [pa.string()] * 2
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _FOUND.names)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: counts of the plain patterns' matches, a digest of their spans,
    and ``spans``, all spans as ``kind:start:end`` in order."""
    def scan(text: pa.Array) -> pa.Array:
        return scan_column(text)

    found = F.arrow_udf(scan, _FOUND)(F.col("text")).alias("found")
    return documents.select("doc_id", found).select("doc_id", "found.*")


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    out, at = [], 0
    for begin, _, end in sorted(base_spans(text) + confirmed_spans(text)):
        if begin >= at:
            out += [text[at:begin], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with secrets replaced in ``text`` and ``n_chars``, if there, brought up to date."""
    def clean(column: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact(t) for t in column.to_pylist()], pa.string())

    cleaned = documents.withColumn("text", F.arrow_udf(clean, T.StringType())(F.col("text")))
    if "n_chars" not in documents.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of a data folder."""
    return scan_secrets(read_table(spark, folder, "documents"))
