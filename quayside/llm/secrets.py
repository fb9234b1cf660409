"""Find credentials in text.

Three plain patterns (assignments, access keys, long hex strings) are always
reported. Base64 and hex runs are reported besides only when their decoded
bytes have the structure of a key: nested DER lengths that fit exactly,
length-prefixed SSH key fields, or a signed token whose header is JSON naming
an algorithm. Random-looking text without such structure stays unreported.
"""

import base64
import binascii
import json
import re
from collections.abc import Iterator
from itertools import accumulate, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("der_key", "ssh_key", "signed_token")
ORDER = {kind: i for i, kind in enumerate(BASE_KINDS + CONFIRMED_KINDS)}
SPAN = "array<struct<kind:string,start:int,end:int>>"

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

# An opening brace, encoded together with the quote or white space after it, gives these two letters.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
# Key bodies are often wrapped into lines, so single line ends may stand inside a run.
# A run can also hold what stands on the lines before or after a key.
BASE64_RUN = re.compile(r"[A-Za-z0-9+/]{20,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/]+")
MIN_LINE = 20
HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
MIN_KEY_BYTES = 24
SSH_TYPES = (b"ssh-", b"ecdsa-", b"sk-")
OPENSSH_MARK = b"openssh-key-v1\0"


def _der_end(data: bytes, at: int, end: int) -> int:
    """Where the DER value at ``at`` ends, or -1 if its length does not fit."""
    if at + 2 > end:
        return -1
    size, at = data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end:
            return -1
        size, at = int.from_bytes(data[at:at + width], "big"), at + width
    return at + size if at + size <= end else -1


def _is_der_key(data: bytes) -> bool:
    """A DER sequence filling the data, made of well-formed values, with an
    integer or an algorithm sequence first, as key encodings have it."""
    if len(data) < MIN_KEY_BYTES or data[0] != 0x30 or _der_end(data, 0, len(data)) != len(data):
        return False
    at = 2 + (data[1] & 0x7F if data[1] >= 0x80 else 0)
    first, values = data[at], 0
    while at < len(data):
        at = _der_end(data, at, len(data))
        if at < 0:
            return False
        values += 1
    return first in (0x02, 0x30) and values >= 2


def _field_ends(data: bytes, at: int = 0) -> Iterator[int]:
    """Where each of the length-prefixed fields from ``at`` on ends, as far as they fit."""
    while at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        if at > len(data):
            return
        yield at


def _is_ssh_key(data: bytes) -> bool:
    """Length-prefixed fields that fill the data and start with a key type,
    or the marker of the OpenSSH private key format."""
    if data.startswith(OPENSSH_MARK):
        return True
    ends = list(_field_ends(data)) if data[4:].startswith(SSH_TYPES) else []
    return len(ends) >= 2 and ends[-1] == len(data)


def _openssh_end(data: bytes) -> int:
    """Where an OpenSSH private key ends: after three fields, a number of keys,
    their public parts and the private part. 0 if that does not fit."""
    head = list(islice(_field_ends(data, len(OPENSSH_MARK)), 3))
    if len(head) == 3:
        keys = int.from_bytes(data[head[2]:head[2] + 4], "big")
        for i, end in enumerate(_field_ends(data, head[2] + 4)):
            if i == keys:
                return end
    return 0


def _key_kind(data: bytes) -> str | None:
    if _is_der_key(data):
        return "der_key"
    return "ssh_key" if _is_ssh_key(data) else None


def _decoded(body: str) -> bytes:
    body = body[:len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _possible_ends(body: str, at: int) -> list[int]:
    """Where a key starting at ``at`` can end by its own account, the likeliest first."""
    head, sizes, others = _decoded(body[at:at + 32]), [], []
    if head[0] == 0x30:
        sizes = [_der_end(head, 0, (len(body) - at) * 3 // 4)]
    elif head.startswith(OPENSSH_MARK):
        sizes, others = [_openssh_end(_decoded(body[at:]))], [len(body)]
    elif head[4:].startswith(SSH_TYPES):
        data = _decoded(body[at:])
        sizes = list(_field_ends(data))
        # Another key may follow on the next line.
        last = next((i for i, end in enumerate(sizes) if data[end + 4:end + 12].startswith(SSH_TYPES)), len(sizes))
        sizes = sizes[last:0:-1]
    return [at - (-4 * size // 3) for size in sizes] + others


def _base64_keys(run: str) -> Iterator[tuple[str, int, int]]:
    """The keys of a run as (kind, start, end). Each starts with the run or a
    line and ends with a line, where its own lengths say so."""
    lines = [m.span() for m in BASE64_LINE.finditer(run)]
    body = "".join([run[a:b] for a, b in lines])
    places = list(accumulate((b - a for a, b in lines), initial=0))
    ends = dict(zip(places[1:], [b for _, b in lines[:-1]] + [len(run)]))
    done = 0
    for at, (start, end) in zip(places, lines):
        if at < done or end - start < MIN_LINE:
            continue
        for stop in _possible_ends(body, at):
            if stop in ends and (kind := _key_kind(_decoded(body[at:stop]))):
                yield kind, start, ends[stop]
                done = stop
                break


def _is_signed_token(header: str) -> bool:
    try:
        parsed = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end), by start, then kind."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    # The remaining kinds need an unbroken run; most texts have no word that long.
    if max(map(len, text.split()), default=0) >= 20:
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        found += [("signed_token", *m.span()) for m in TOKEN.finditer(text) if _is_signed_token(m[1])]
        for m in HEX_RUN.finditer(text):
            if kind := _key_kind(bytes.fromhex(m[0])):
                found.append((kind, *m.span()))
        for m in BASE64_RUN.finditer(text):
            found += [(kind, m.start() + a, m.start() + b) for kind, a, b in _base64_keys(m[0])]
    return sorted(set(found), key=lambda s: (s[1], ORDER[s[0]], s[2]))


def secret_spans(text: Column) -> Column:
    """The secrets of each text: kind, start and end (code points, end
    exclusive), by start, then kind. A null or empty text has none."""
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)] for t in texts])
    return F.pandas_udf(spans, SPAN)(text)


def redact(text: Column, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping ones
    become one mask. Null stays null."""
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            parts, at = [], 0
            for _, start, end in find_spans(t):
                if start >= at:
                    parts += [t[at:start], mask]
                at = max(at, end)
            out.append("".join(parts) + t[at:] if parts else t)
        return pd.Series(out, dtype=object)
    return F.pandas_udf(masked, "string")(text)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, the secrets of its whole text.

    Repeated rows give repeated rows, a null id stays null, and other columns
    of ``docs`` are not read, so their names cannot clash.
    """
    return docs.select(F.col(id_column), secret_spans(F.col(text_column)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
