"""Secret scan: known credential formats, and strings that their surroundings don't explain.

A string near a word such as ``key`` is compressed behind the text around it, with a dictionary of
common identifiers and code. Words, paths and repeated names then cost a few bytes; random
credentials cost nearly as much as they are long.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A string of a credential's length; a sensitive word must stand shortly before it, or before the
# string that it continues after a dot or a line break, which may be escaped.
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
JOINT = re.compile(r"\.|[ \t]*(?:\r\n?|\n)[ \t]*|\\(?:r\\)?(?=n)")
SENSITIVE = re.compile(r"key|pass|pwd|secret|token|auth|bearer|credential|private|signature",
                       re.IGNORECASE | re.ASCII)
BEFORE, AROUND = 48, 256  # characters searched for a sensitive word, and compressed as context
NOVEL = 0.7  # least compressed bytes for each byte of a reported string
NOVEL_BESIDE = 0.64  # the same for a part that adjoins one with NOVEL: random lines vary by so much
KINDS = ("assign", "access", "hex", "novel")
IDENTIFIERS = b"""
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx
import from return class def function public private static void int string boolean null true false
if else for while try except finally raise throw new self this const let var async await lambda
request response client server session connection database config settings environment production
password username token secret api_key access_key private_key public_key client_id client_secret
authorization authentication bearer credential signature certificate example placeholder changeme
your_api_key_here your-access-token insert_password_here http:// https:// www. .com .org /usr/local/
/etc/ /home/ /var/lib/ application/json text/html index user_id created_at updated_at description
"""
SPANS = ArrayType(StructType().add("start", IntegerType()).add("kind", IntegerType())
                  .add("end", IntegerType()))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strings in a known credential format, kinds numbered as KINDS."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


class Novelty:
    """Compressed bytes that a string adds to the text before it."""

    def __init__(self) -> None:
        words = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False)

    def __call__(self, context: str, string: str) -> int:
        known = context.encode()
        return (len(self.compressor.compress(known + string.encode()))
                - len(self.compressor.compress(known)))


def novel_spans(text: str, known: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int, int]]:
    """Spans of further strings, in a sensitive context, that compress badly behind their context.

    The lines of a key and the parts of a token share the sensitive context of the first one.
    """
    parts, joined = [], -1  # joined: where a string continues a sensitive one
    for m in LONG.finditer(text):
        start, end = m.span()
        if start != joined and not SENSITIVE.search(text, max(0, start - BEFORE), start):
            continue
        share = 0.0
        if not any(s < end and start < e for s, _, e in known):
            context = text[max(0, start - AROUND):start] + text[end:end + AROUND]
            share = novelty(context, m[0]) / len(m[0])
        parts.append((start, end, share, start == joined))
        joint = JOINT.match(text, end)
        joined = joint.end() if joint else -1
    spans = []
    for i, (start, end, share, continues) in enumerate(parts):
        beside = [parts[i - 1][2]] if continues else []
        beside += [x[2] for x in parts[i + 1:i + 2] if x[3]]
        if share >= (NOVEL_BESIDE if max(beside, default=0) >= NOVEL else NOVEL):
            spans.append((start, 3, end))
    return spans


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """All spans of each text by start, then kind, in characters (code points), end exclusive."""
    novelty = Novelty()
    found = []
    for text in texts:
        base = base_spans(text or "")
        found.append([{"start": s, "kind": k, "end": e}
                      for s, k, e in sorted(base + novel_spans(text or "", base, novelty))])
    return pd.Series(found)


@F.pandas_udf(StringType())
def _masked(texts: pd.Series, spans: pd.Series, mask: pd.Series) -> pd.Series:
    out = []
    for text, own, by in zip(texts, spans, mask):
        parts, at = [], 0
        for span in own if text else []:
            if span["end"] > at:
                if span["start"] >= at:
                    parts += [text[at:span["start"]], by]
                at = span["end"]
        out.append("".join(parts) + text[at:] if text else text)
    return pd.Series(out)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, kind, end) in column ``into``; null and empty texts have
    none. A column of that name is replaced."""
    return docs.withColumn(into, secret_spans(F.col(text)))


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with ``mask`` in the place of each span, overlapping ones as one."""
    return _masked(text, spans, F.lit(mask))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
