"""Secrets in text: known key formats, and random strings found by how badly they tokenise.

A byte-pair vocabulary holds the letter groups that people write, so ordinary
words take few tokens for their length. Random strings have no such groups and
take a token for every one or two characters. Long unbroken strings below a
ratio of characters per token are therefore reported, unless they have the
form of a digest or an identifier, which look random but open nothing. In
strings above the ratio, such as URL paths, the stretches below it are.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import read
from tallyline.llm.toxicity import maximal_segments

KINDS = ("assign", "access", "hex", "random")
# Random base64 text has about 1.5 characters a token, words of European languages over 2.
MOST_CHARS_PER_TOKEN = 1.9
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests in hex (MD5, SHA-1, SHA-224 to SHA-512), UUIDs, and plain numbers.
_DIGEST = (
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
_KNOWN = re.compile(rf"(?:{_DIGEST}|[0-9+/_=-]+)")
_KNOWN_PART = re.compile(rf"(?<![A-Za-z0-9])(?:{_DIGEST})(?![A-Za-z0-9])")
_PART = re.compile(r"[A-Za-z0-9]+")
LEAST_CHARS = 20

Span = tuple[str, int, int]


def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines `base64-token rank`."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encoding = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def format_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the known formats; matches of a kind don't overlap."""
    found: list[Span] = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


def random_stretches(text: str, start: int, end: int, known: list[Span], count_tokens: Callable[[str], int]) -> list[Span]:
    """Spans of random strings within a longer one, from and to the signs that join its parts.

    A part counts for a stretch by how many characters its tokens lack to the
    ratio, and against it by how many they have more. Known formats, digests
    and identifiers are never inside a stretch.
    """
    taken = [(a, b) for _, a, b in known] + [m.span() for m in _KNOWN_PART.finditer(text, start, end)]
    parts = [m.span() for m in _PART.finditer(text, start, end)]
    scores = [
        -1e9 if any(a < right and left < b for a, b in taken) else MOST_CHARS_PER_TOKEN * count_tokens(text[left:right]) - (right - left)
        for left, right in parts
    ]
    spans = [(parts[a][0], parts[b - 1][1]) for a, b, _ in maximal_segments(np.array(scores))] if parts else []
    return [("random", a, b) for a, b in spans if b - a >= LEAST_CHARS and not _KNOWN.fullmatch(text, a, b)]


def random_spans(text: str, known: list[Span], count_tokens: Callable[[str], int]) -> list[Span]:
    """Spans of random strings that no known format covers."""
    found = []
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        if _KNOWN.fullmatch(m[0]):
            continue
        near = [s for s in known if s[1] < end and start < s[2]]
        if not near and end - start < MOST_CHARS_PER_TOKEN * count_tokens(m[0]):
            found.append(("random", start, end))
        else:
            found += random_stretches(text, start, end, near, count_tokens)
    return found


def written(spans: list[Span]) -> str:
    """kind:start:end by start, then kind in the order of KINDS, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))


def find_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, formats, randoms) per row of `docs`: its spans as text, see `written`.

    Positions are code points, the end exclusive. `vocabulary` is the path of
    a byte-pair rank file on the driver; the ranks, about a megabyte, go to the
    executors. Null and empty texts have no spans.
    """
    ranks, ready = docs.sparkSession.sparkContext.broadcast(load_ranks(vocabulary)), []

    @F.pandas_udf("formats string, randoms string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        if not ready:
            ready.append(token_counter(ranks.value))
        rows = []
        for text in texts:
            known = format_spans(text or "")
            rows.append((written(known), written(random_spans(text or "", known, ready[0]))))
        return pd.DataFrame(rows, columns=["formats", "randoms"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of the spans in known formats."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(read(spark, root, "documents"), vocabulary)
    counts = [F.regexp_count("formats", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    spans = F.filter(F.concat(F.split("formats", ","), F.split("randoms", ",")), lambda s: s != "")
    start = lambda span: F.split_part(span, F.lit(":"), F.lit(2)).cast("long")
    ordered = F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(start(s).alias("at"), s.alias("span")))), lambda s: s["span"]), ",")
    return found.select("doc_id", *counts, F.sha2(F.col("formats").cast("binary"), 256).alias("base_sha256"), ordered.alias("spans"))
