"""SentencePiece encoding and decoding with a unigram model.

A text's pieces are those with the highest sum of log scores (Viterbi). Pieces
are looked up in a double-array trie. A character that no piece covers becomes
one byte piece for each of its UTF-8 bytes. White space is written as the
marker "▁"; decoding turns it back, and undoes the one marker that encoding
puts before the text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from math import inf, log

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import read

MARKER = "▁"
# What a character without a piece costs beside the rarest piece.
UNKNOWN_PENALTY = 10.0
# Encoded words are kept until there are so many, and texts are encoded in blocks of about so many characters.
KNOWN_WORDS = 500_000
BLOCK_CHARS = 600_000
LONG_WORD = 64
# Pieces have markers at their start only, so a new word begins at each marker after another character.
_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")


# Bytes of a UTF-8 character by its first byte.
_WIDTHS = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])


class Trie:
    """A double-array trie over byte strings, each with an id and a score.

    The child of state s for byte b is t = base[s] + b if check[t] == s. States
    where a string ends hold its id and score; the others hold minus infinity.
    """

    def __init__(self, strings: dict[bytes, tuple[int, float]]):
        keys = sorted(strings)
        self.base, self.check = [0] * 1024, [-1] * 1024
        self.ids, self.scores = {}, {}
        self.check[0] = 0
        # State, first and last key below it, and depth. From slot 256 on, any byte can reach the first free slot.
        free, todo = 256, [(0, 0, len(keys), 0)]
        while todo:
            state, low, high, depth = todo.pop()
            if low < high and len(keys[low]) == depth:
                self.ids[state], self.scores[state] = strings[keys[low]]
                low += 1
            children = []
            while low < high:
                byte, end = keys[low][depth], low + 1
                while end < high and keys[end][depth] == byte:
                    end += 1
                children.append((byte, low, end))
                low = end
            if not children:
                continue
            while free < len(self.check) and self.check[free] != -1:
                free += 1
            base = free - children[0][0]
            while True:
                if base + 256 > len(self.check):
                    self.base += [0] * len(self.base)
                    self.check += [-1] * len(self.check)
                if all(self.check[base + byte] == -1 for byte, _, _ in children):
                    break
                base += 1
            self.base[state] = base
            for byte, low, end in children:
                self.check[base + byte] = state
                todo.append((base + byte, low, end, depth + 1))
        # A lookup adds up to 255 to any base and must stay within the arrays.
        self.base += [0] * 256
        self.check += [-1] * 256
        self.gain = [self.scores.get(state, -inf) for state in range(len(self.check))]


@dataclass
class PieceModel:
    """A trie of pieces, the bytes each piece id stands for, and the ids of the 256 byte pieces."""

    trie: Trie
    texts: list[bytes]
    byte_ids: list[int]

    def __post_init__(self) -> None:
        self.unknown = min(self.trie.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.arrays = np.array(self.trie.base, np.int32), np.array(self.trie.check, np.int32), np.array(self.trie.gain)
        self.state_ids = np.full(len(self.trie.check), -1, np.int32)
        self.state_ids[list(self.trie.ids)] = list(self.trie.ids.values())

    def encode(self, texts: list[str], known: dict[str, bytes] | None = None) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty one. `known` keeps encoded words between calls."""
        known = {} if known is None else known
        words = [_WORD.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = list(set(chain.from_iterable(words)).difference(known))
        known.update(zip(new, self.encode_words([w.encode() for w in new]), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, ws)), np.int32) for ws in words]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The best pieces of each word, as bytes of 32-bit ids."""
        found = iter(self._best_of_all([w for w in words if len(w) <= LONG_WORD]))
        return [next(found) if len(w) <= LONG_WORD else array("i", self.best_pieces(w)).tobytes() for w in words]

    def _best_of_all(self, words: list[bytes]) -> list[bytes]:
        """`best_pieces` of many short words, packed, one position of all words at a time."""
        if not words:
            return []
        base, check, gain = self.arrays
        data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int32)  # no piece holds a zero byte
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        firsts = np.cumsum(sizes + 1) - sizes - 1
        best, starts, states = np.full(len(data), -inf), np.zeros(len(data), np.int64), np.full(len(data), -1)
        best[firsts] = 0.0

        def improve(ends: np.ndarray, scores: np.ndarray, begun: np.ndarray, state: np.ndarray | int) -> None:
            better = scores > best[ends]
            at = ends[better]
            best[at], starts[at] = scores[better], begun[better]
            states[at] = state if isinstance(state, int) else state[better]

        for offset in range(int(sizes.max())):
            begun = firsts[sizes > offset] + offset
            begun = begun[data[begun] & 0xC0 != 0x80]  # characters begin here
            character, reached = begun + _WIDTHS[data[begun]], best[begun]
            at, origin, score, state = begun, begun, reached, np.zeros(len(begun), np.int64)
            while len(at):
                following = base[state] + data[at]
                on = np.flatnonzero(check[following] == state)
                at, origin, score, state = at[on] + 1, origin[on], score[on], following[on]
                improve(at, score + gain[state], origin, state)
            improve(character, reached + self.unknown, begun, -1)

        # Walk back from the ends of all words and note each chosen piece where it starts.
        ids, at, first = np.full(len(data), -1, np.int32), firsts + sizes, firsts
        while len(at):
            start, state = starts[at], states[at]
            has = state >= 0
            ids[start[has]] = self.state_ids[state[has]]
            for low, high in zip(start[~has].tolist(), at[~has].tolist(), strict=True):
                ids[low:high] = [self.byte_ids[b] for b in data[low:high]]
            at, first = start[start > first], first[start > first]
        chosen = np.flatnonzero(ids >= 0)
        packed, lows, highs = ids[chosen].tobytes(), 4 * np.searchsorted(chosen, firsts), 4 * np.searchsorted(chosen, firsts + sizes)
        return [packed[low:high] for low, high in zip(lows.tolist(), highs.tolist(), strict=True)]

    def best_pieces(self, data: bytes) -> list[int]:
        """The ids with the highest sum of scores for a word."""
        size, base, check, gain = len(data), self.trie.base, self.trie.check, self.trie.gain
        best, starts, states = [-inf] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        best[0], start = 0.0, 0
        while start < size:
            reached, state, at = best[start], 0, start
            following = base[0] + data[at]
            while check[following] == state:
                state, at = following, at + 1
                if (score := reached + gain[state]) > best[at]:
                    best[at], starts[at], states[at] = score, start, state
                if at == size:
                    break
                following = base[state] + data[at]
            first = data[start]
            character = start + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            # Any piece for the character would have scored more than this.
            if (score := reached + self.unknown) > best[character]:
                best[character], starts[character], states[character] = score, start, -1
            start = character
        ids: list[int] = []
        while size:
            start, state = starts[size], states[size]
            ids += [self.trie.ids[state]] if state >= 0 else [self.byte_ids[b] for b in reversed(data[start:size])]
            size = start
        return ids[::-1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace").replace(MARKER, " ").removeprefix(" ")


def blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about BLOCK_CHARS characters."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file.

    Models built by merging pairs score a piece by its rank, 0, -1, -2 and so
    on. A unigram model needs log probabilities, which fall with the logarithm
    of the rank (Zipf's law), so ranks are turned into those.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    strings, texts, byte_ids = {}, [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        texts.append(piece.encode())
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts[i] = bytes([int(piece[3:5], 16)])
        elif "\0" not in piece and not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            strings[piece.encode()] = i, -log(2 - model.get_score(i))
    return PieceModel(Trie(strings), texts, byte_ids)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row of `docs`: doc_id, pieces (ids), n_pieces, and whether decoding gives the text back.

    `model_path` is read on the driver; the model's size is that of its
    vocabulary. Null and empty texts have no pieces. Only a text that holds the
    marker character itself does not come back as it was.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    @F.pandas_udf("pieces array<int>, exact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, known = shared.value, {}
        for batch in batches:
            for block in blocks(batch):
                pieces = model.encode(block, known)
                yield pd.DataFrame({"pieces": pieces, "exact": [model.decode(p) == t for p, t in zip(pieces, block, strict=True)]})

    encoded = docs.select("doc_id", encode("text").alias("e"))
    return encoded.select("doc_id", "e.pieces", F.size("e.pieces").cast("long").alias("n_pieces"), "e.exact")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_documents(read(spark, root, "documents"), default_model())
