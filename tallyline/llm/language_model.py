"""A trigram language model with Katz backoff, counted and applied by shuffles.

Words seen in training have Good-Turing discounted counts; the discounted mass
goes to one class of unknown words. Pairs and triples of words seen in training
have discounted probabilities of their own, those seen once too. Any other word
after a context has its probability after the context without its first word,
times the context's backoff weight, and so on down to single words. The weights
are computed from the exact remaining masses, so the probabilities after each
context add up to one.

The tables are larger than memory, so documents don't look words up in them.
Documents are encoded in chunks of about a million tokens instead. Each chunk
lists its distinct n-grams once, as sorted 64-bit hashes, and sends
each range of hashes to the task that counts it. The answer is just the counts
in the order of the list, mostly ones and zeros that pack well. There is no
row per word, and a frequent word is listed once a chunk like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import id_bucket, read, stored

CHUNK_TOKENS = 1_000_000
# Hashes are dealt out to tasks in ranges of about so many tokens' worth.
RANGE_TOKENS = 2_000_000
# Counts up to this one are discounted.
DISCOUNTED = 5
# Their discount needs how many words have the next count too; higher ones are tallied together.
TALLIED = DISCOUNTED + 3
SMOOTHING = 0.1
# The token after the last word of a document, also the context of the first; no word contains white space.
END = b"\n"
# Words in the longest n-grams. The first word of a document has only the end before it as context.
ORDER = 3


def _pack(values: np.ndarray) -> bytes:
    """64-bit values as compressed bytes, the first byte of all values first, so that leading zeros vanish."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def encode_chunks(docs: DataFrame, training: Column) -> DataFrame:
    """The documents as arrays of word numbers, in chunks of about a million tokens.

    A row has the chunk's doc ids (as text), which of them are for training,
    their lengths in tokens, the sorted hashes of its distinct words, and the
    place of each token's word among those. A document is never split.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, ids, train, lengths, codes, numbers = TaskContext.get().partitionId() << 24, [], [], [], [], {}

        def row() -> pd.DataFrame:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            order = np.argsort(hashes)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            packed = {"words": [_pack_sorted(hashes[order])], "codes": [_pack(place[np.array(codes, np.int64)])]}
            return pd.DataFrame({"chunk": [chunk], "ids": [ids], "train": [train], "lengths": [lengths]} | packed)

        for batch in batches:
            for doc_id, good, text in zip(batch["id"], batch["train"], batch["text"], strict=True):
                words = (text or "").encode().lower().split()
                words.append(END)
                codes += [numbers.setdefault(w, len(numbers)) for w in words]
                ids.append(doc_id)
                train.append(bool(good))
                lengths.append(len(words))
                if len(codes) >= CHUNK_TOKENS:
                    yield row()
                    chunk, ids, train, lengths, codes, numbers = chunk + 1, [], [], [], [], {}
        if ids:
            yield row()

    rows = docs.select(F.col("doc_id").cast("string").alias("id"), F.coalesce(training, F.lit(False)).alias("train"), "text")
    return rows.mapInPandas(encode, "chunk long, ids array<string>, train array<boolean>, lengths array<int>, words binary, codes binary")


class Chunk:
    """An encoded chunk: its distinct n-grams for each n, in the order of their hashes.

    `ends[n]` are the tokens at which an n-gram ends, `codes[n]` the place of
    that n-gram by token. `context[n]` and `shorter[n]` have, for each n-gram,
    the places of its first and its last n - 1 words among the shorter ones.
    The last `spare` bits of the hashes of pairs and longer ones are zero.
    """

    def __init__(self, row: pd.Series, spare: int):
        self.ids, self.lengths = row["ids"], np.asarray(row["lengths"], np.int64)
        words, codes = _unpack_sorted(row["words"]), _unpack(row["codes"]).astype(np.int32)
        self.train = np.repeat(np.asarray(row["train"], np.float32), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.keys, self.codes, self.ends = {1: words}, {1: codes}, {1: np.arange(len(codes), dtype=np.int32)}
        self.context, self.shorter = {1: np.zeros(len(words), np.int32)}, {1: np.zeros(len(words), np.int32)}
        before = self.ends[1] - np.repeat(self.starts.astype(np.int32), self.lengths)
        hashes = last = words[codes]
        for n in range(2, ORDER + 1):
            # All documents finish with an end, so the token before a document, or before the chunk, is one.
            hashes = np.roll(hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + last
            hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            hashes &= ~np.uint64((1 << spare) - 1)
            ends = np.flatnonzero(before >= n - 2).astype(np.int32)
            self.keys[n], at, places = np.unique(hashes[ends], return_index=True, return_inverse=True)
            self.ends[n], self.codes[n] = ends, np.zeros(len(codes), np.int32)
            self.codes[n][ends] = places
            self.context[n], self.shorter[n] = self.codes[n - 1][ends[at] - 1], self.codes[n - 1][ends[at]]

    def wanted(self, n: int, counts: dict[int, np.ndarray]) -> np.ndarray:
        """Which contexts of n-grams need a backoff weight: known ones before a word that never followed them."""
        wanted = np.zeros(len(self.keys[n - 1]), bool)
        wanted[self.context[n][counts[n] == 0]] = True
        return wanted & (counts[n - 1] > 0)


def _ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The ranges of hashes that have keys, and where in the sorted `keys` they are."""
    ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64), side="right")
    return ((part, slice(low, high)) for part, (low, high) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if low < high)


def ask(chunks: DataFrame, bits: int, spare: int) -> DataFrame:
    """(kind, part, chunk, keys, seen): each chunk's n-grams by n and range of hashes.

    seen is the count in training, doubled, and one more if other documents have the n-gram too.
    """

    def ngrams(row: pd.Series) -> pd.DataFrame:
        chunk, rows = Chunk(row, spare), []
        for n, keys in chunk.keys.items():
            codes, train = chunk.codes[n][chunk.ends[n]], chunk.train[chunk.ends[n]]
            seen = 2 * np.bincount(codes, train, len(keys)).astype(np.int64) + (np.bincount(codes, 1 - train, len(keys)) > 0)
            rows += [(n, part, row["chunk"], _pack_sorted(keys[at]), _pack(seen[at])) for part, at in _ranges(keys, bits)]
        return pd.DataFrame(rows, columns=["kind", "part", "chunk", "keys", "seen"])

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A chunk is let go before the next one is unpacked.
        for batch in batches:
            yield from (ngrams(row) for _, row in batch.iterrows())

    return chunks.mapInPandas(listed, "kind int, part long, chunk long, keys binary, seen binary")


def count_keys(asked: DataFrame) -> DataFrame:
    """(kind, part, chunk, counts, tally): the answers to `ask`, in the order of its keys.

    A count is that of all training documents, times four. It is two more if
    other documents have the n-gram too, and one more in all chunks but one,
    which answers for the n-gram. tally has how many n-grams of the range were
    seen 0, 1, 2 ... times, the last for all higher counts, and after those
    their tokens.
    """

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        lists = [_unpack_sorted(k) for k in rows["keys"]]
        seen = np.concatenate([_unpack(s) for s in rows["seen"]])
        keys = np.concatenate(lists)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        totals = np.add.reduceat(seen[order] >> 1, first)
        found = 4 * totals + 2 * np.bitwise_or.reduceat(seen[order] & 1, first)
        counts = np.empty(len(keys), np.int64)
        counts[order] = np.repeat(found + 1, np.diff(first, append=len(keys)))
        counts[order[first]] = found
        size = np.minimum(totals, TALLIED - 1)
        tally = [*np.bincount(size, minlength=TALLIED), *np.bincount(size, totals, TALLIED).astype(np.int64)]
        blocks = np.split(counts, np.cumsum([len(k) for k in lists])[:-1])
        return rows[["kind", "part", "chunk"]].assign(counts=[_pack(b) for b in blocks], tally=[tally] + [None] * (len(rows) - 1))

    return asked.groupBy("kind", "part").applyInPandas(count, "kind int, part long, chunk long, counts binary, tally array<long>")


def _joined(blocks: pd.Series, dtype: type = np.int64) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *(_unpack(b, dtype) for b in blocks)])


def _chunk(blocks: pd.DataFrame, spare: int) -> Chunk:
    return Chunk(blocks[blocks["kind"].isna()].iloc[0], spare)


def _answers(blocks: pd.DataFrame) -> dict[int, np.ndarray]:
    blocks = blocks.sort_values("part")
    return {n: _joined(blocks[blocks["kind"] == n]["counts"]) for n in range(1, ORDER + 1)}


def good_turing(counts: dict[int, int]) -> list[float]:
    """Factor for each count from 0 to DISCOUNTED + 1, the last for all larger ones.

    A count r becomes (r + 1) * n[r + 1] / n[r], n being how many n-grams have
    that count. Where the data give no factor between 0 and 1, as in tiny
    corpora, half a count is taken off.
    """
    factors = [0.0] * (DISCOUNTED + 2)
    factors[-1] = 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = (r + 1) * counts.get(r + 1, 0) / (r * counts[r]) if counts.get(r) else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class Model:
    """The discount factors and totals of a model; its tables stay distributed."""

    def __init__(self, tallies: dict[int, list[int]]):
        tallies = {n: tallies.get(n, [0] * 2 * TALLIED) for n in range(1, ORDER + 1)}
        self.total, self.distinct = sum(tallies[1][TALLIED:]), sum(tallies[1][1:TALLIED])
        self.factors = {n: np.array(good_turing(dict(enumerate(t[:TALLIED])))) for n, t in tallies.items()}
        # One token is set aside, so that unknown words have some probability even if nothing is discounted.
        self.unknown = 1 - float(np.dot([*self.factors[1], 1.0], tallies[1][TALLIED:])) / (self.total + 1)

    def mass(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Discounted counts of n-grams; over the context's count plus one they are probabilities."""
        return counts * self.factors[n][np.minimum(counts, DISCOUNTED + 1)]


def context_masses(counted: DataFrame, model: Model, bits: int, spare: int) -> DataFrame:
    """(kind, part, chunk, mass, shorter): what backoff weights are made of, for the contexts that each chunk wants.

    mass sums the discounted counts of all n-grams that begin with the context,
    shorter those of the same n-grams without their first word. `counted` has
    the chunks and the answers to them. Training documents hold no unseen
    n-grams, so only contexts that other documents have are summed.
    """

    def shares(blocks: pd.DataFrame) -> pd.DataFrame:
        chunk, answers, rows = _chunk(blocks, spare), _answers(blocks), []
        seen = {n: a >> 2 for n, a in answers.items()}
        for n in range(2, ORDER + 1):
            own = np.flatnonzero((seen[n] > 0) & (answers[n] & 1 == 0))
            keys, context = chunk.keys[n - 1], chunk.context[n][own]
            mass = np.bincount(context, model.mass(n, seen[n][own]), len(keys))
            shorter = np.bincount(context, model.mass(n - 1, seen[n - 1][chunk.shorter[n][own]]), len(keys))
            wanted, asked = chunk.wanted(n, seen), (mass > 0) & (answers[n - 1] & 2 > 0)
            for part, at in _ranges(keys, bits):
                some = asked[at]
                packed = _pack_sorted(keys[at][some]), _pack(mass[at][some]), _pack(shorter[at][some]), _pack_sorted(keys[at][wanted[at]])
                rows.append((n, part, blocks["chunk"].iloc[0], *packed))
        return pd.DataFrame(rows, columns=["kind", "part", "chunk", "keys", "mass", "shorter", "wanted"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        keys, places = np.unique(np.concatenate([_unpack_sorted(k) for k in rows["keys"]]), return_inverse=True)
        sums = {name: np.append(np.bincount(places, _joined(rows[name], np.float64), len(keys)), 0.0) for name in ("mass", "shorter")}
        found: dict[str, list[bytes]] = {name: [] for name in sums}
        for data in rows["wanted"]:
            wanted = _unpack_sorted(data)
            at = np.searchsorted(keys, wanted)
            at[np.append(keys, np.uint64(0))[at] != wanted] = len(keys)
            for name, values in sums.items():
                found[name].append(_pack(values[at]))
        return rows[["kind", "part", "chunk"]].assign(**found)

    shared = counted.groupBy("chunk").applyInPandas(shares, "kind int, part long, chunk long, keys binary, mass binary, shorter binary, wanted binary")
    return shared.groupBy("kind", "part").applyInPandas(add_up, "kind int, part long, chunk long, mass binary, shorter binary")


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Per row of `docs`: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from rows where `training` is true and scores all. score
    is the log10 probability of the document, its end included; base_score is
    that of a model of single words with additive smoothing. Null texts count
    as empty and consist of the end alone. Without training rows every token
    is of the unknown class, which then has probability one.
    """
    chunks = stored(encode_chunks(docs, training), "language-model-chunks")
    tokens = chunks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    bits = max(4, (tokens // RANGE_TOKENS).bit_length())
    # With 18 bits more than it takes to number the tokens, one n-gram in 250,000 or fewer shares its hash.
    spare = max(0, min(16, 64 - 18 - tokens.bit_length()))
    answered = stored(count_keys(ask(chunks, bits, spare)), "language-model-counts", partition_by="kind")
    places = answered.where("tally is not null").select("kind", F.posexplode("tally")).groupBy("kind", "pos").agg(F.sum("col").alias("n"))
    tallies: dict[int, list[int]] = {}
    for r in places.orderBy("kind", "pos").collect():
        tallies.setdefault(r["kind"], []).append(r["n"])
    model = Model(tallies)
    # Chunks and answers in one table, so that both steps that need them together share one shuffle.
    counted = chunks.unionByName(answered.select("kind", "part", "chunk", "counts"), allowMissingColumns=True)

    def score(blocks: pd.DataFrame, masses: pd.DataFrame) -> pd.DataFrame:
        chunk, masses = _chunk(blocks, spare), masses.sort_values("part")
        seen = {0: np.array([model.total])} | {n: a >> 2 for n, a in _answers(blocks).items()}
        chances = np.log10(np.where(seen[1] > 0, model.mass(1, seen[1]) / (model.total + 1), model.unknown))
        scores = chances[chunk.codes[1]]
        for n in range(2, ORDER + 1):
            wanted, left = chunk.wanted(n, seen), []
            for name, size in (("mass", seen[n - 1] + 1), ("shorter", seen[n - 2][chunk.shorter[n - 1]] + 1)):
                sums = np.zeros(len(wanted))
                sums[wanted] = _joined(masses[masses["kind"] == n][name], np.float64)
                # At least the one token set aside is left, also if n-grams share a hash.
                left.append(np.maximum(1 - sums / size, 1 / size))
            weights = np.where(wanted, np.log10(left[0] / left[1]), 0.0)
            context = chunk.context[n]
            own = np.log10(np.maximum(model.mass(n, seen[n]), 1e-300) / (seen[n - 1][context] + 1))
            chances = np.where(seen[n] > 0, own, weights[context] + chances[chunk.shorter[n]])
            scores[chunk.ends[n]] = chances[chunk.codes[n][chunk.ends[n]]]
        base = np.log10((seen[1] + SMOOTHING) / (model.total + SMOOTHING * (model.distinct + 1)))
        sums = {"n_known": (seen[1] > 0).astype(np.int64)[chunk.codes[1]], "base_score": base[chunk.codes[1]], "score": scores}
        return pd.DataFrame({"id": chunk.ids, "n_tokens": chunk.lengths} | {name: np.add.reduceat(values, chunk.starts) for name, values in sums.items()})

    masses = context_masses(counted, model, bits, spare)
    scored = counted.groupBy("chunk").cogroup(masses.groupBy("chunk")).applyInPandas(score, "id string, n_tokens long, n_known long, base_score double, score double")
    doc_id = F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return scored.select(doc_id, "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def language_model(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document's text is, by a model of nine tenths of the documents."""
    held_out = id_bucket(F.col("doc_id"), 10) == 0
    scored = score_documents(read(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
