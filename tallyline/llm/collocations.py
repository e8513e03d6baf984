"""Find the phrases whose words belong together, by best-first branch and bound.

A phrase of two or three words scores by how often it occurs against its two
parts, a * a / (left * right), at the cut where that is least. Words and pairs
are counted first. A phrase that begins with the pair `a b` can't score more
than f(a b) / f(a), so only the pairs with the highest bounds are grown by a
word. The bar is lowered until it lies under the last phrase that is wanted,
ties included; pairs whose bound lies under the bar are never grown.

Documents are counted in chunks. Each sends a distinct phrase once, so a
frequent phrase is no heavier than another. Nearly all pairs are rare, and there
are almost as many as words in the documents. So pairs travel as two numbers,
packed into arrays, and only the frequent ones get their words back.

Which phrases are worth counting is told to the tasks in bit maps of fixed size.
Where two phrases share a bit, one more phrase is counted, over all documents
like the others, which changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count as count_up
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.corpus import read, stored

CHUNK_WORDS = 500_000
# Rows that a task hands over at once.
BATCH_ROWS = 100_000
# Pairs are added up in as many parts as it takes for each to get about so many.
PART_PAIRS = 1_000_000
# Bits in a map: 8 MB.
MAP_BITS = 1 << 26
LOWEST_COUNT = 10
PHRASES = 2000
# A longer phrase with this percentage of a phrase's occurrences replaces it.
ABSORBING_PERCENT = 50
SCALE = 1_000_000

# This byte never occurs in UTF-8, so it can mark where a piece of text ends.
END = b"\xff"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
MARKED = bytes.maketrans(PIECE_ENDS, END * len(PIECE_ENDS))


def tokens(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, A-Z in lower case, with END after each piece."""
    return text.lower().translate(MARKED).replace(END, b" " + END + b" ").split() + [END]


def with_ids(words: DataFrame) -> tuple[DataFrame, str]:
    """The distinct words of (lang, phrase) with an id that no two of them share, and the salt that makes these ids."""
    for salt in map(str, count_up()):
        known = words.withColumn("id", F.xxhash64(F.lit(salt), "lang", "phrase"))
        if known.groupBy("id").count().where("count > 1").count() == 0:
            return known, salt


def _word_ids(salt: str, lang: str, words: pa.Array) -> np.ndarray:
    """The ids of `with_ids`, unsigned."""
    seed = xxhash.xxh64_intdigest(lang, xxhash.xxh64_intdigest(salt, 42))
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False), repeat(seed)), np.uint64, len(words))


def _phrase_hash(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from the ids of their words: one array for the first words, one for the second ones, and so on."""
    total = words[0]
    for word in words[1:]:
        total = total * np.uint64(0x9E3779B97F4A7C15) + word
        total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total


def _bit(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where in a map of `size` bits the bit of each hash is: the 64-bit word, and the place in it."""
    places = (hashes >> np.uint64(20)).astype(np.int64) % size
    return places >> 6, places & 63


def bit_map(phrases: DataFrame, *ids: str) -> np.ndarray:
    """A map with the bits of all `phrases`, whose words have their ids in the columns `ids`."""
    size = MAP_BITS

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, place = _bit(_phrase_hash([column.to_numpy().view(np.uint64) for column in batch.columns]), size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.left_shift(1, place))], ["at", "bits"])

    parts = phrases.select(*ids).mapInArrow(bits, "at long, bits long").groupBy("at").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    whole = np.zeros(size >> 6, np.int64)
    whole[parts["at"].to_numpy()] = parts["bits"].to_numpy()
    return whole


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at, place = _bit(hashes, len(bits) << 6)
    return (bits[at] >> place) & 1 > 0


def _chunks(batches: Iterator[pa.RecordBatch], chunk_words: int) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """(lang, names, codes) of each chunk of (lang, text): its words as places in `names`, the first of which is END."""
    chunk: dict[str, list[bytes]] = defaultdict(lambda: [END])

    def ended() -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        while chunk:
            lang, words = chunk.popitem()
            encoded = pa.array(words, pa.binary()).dictionary_encode()
            del words
            yield lang, encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            words = tokens(text.as_py())
            chunk[lang] += words
            size += len(words)
            if size >= chunk_words:
                yield from ended()
                size = 0
    yield from ended()


def _starts(codes: np.ndarray, length: int) -> np.ndarray:
    """Where in `codes` the phrases of `length` words begin."""
    places = np.arange(len(codes))
    since_end = places - np.maximum.accumulate(np.where(codes == 0, places, 0))
    return np.flatnonzero(since_end >= length) - length + 1


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("lang", F.col("text").cast("binary").alias("text"))


def _named(lang: str, phrases: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for low in range(0, len(counts), BATCH_ROWS):
        some = phrases[low : low + BATCH_ROWS].cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(some)), some, pa.array(counts[low : low + BATCH_ROWS])], ["lang", "phrase", "count"])


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, count) of the words in `docs` (lang, text)."""
    chunk_words = CHUNK_WORDS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, names, codes in _chunks(batches, chunk_words):
            counts = np.bincount(codes, minlength=len(names))
            counts[0] = 0
            found = np.flatnonzero(counts)
            yield from _named(lang, names.take(pa.array(found)), counts[found])

    return _texts(docs).mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def packed_pairs(docs: DataFrame, salt: str, frequent: np.ndarray, parts: int) -> DataFrame:
    """(part, first, second, count): the pairs of each chunk of `docs` whose words are both in the map `frequent`.

    A row holds all pairs of a chunk that belong to one of the `parts`, as
    arrays of 64-bit ids of their words and of 32-bit counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    chunk_words = CHUNK_WORDS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, names, codes in _chunks(batches, chunk_words):
            ids = _word_ids(salt, lang, names)
            worth = _marked(shared.value, ids)
            start = _starts(codes, 2)
            start = start[worth[codes[start]] & worth[codes[start + 1]]]
            keys, counts = np.unique(codes[start] * len(names) + codes[start + 1], return_counts=True)
            first, second = (ids[code] for code in np.divmod(keys, len(names)))
            part = (_phrase_hash([first, second]) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            own, begin = np.unique(part[order], return_index=True)
            ends = np.append(begin, len(order))
            columns = [
                pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer((ends * data.itemsize).astype(np.int32)), pa.py_buffer(data[order])])
                for data in (first, second, counts.astype(np.int32))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(own), *columns], ["part", "first", "second", "count"])

    return _texts(docs).mapInArrow(pack, "part int, first binary, second binary, count binary")


def count_pairs(packed: DataFrame, lowest: int) -> DataFrame:
    """(first, second, count) of the pairs that occur `lowest` times or more in all rows of `packed_pairs`."""

    def add_up(part: pa.Table) -> pa.Table:
        columns = {name: np.frombuffer(b"".join(part[name].to_pylist()), kind) for name, kind in (("first", np.int64), ("second", np.int64), ("count", np.int32))}
        total = pa.table(columns).group_by(["first", "second"], use_threads=False).aggregate([("count", "sum")])
        return total.select(["first", "second", "count_sum"]).rename_columns(["first", "second", "count"]).filter(pc.field("count") >= lowest)

    return packed.groupBy("part").applyInArrow(add_up, "first long, second long, count long")


def count_triples(docs: DataFrame, salt: str, maps: dict[str, np.ndarray]) -> DataFrame:
    """(lang, phrase, count) of the phrases of three words in `docs` that are worth counting.

    Both pairs in them must be in the map `frequent`, and the first one in
    `starts` or the second one in `ends`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(maps)
    chunk_words = CHUNK_WORDS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, names, codes in _chunks(batches, chunk_words):
            ids = _word_ids(salt, lang, names)[codes]
            pairs = _phrase_hash([ids[:-1], ids[1:]])
            start, known = _starts(codes, 3), shared.value
            start = start[_marked(known["starts"], pairs[start]) | _marked(known["ends"], pairs[start + 1])]
            start = start[_marked(known["frequent"], pairs[start]) & _marked(known["frequent"], pairs[start + 1])]
            # Pairs are numbered anew, so that the products stay small.
            heads, head = np.unique(codes[start] * len(names) + codes[start + 1], return_inverse=True)
            keys, counts = np.unique(head * len(names) + codes[start + 2], return_counts=True)
            head, third = np.divmod(keys, len(names))
            words = (names.take(pa.array(code)) for code in (*np.divmod(heads[head], len(names)), third))
            yield from _named(lang, pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.binary())), counts)

    return _texts(docs).mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * a * a / (left * right)), exact for counts of up to 10**15."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(SCALE).cast("decimal(7,0)"), left * right)


# Parts of a phrase, as SQL.
FIRST, LAST = "substring_index(phrase, ' ', 1)", "substring_index(phrase, ' ', -1)"
FIRST_TWO, LAST_TWO = "substring_index(phrase, ' ', 2)", "substring_index(phrase, ' ', -2)"


def _with_count(phrases: DataFrame, part: str, counts: DataFrame, name: str) -> DataFrame:
    """`phrases` with the count of a part of each as `name`."""
    return phrases.withColumn("part", F.expr(part)).join(counts.select("lang", F.col("phrase").alias("part"), F.col("count").alias(name)), ["lang", "part"]).drop("part")


def _first(phrases: DataFrame, rows: int, *order: Column | str) -> DataFrame:
    """The first `rows` of each language, with their rank."""
    return phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= rows)


def score_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, first, second, a, l, r, score, bound): bound is the most that a phrase beginning with the pair can score."""
    heads = words.select("lang", F.col("id").alias("first"), F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = words.select(F.col("id").alias("second"), F.col("phrase").alias("tail"), F.col("count").alias("r"))
    found = pairs.withColumnRenamed("count", "a").join(heads, "first").join(tails, "second").withColumn("phrase", F.concat_ws(" ", "head", "tail"))
    score = _score(F.col("a"), F.col("l"), F.col("r")).alias("score")
    return found.select("lang", "phrase", "first", "second", "a", "l", "r", score, F.expr(f"a * {SCALE} div l").alias("bound"))


def score_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) at the cut with the lower score, the earlier one if they tie."""
    found = triples.withColumnRenamed("count", "a")
    for name, part, counts in (("l1", FIRST, words), ("r1", LAST_TWO, pairs), ("l2", FIRST_TWO, pairs), ("r2", LAST, words)):
        found = _with_count(found, part, counts, name)
    cuts = [F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    return found.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def not_absorbed(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """The pairs that no longer phrase replaces."""
    longer = triples.select("lang", F.explode(F.expr(f"array({FIRST_TWO}, {LAST_TWO})")).alias("phrase"), "count")
    longest = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = F.coalesce(100 * F.col("longer") < ABSORBING_PERCENT * F.col("a"), F.lit(True))
    return pairs.join(longest, ["lang", "phrase"], "left").where(kept).drop("longer")


def top_phrases(docs: DataFrame, phrases: int = PHRASES, lowest: int = LOWEST_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's best `phrases` phrases of two or three words.

    `docs` has lang and text. A null language is `und`, a null text empty. Only
    phrases with `lowest` occurrences count. a is a phrase's count, l and r
    those of its parts at the cut with the lowest score, n the number of words
    in the language. A pair is left out if a longer phrase around it has half
    of its occurrences. Ties go to the more frequent phrase, then by its bytes.
    Languages with fewer phrases have fewer rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every_word, salt = with_ids(stored(count_words(docs), "phrase-words"))
    sizes = every_word.groupBy("lang").agg(F.sum("count").alias("n"))
    words = every_word.where(F.col("count") >= lowest)
    parts = (every_word.agg(F.sum("count")).first()[0] or 0) // PART_PAIRS + 1
    packed = packed_pairs(docs, salt, bit_map(words, "id"), parts)
    pairs = stored(score_pairs(count_pairs(packed, lowest), words), "scored-pairs")
    counts = pairs.select("lang", "phrase", F.col("a").alias("count"))
    frequent = bit_map(pairs, "first", "second")

    wanted = phrases
    while True:
        # The bar of a language is the score of a pair further down the list, zero once the list ends.
        wanted *= 2
        bars = stored(_first(pairs, wanted, F.desc("score")).where(F.col("rank") == wanted).select("lang", F.col("score").alias("bar")), "phrase-bars")
        judged = stored(pairs.join(bars, "lang", "left").fillna(0, ["bar"]), "pairs-with-bars")
        maps = {"frequent": frequent, "starts": bit_map(judged.where("bound >= bar"), "first", "second"), "ends": bit_map(judged.where("score >= bar"), "first", "second")}
        triples = stored(count_triples(docs, salt, maps).where(F.col("count") >= lowest), "phrase-triples")
        found = not_absorbed(judged.where("score >= bar").select("lang", "phrase", "a", "l", "r", "score"), triples)
        found = found.unionByName(score_triples(triples, counts, words)).join(bars, "lang", "left").where("bar is null or score >= bar")
        best = stored(_first(found, phrases, F.desc("score"), F.desc("a"), "phrase"), "best-phrases")
        # A language is settled if it has all phrases that are wanted, or nothing is left under its bar.
        full = best.where(F.col("rank") == phrases).select("lang")
        if bars.join(full, "lang", "left_anti").isEmpty():
            return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        wanted *= 4


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return top_phrases(read(spark, root, "documents"))
