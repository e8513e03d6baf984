"""Near-duplicate detection: SimHash fingerprints, linked through BK-trees.

A fingerprint has a bit for each bit position that is set in over half of the
document's shingle hashes, so texts that share most shingles differ in few
bits. Fingerprints within `max_bits` are linked, and documents that can reach
each other over links form one component.

A BK-tree keys each child by its Hamming distance to the parent, so a search
follows only the edges within the radius of that distance. One tree over all
fingerprints would have to be sent to every task, so they are split into
shards first: two fingerprints within `max_bits` agree in at least two of
`max_bits + 2` bit blocks, and each pair of blocks with its bits is a shard.
Each shard becomes a tree in one task. Shards beyond `SHARD_LIMIT`
fingerprints, which arise from large families of similar texts, are linked
without a tree: see `_crowded_links`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.corpus import drop_ids, read
from tallyline.sources.storage import cut_lineage

SHARD_LIMIT = 1_000
HASH_SEED = 42
_WORD = (1 << 64) - 1


def simhash(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of a text; 0 if it has no words.

    A-Z are lower-cased; words are separated by ASCII white space. A text of
    fewer words than a shingle has one shingle, all of it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):  # bounds the unpacked bits of very long texts
        part = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's 64 bits in a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def tree_links(shard: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the fingerprints of `shard` as all pairs within `max_bits` would.

    Each fingerprint searches the BK-tree of those before it and then joins
    it. A neighbour that is already reachable over earlier links gives no new
    one, so there are fewer links than fingerprints.
    """
    leader = {value: value for value in shard}

    def find(value: int) -> int:
        while leader[value] != value:
            leader[value] = value = leader[leader[value]]
        return value

    root: tuple[int, dict] | None = None
    for value in shard:
        if root is None:
            root = (value, {})
            continue
        open_nodes = [root]
        while open_nodes:
            other, children = open_nodes.pop()
            distance = ((value ^ other) & _WORD).bit_count()
            if distance <= max_bits and (a := find(value)) != (b := find(other)):
                leader[a] = b
                yield value, other
            open_nodes += [child for edge, child in children.items() if abs(edge - distance) <= max_bits]
        node = root
        while (distance := ((value ^ node[0]) & _WORD).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = (value, {})


def _shards(prints: DataFrame, max_bits: int) -> DataFrame:
    """(blocks, bits, fingerprint): each fingerprint under every pair of bit blocks."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    keys = F.array(*(F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    return prints.select("fingerprint", F.explode(keys).alias("key")).select("key.*", "fingerprint")


def _crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints within `max_bits` (1 or 2), however many resemble each other.

    Two 64-bit values that differ in at most two bits both differ in at most
    one bit from some value. So each fingerprint is listed under the 65 values
    within one bit of it, and at most 65 fingerprints meet under any value.
    """
    flips = F.array(F.lit(0).cast("long"), *(F.lit(int(np.uint64(1 << i).astype(np.int64))) for i in range(64)))
    near = prints.select("fingerprint", F.explode(flips).alias("flip"))
    near = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
    met = near.groupBy("centre").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    if max_bits == 1:
        met = met.where(F.array_contains("members", F.col("centre"))).withColumn("first", F.col("centre"))
    else:
        met = met.withColumn("first", F.array_min("members"))
    return met.select(F.explode("members").alias("a"), F.col("first").alias("b")).where("a != b").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """(a, b): links that join distinct fingerprints exactly as all pairs within `max_bits` would."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    shards = _shards(prints, max_bits)
    sizes = shards.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = cut_lineage(shards.join(sizes, ["blocks", "bits"]))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for shard in batch["shard"] for pair in tree_links(shard.tolist(), max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    small = shared.where(F.col("members") <= shard_limit).groupBy("blocks", "bits").agg(F.collect_list("fingerprint").alias("shard"))
    trees = small.select("shard").mapInPandas(link, "a long, b long")
    crowded = shared.where(F.col("members") > shard_limit).select("fingerprint").distinct()
    return trees.union(_crowded_links(crowded, max_bits))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of `docs`: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that the document reaches over links,
    itself included; null if no document there has an id. Texts without words
    share the fingerprint zero and link like any others.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = rooted.join(first, "root").select("fingerprint", "component_id")
    return marked.join(grouped, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` with one document of each component, that with the smallest doc_id; all columns stay.

    Where several rows repeat an id, they stay if any of them does.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id is not null")
    kept = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
    return drop_ids(docs, kept.where("not kept"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return near_duplicate_groups(read(spark, root, "documents"))
