"""Shards, phrases and hard negatives against plain versions, with odd rows among the inputs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import collocations, hard_negatives, sharding
from tallyline.sources.storage import run_folder

DOCS = "doc_id long, text string, lang string, shard string, place long, row string"


def some_docs(seed: int, rows: int) -> list[tuple]:
    """Made-up documents, some of them null, empty, repeated or very long."""
    pick = random.Random(seed)
    words = ["Salt", "pepper", "new", "york", "city", "the", "é", "tea\tpot", "x."] + [f"w{i}" for i in range(20)]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(0, 40))), pick.choice(["en", "de", None]), "old", 1, "r") for i in range(rows)]
    odd = [(3, None, "en", None, None, None), (3, None, "en", None, None, None), (None, "a b", None, None, None, None), (None, None, None, None, None, None)]
    return docs + odd + [(rows, "New York " * 3000, "en", None, None, None)]


def test_shards_are_contiguous_balanced_and_whole(spark):
    docs = some_docs(1, 300)
    rows = sharding.assign_shards(spark.createDataFrame(docs, DOCS).repartition(5), 7).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(d[:2] for d in docs)
    assert {r["place"] for r in rows} == {1, None}

    total, longest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    shards = defaultdict(list)
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 8
        shards[r["shard"]].append(r)
    assert set(shards) <= set(range(7))
    last = -1
    for _, members in sorted(shards.items()):
        members.sort(key=lambda r: r["slot"])
        assert [r["slot"] for r in members] == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - total / 7) <= longest
        ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in members]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]


def test_shards_of_equal_documents_differ_by_one(spark):
    docs = spark.range(100).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias("text"))
    sizes = Counter(r["shard"] for r in sharding.assign_shards(docs, 3).collect())
    assert sorted(sizes.values()) == [33, 33, 34]


def test_written_shards_hold_all_documents(spark):
    docs = spark.createDataFrame(some_docs(2, 50), DOCS)
    written = sharding.write_shards(docs, 4, run_folder(spark, "test-shards"))
    assert written.count() == docs.count() and written.select("shard").distinct().count() <= 4
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


def test_sharded_documents_have_checksums_of_their_texts(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in sharding.sharded_documents(spark, odd).collect():
        assert r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) and r["law"] == "bytes" and r["grown_shard"] is None


def plain_phrases(docs: list[tuple], phrases: int, lowest: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = lang or "und"
        sizes[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(zip(*(words[i:] for i in range(k)), strict=False))
    rows = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= lowest}
        absorbed = {part for p, a in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        ranked = []
        for p, a in found.items():
            if p not in absorbed:
                score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:phrases], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize(("phrases", "lowest"), [(3, 3), (40, 3), (10_000, 2)])
def test_phrases_equal_a_full_count(spark, phrases, lowest):
    docs = some_docs(3, 400)
    found = collocations.top_phrases(spark.createDataFrame(docs, DOCS).repartition(3), phrases, lowest)
    assert sorted(map(tuple, found.collect())) == plain_phrases(docs, phrases, lowest)


def test_phrases_of_small_chunks_and_full_maps(spark, monkeypatch):
    """Chunks that end within the documents and maps with shared bits change no result."""
    docs = some_docs(4, 200)
    plain = plain_phrases(docs, 50, 3)
    monkeypatch.setattr(collocations, "MAP_BITS", 64)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 500)
    assert sorted(map(tuple, collocations.top_phrases(spark.createDataFrame(docs, DOCS), 50, 3).collect())) == plain
    assert collocations.top_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_pairs_travel_packed(spark, monkeypatch):
    """A chunk sends a row per part, not per pair, and pairs added up in many parts are all there."""
    docs = some_docs(6, 300)
    rows = spark.createDataFrame(docs, DOCS).select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")).coalesce(1)
    words, salt = collocations.with_ids(collocations.count_words(rows))
    packed = collocations.packed_pairs(rows, salt, collocations.bit_map(words, "id"), 5)
    assert packed.count() <= 5 * words.select("lang").distinct().count()
    assert collocations.count_pairs(packed, 1).count() > 500
    monkeypatch.setattr(collocations, "PART_PAIRS", 100)
    assert sorted(map(tuple, collocations.top_phrases(rows, 10_000, 2).collect())) == plain_phrases(docs, 10_000, 2)


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    width = max(len(v) for _, _, v in rows)
    ids, labels = [r[0] for r in rows], [r[1] for r in rows]
    whole = [[int(np.floor(256 * x)) for x in v] + [0] * (width - len(v)) for _, _, v in rows]
    out = []
    for a in [i for i, vec_id in enumerate(ids) if vec_id % 10 == 0]:
        score = [sum(x * y for x, y in zip(v, whole[a], strict=True)) for v in whole]
        order = sorted((i for i in range(len(rows)) if i != a), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(near[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 900.0, 500_000.0])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, scale):
    """Small and large components, many ties, vectors of several lengths, and more than one group of anchors."""
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 12)
    pick = random.Random(5)
    rows = [(i, pick.randint(0, 2), [scale * pick.choice([-0.5, 0.1, 0.25, 0.7]) for _ in range(pick.choice([6, 6, 4]))]) for i in range(300)]
    rows += [(1000 + i, 1, [scale * 0.25] * 6) for i in range(40)] + [(1050, 2, [])]
    unusable = [(None, 1, [1.0]), (2000, None, [1.0]), (2010, 1, None), (2020, 1, [None, 1.0]), (2030, 1, [float("nan")]), (2040, 1, [float("inf")])]
    vectors = spark.createDataFrame(rows + rows[:5] + unusable, "vec_id long, label int, embedding array<double>")
    found = hard_negatives.hard_negatives(vectors, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_wide_integers_hold_exact_products():
    draw = np.random.default_rng(6)
    for size in (3, 300, 2**20, 2**26):
        vectors, anchors = (draw.integers(-size, size, (n, 9)).astype(float) for n in (50, 7))
        assert (hard_negatives.exact_products(vectors, anchors) == vectors.astype(int) @ anchors.astype(int).T).all()
