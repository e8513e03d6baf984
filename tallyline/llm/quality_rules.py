"""Quality rules: does a text look more like trusted text than like the corpus?

Two multinomials over hashed character n-grams are counted: one over trusted
documents, one over the whole corpus. A document's mean log-likelihood ratio
between them says which of the two it resembles, whatever its length. A
document is kept if its ratio is at least a threshold that the trusted
documents set themselves, so the same document always gets the same verdict.

Plain counts (symbols, repeated lines, words in repeated passages) catch what
n-grams can't: text that is fine piece by piece but repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import read, stored

GRAM_BYTES = 4
BUCKETS = 1 << 16
# A median is looked for in so many bins at a time, until one with no more values than that is left.
BINS = 4096
# The threshold lies so many median deviations below the trusted documents' median.
DEVIATIONS = 12.0
LEAST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED_PERCENT = 30


def gram_buckets(text: str | None) -> np.ndarray:
    """The bucket of every run of four bytes of the text; none for shorter texts."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.uint32)
    grams = np.zeros(len(data) - GRAM_BYTES + 1, np.uint32)
    for i in range(GRAM_BYTES):
        grams = (grams << np.uint32(8)) | data[i : i + len(grams)]
    return (grams * np.uint32(2_654_435_761)) >> np.uint32(16)


def count_grams(docs: DataFrame) -> np.ndarray:
    """n-grams per bucket over all `docs`. Each task adds up its documents first, so it sends one number per bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(gram_buckets(text), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "count": total[some]})

    rows = docs.select("text").mapInPandas(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy(int)] = rows["count"].to_numpy(float)
    return counts


def log_ratios(corpus: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Per bucket: log of its share in trusted text over its share in the corpus, each smoothed by one count a bucket."""
    share = lambda counts: np.log((counts + 1) / (counts.sum() + BUCKETS))
    return share(trusted) - share(corpus)


def mean_ratio(text: str | None, ratios: np.ndarray) -> float:
    found = gram_buckets(text)
    return float(ratios[found].mean()) if len(found) else 0.0


def repetition(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated passages) of a text.

    Words are separated by ASCII white space. A line with a word is repeated
    if an earlier line equals it. A passage is a window of eight words; the
    words of every window that occurs twice or more count once each, the first
    occurrence included.
    """
    text = text or ""
    words = text.encode().split()
    letters = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    repeated = 0
    if len(words) > WINDOW_WORDS:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        windows = np.zeros(len(words) - WINDOW_WORDS + 1, np.uint64)
        for i in range(WINDOW_WORDS):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(windows)]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.zeros(len(words) + 1, np.int64)
        again = np.flatnonzero(times[which] > 1)
        starts[again] += 1
        starts[again + WINDOW_WORDS] -= 1
        repeated = int((np.cumsum(starts) > 0).sum())
    return len(words), letters, symbols, len(lines) - len(set(lines)), repeated


def median(values: DataFrame) -> float | None:
    """The exact median of the only column of `values`, of which no more than one small bin is gathered; None without values."""
    values = values.toDF("value").where("value is not null")
    low, high, rows = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if not rows:
        return None

    def nth(place: int) -> float:
        """The value that has `place` others before it in order."""
        least, most, inside = low, high, rows
        while least < most and inside > BINS:
            number = F.least(F.floor((F.col("value") - least) / (most - least) * BINS), F.lit(BINS - 1))
            bins = values.where(F.col("value").between(least, most)).groupBy(number.alias("bin"))
            for _, least, most, inside in bins.agg(F.min("value"), F.max("value"), F.count("value")).orderBy("bin").collect():
                if place < inside:
                    break
                place -= inside
        if least == most:
            return least
        return sorted(r["value"] for r in values.where(F.col("value").between(least, most)).collect())[place]

    middle = nth(rows // 2)
    return middle if rows % 2 else (nth(rows // 2 - 1) + middle) / 2


def judge_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Per row of `docs`: doc_id, the counts of `repetition`, base_failed, ratio and kept.

    Trusted are all documents labelled 1. Null texts count as empty; texts
    under 20 words fail, as do those with over 30 % of their words in repeated
    passages. Without trusted documents the ratio decides nothing.
    """
    # Only the small side is held in memory by the joins, however large the texts are.
    trusted = labels.where(F.col(label) > 0).select("doc_id").hint("shuffle_hash")
    ratios = log_ratios(count_grams(docs), count_grams(docs.select("doc_id", "text").join(trusted, "doc_id", "left_semi")))
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*repetition(t), mean_ratio(t, shared.value)) for t in texts], columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"])

    measured = stored(docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*"), "measured-texts")
    # A document labelled twice counts twice here.
    good = stored(measured.select("doc_id", "ratio").join(trusted, "doc_id").select("ratio"), "trusted-ratios")
    middle = median(good)
    least = -np.inf if middle is None else middle - DEVIATIONS * median(good.select(F.abs(F.col("ratio") - middle)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= F.lit(float(least))))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return judge_quality(read(spark, root, "documents"), read(spark, root, "labels"))
