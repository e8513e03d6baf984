"""Document quality: histogram gradient-boosted trees over document statistics.

Each document becomes a row of statistics (character classes, word lengths,
repetition). Trees of fixed depth are grown on binned statistics, one after
the other, each on the errors left by those before it. For scoring the trees
lie in flat arrays in heap order, so a batch of documents walks down every
tree with a few numpy operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import id_bucket, labelled_sample, read

# At most so many labelled documents are read to fit the trees.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 80, 4, 64, 0.15, 4.0

_CLASSES = np.zeros((256, 8), np.int64)
for _column, _members in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\v\f\r", b"\n", b".,;:'\"()-", b"!?", b"#*$%&|<>{}[]\\/=+_~^@`")
):
    _CLASSES[list(_members), _column] = 1


def statistics(text: str | None) -> list[float]:
    """The statistics of one text; all zero for an empty one."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * 17
    classes = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    lines = [line for line in data.split(b"\n") if line.strip()]
    distinct, size = len(set(words)), len(words)
    shares = (classes / len(data)).tolist()
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        *shares,
        float(np.log1p(size)),
        len(data) / size,
        distinct / size,
        # Distinct words fall with length even in good text; this share does so less.
        float(np.log1p(distinct) / np.log1p(size)),
        (pairs + 1) / size,
        len(set(lines)) / len(lines),
        size / len(lines),
        sum(map(bytes.isalpha, words)) / size,
        1 - sum(shares),
    ]


def statistics_table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(len(texts), 17)


@dataclass
class BoostedTrees:
    """Trees as arrays of shape (trees, nodes): node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, index = np.full(len(rows), self.base), np.arange(len(rows))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[index, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Fit the trees to labels 0 and 1. With no row or one label only, every row scores that share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature, cut, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(feature, cut, leaf, base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    margin = np.full(len(rows), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve, node = labels - p, p * (1 - p), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gain = np.zeros((width, rows.shape[1], BINS))
            for column in range(rows.shape[1]):
                key = (node - first) * BINS + binned[:, column]
                g = np.bincount(key, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(key, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                split = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[:, column] = np.where((h >= LEAST_WEIGHT) & (rest_h >= LEAST_WEIGHT), split, 0)
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, at in enumerate(best.tolist()):
                column, place = divmod(at, BINS)
                if gain[k, column, place] > 1e-6 and place < len(cuts[column]):
                    feature[tree, first + k], cut[tree, first + k] = column, cuts[column][place]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > cut[tree, node])
        end = node - inner
        leaf[tree] = RATE * np.bincount(end, slope, inner + 1) / (np.bincount(end, curve, inner + 1) + 1)
        margin += leaf[tree][end]
    return BoostedTrees(feature, cut, leaf, base)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the trees on the statistics of at most `rows` labelled documents."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics_table(texts)))

    sample = labelled_sample(docs, labels, label, rows).select("doc_id", "label", measured("text").alias("row")).toPandas()
    sample = sample.sort_values("doc_id", kind="stable")
    return grow(np.array(sample["row"].tolist(), float).reshape(len(sample), 17), (sample["label"] > 0).to_numpy(float))


def quality_score(text: Column, model: BoostedTrees, spark: SparkSession) -> Column:
    """The chance, 0 to 1, that a text is of good quality; null texts score like empty ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.predict(statistics_table(texts)), dtype="float64")

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` that score at least `threshold`; all columns stay."""
    model = fit_quality(docs, labels)
    return docs.where(quality_score(F.col("text"), model, docs.sparkSession) >= threshold)


def quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, by trees fitted on four fifths of the labelled ids."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
