"""Toxic passages: maximum-scoring segments of token log-odds.

Each token has a score: how much more often it occurs in toxic than in clean
documents, as log-odds under a Dirichlet prior that expects every token to be
shared alike, less a fixed cost. Ordinary text then loses score steadily, and
a toxic passage is a segment that gains. One linear scan finds all such
maximal segments. How often clean text of the same length reaches a segment's
score by chance follows an extreme-value law; segments rarer than chance are
significant, and a document's evidence adds up how rare they are. A logistic
curve over that evidence gives the final score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import id_bucket, labelled_sample, read
from tallyline.llm.near_dedup import simhash

# At most so many labelled documents are read to fit the model.
TRAINING_ROWS = 20_000
# Weight of the prior in documents, and the cost of each token.
PRIOR_DOCUMENTS = 10.0
TOKEN_COST = 1.0
FOLDS = 4
THRESHOLD = 0.3
_TOKEN = re.compile(r"[^\W_]+")
_BINS = np.linspace(-12, 12, 97)


def tokens(text: str | None) -> list[str]:
    return _TOKEN.findall((text or "").lower())


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, score) of every maximal scoring segment, end exclusive.

    These are the disjoint segments that remain when the best segment is
    taken out again and again, found in one pass.
    """
    total = np.cumsum(scores)
    found: list[tuple[int, int, float, float]] = []  # start, end, total before it, total at its end
    lower: list[int] = []  # for each, the last one before it with a lower total before it
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, after = i, float(total[i] - scores[i]), float(total[i])
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = lower[k]
            if k < 0 or found[k][3] >= after:
                break
            start, before, rest = found[k][0], found[k][2], lower[k]
            del found[k:], lower[k:]
            k = rest
        found.append((start, i + 1, before, after))
        lower.append(k)
    return [(start, end, after - before) for start, end, before, after in found]


@dataclass
class ToxicityModel:
    """Token scores, the extreme-value parameters and the logistic curve."""

    token_scores: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 0.0
    base: float = -3.0

    def score_tokens(self, words: list[str]) -> np.ndarray:
        get = self.token_scores.get
        return np.array([get(w, -TOKEN_COST) for w in words], float)

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """(first token, end token, significance) of each passage rarer than chance.

        Significance is the negative logarithm of the number of segments as
        good that clean text of this length would hold.
        """
        words = tokens(text)
        chance = np.log(max(self.scale * len(words), 1e-9))
        found = maximal_segments(self.score_tokens(words)) if words else []
        return [(a, b, s) for a, b, score in found if (s := self.decay * score - chance) > 0]

    def judge(self, text: str | None) -> tuple[float, int]:
        """The chance that a text is toxic, and the number of passages that speak for it."""
        found = self.passages(text)
        evidence = sum(s for _, _, s in found)
        return float(1 / (1 + np.exp(-self.base - self.slope * np.log1p(evidence)))), len(found)


def log_odds(toxic: np.ndarray, clean: np.ndarray, toxic_docs: float, clean_docs: float) -> np.ndarray:
    """Log-odds of tokens held by so many toxic and clean documents, less the cost of a token."""
    share = toxic_docs / max(toxic_docs + clean_docs, 1)
    odds = np.log((toxic + PRIOR_DOCUMENTS * share + 1e-9) / max(toxic_docs, 1))
    return odds - np.log((clean + PRIOR_DOCUMENTS * (1 - share) + 1e-9) / max(clean_docs, 1)) - TOKEN_COST


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on at most `rows` labelled documents.

    Documents with equal fingerprints count once, so a text with many copies
    doesn't make its ordinary words look toxic. The extreme-value law and the
    logistic curve are fitted on documents scored by token counts of the other
    folds. Without both labels in the sample every document scores alike, low.
    """

    @F.pandas_udf("long")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, 3) for t in texts], np.uint64).view(np.int64))

    sample = labelled_sample(docs, labels, label, rows).withColumn("print", print_of("text"))
    once = sample.groupBy("print").agg(F.min(F.struct("doc_id", "label", "text")).alias("d")).select("d.*")
    once = once.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")).persist()
    try:
        return _fit(once)
    finally:
        once.unpersist()


def _fit(sample: DataFrame) -> ToxicityModel:
    def held_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, f, y) for text, f, y in zip(batch["text"], batch["fold"], batch["label"], strict=True) for w in set(tokens(text))]
            yield pd.DataFrame(rows, columns=["word", "fold", "label"])

    sizes = np.zeros((FOLDS, 2))
    for fold, label, count in sample.groupBy("fold", "label").count().collect():
        sizes[fold, int(label > 0)] += count
    if not sizes.sum(axis=0).all():
        return ToxicityModel({})
    cells = [F.sum(((F.col("fold") == f) & ((F.col("label") > 0) == F.lit(bool(y)))).cast("int")) for f in range(FOLDS) for y in (0, 1)]
    counted = sample.select("text", "fold", "label").mapInPandas(held_words, "word string, fold int, label int")
    counted = counted.groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.array(*cells).alias("cells")).where("docs > 2")
    top = counted.orderBy("word").collect()
    words = [r["word"] for r in top]
    cube = np.array([r["cells"] for r in top], float).reshape(-1, FOLDS, 2)

    def table(left_out: int | None) -> dict[str, float]:
        rest = [f for f in range(FOLDS) if f != left_out]
        docs, seen = sizes[rest].sum(axis=0), cube[:, rest].sum(axis=1)
        return dict(zip(words, log_odds(seen[:, 1], seen[:, 0], docs[1], docs[0]).tolist(), strict=True))

    tables = sample.sparkSession.sparkContext.broadcast([ToxicityModel(table(f)) for f in range(FOLDS)])

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, fold, label in zip(batch["text"], batch["fold"], batch["label"], strict=True):
                scores = tables.value[fold].score_tokens(tokens(text))
                best = [s for _, _, s in maximal_segments(scores)]
                rows.append((label, len(scores), best, np.histogram(scores, _BINS)[0].tolist()))
            yield pd.DataFrame(rows, columns=["label", "length", "scores", "bins"])

    held = sample.select("text", "fold", "label").mapInPandas(segments, "label int, length int, scores array<double>, bins array<long>").persist()
    try:
        return _calibrate(ToxicityModel(table(None)), held)
    finally:
        held.unpersist()


def _calibrate(model: ToxicityModel, held: DataFrame) -> ToxicityModel:
    """Fit the extreme-value law and the logistic curve; the driver gets a few numbers per document, never its segments."""
    best = F.coalesce(F.array_max("scores"), F.lit(0.0)).alias("best")
    clean = held.where("label <= 0 and length > 0").select("length", best, "bins").toPandas()
    if len(clean):
        model.decay = _decay(np.sum(clean["bins"].tolist(), axis=0))
        chances = clean["length"] * np.exp(-model.decay * clean["best"])
        model.scale = len(clean) / max(float(chances.sum()), 1e-9)
    chance = F.log(F.greatest(F.lit(float(model.scale)) * F.col("length"), F.lit(1e-9)))
    surplus = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.greatest(F.lit(0.0), F.lit(float(model.decay)) * s - chance))
    judged = held.select(F.log1p(surplus).alias("evidence"), (F.col("label") > 0).cast("double").alias("toxic")).toPandas()
    model.slope, model.base = _logistic(judged["evidence"].to_numpy(float), judged["toxic"].to_numpy(float))
    return model


def _decay(bins: np.ndarray) -> float:
    """The positive x at which the mean of exp(x * score) over clean tokens is 1."""
    middle, share = (_BINS[1:] + _BINS[:-1]) / 2, bins / max(bins.sum(), 1)
    low, high = 1e-3, 10.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if (share * np.exp(x * middle)).sum() < 1 else (low, x)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and intercept of a lightly penalised logistic fit."""
    data, weights = np.stack([x, np.ones_like(x)], axis=1), np.array([0.0, np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (y - p) - 0.01 * weights
        curve = (data * (p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(float(weights[0]), 0.0), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages): the chance that a document is toxic, and how many passages speak for it.

    Empty and null texts have no passages and score the base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages long")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(t) for t in texts], columns=["score", "passages"])

    return docs.select("doc_id", judge("text").alias("judged")).select("doc_id", "judged.*")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model fitted on three quarters of the labelled ids."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = fit_toxicity(docs, labels.where(id_bucket(F.col("doc_id"), 4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (id_bucket(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages"
    )
