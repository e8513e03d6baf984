"""Scores of the text models against plain versions of their definitions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm import quality, quality_rules, toxicity


def test_toxicity_score_is_the_evidence_of_the_best_segments(spark):
    # Made-up tokens: "bad" and "vile" speak for toxicity.
    model = toxicity.ToxicityModel({"bad": 2.5, "vile": 4.0, "meh": -0.25}, decay=0.9, scale=0.05, slope=1.7, base=-2.0)
    pick = random.Random(3)
    texts = [None, "", "...", "Bad", *(" ".join(pick.choice(["bad", "VILE", "meh", "fine", "ok"]) for _ in range(n)) for n in range(1, 40))]

    def segments(scores):
        spans = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        total, a, b = max(spans, default=(0, 0, 0))
        return [total, *segments(scores[:a]), *segments(scores[b:])] if total > 0 else []

    def score(text):
        scores = [model.token_scores.get(w, -1.0) for w in (text or "").lower().split() if w.isalpha()]
        evidence = sum(max(0.0, 0.9 * s - math.log(0.05 * len(scores))) for s in segments(scores))
        return 1 / (1 + math.exp(2.0 - 1.7 * math.log(1 + evidence)))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert found == pytest.approx({i: score(text) for i, text in enumerate(texts)})


def test_all_trusted_documents_count(spark):
    """If the whole corpus is trusted, no n-gram is commoner in one than in the other."""
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "aaaa").otherwise("bbbb").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    found = {r["text"]: r["ratio"] for r in quality_rules.judge_quality(docs, labels).join(docs, "doc_id").select("text", "ratio").distinct().collect()}
    assert found == pytest.approx({"aaaa": 0.0, "bbbb": 0.0}, abs=1e-12)


@pytest.mark.parametrize("values", [[], [2.5], [1.0, 4.0], [3.0] * 50, [float(i * i % 101) for i in range(300)], [1e-9 * i for i in range(99)] + [1e9]])
def test_median_is_exact(spark, monkeypatch, values):
    monkeypatch.setattr(quality_rules, "BINS", 4)
    found = quality_rules.median(spark.createDataFrame([(v,) for v in [*values, None]], "x double"))
    assert found == (np.median(values) if values else None)
