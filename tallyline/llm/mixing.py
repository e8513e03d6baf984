"""Mix domains to target weights by soft membership.

No document need belong to one domain. A naive Bayes classifier, taught by
documents with a known domain, gives every document a posterior over the
domains from its words; a domain written down for the document is strong
evidence, not certainty. The document's tokens count towards each domain by
that share.

Each document then gets a rate, how often it should occur, so that the expected
tokens of every domain match the targets. The rates start at one and solve a
least-squares problem by gradient steps, projected so that they are never
negative. A step moves a rate by its document's shares of the domains' errors.
So the steps so far are remembered as one number per domain, and each round is
a single pass over the posteriors.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import read, stored

# Words are told apart by their hash into so many buckets.
BUCKETS = 4096
# About so many documents of each domain teach the classifier.
TAUGHT_DOCUMENTS = 1000
# Weight, in documents, of the guess that a domain uses a word as often as all domains do.
PRIOR_DOCUMENTS = 10.0
# Buckets count only if their use differs between domains by this many standard deviations more than chance.
TELLING = 6.0
# Words of a document depend on each other: all of them together count as no more than so many.
EVIDENCE_WORDS = 10
# Share of documents whose written domain is wrong.
LABEL_ERROR = 0.1
POSTERIOR = "array<struct<domain:string,share:double>>"
ROUNDS = 50
TOLERANCE = 0.001
# Targets by default: each domain's share of the tokens to this power, which favours small domains.
TEMPERATURE = 0.7


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _buckets(text: Column) -> Column:
    """The distinct buckets of a text's words."""
    return F.array_distinct(F.transform(_words(text), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def telling_buckets(labelled: DataFrame, domains: dict[str, int]) -> DataFrame:
    """(bucket, odds): for each bucket that domains use differently, how much its presence speaks for each of them.

    `domains` has the number of documents of each domain, in the order of
    `odds`. A sample of `labelled` (text, domain) by the hash of the text is
    read, of about TAUGHT_DOCUMENTS per domain, so there are at most BUCKETS
    rows whatever the size of the data.
    """
    names = list(domains)
    # A document is read if its hash lies under its domain's part of all hashes.
    part = F.create_map(*(F.lit(x) for name, n in domains.items() for x in (name, min(1.0, TAUGHT_DOCUMENTS / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < part[F.col("domain")] * (1 << 30))
    chosen = stored(chosen.select(F.array_position(F.array(*map(F.lit, names)), F.col("domain")).alias("at"), _buckets(F.col("text")).alias("buckets")), "mixing-lessons")
    sizes = {r["at"]: r["count"] for r in chosen.groupBy("at").count().collect()}
    total = max(1, sum(sizes.values()))
    held = chosen.select("at", F.explode("buckets").alias("bucket")).groupBy("bucket", "at").count()
    cells = held.groupBy("bucket").agg(F.sum("count").alias("n"), F.map_from_entries(F.collect_list(F.struct("at", "count"))).alias("cells"))
    cells = cells.withColumn("counts", F.array(*(F.coalesce(F.col("cells")[F.lit(i)], F.lit(0)) for i in range(1, len(names) + 1))))
    shares = F.array(*(F.lit(sizes.get(i, 0) / total) for i in range(1, len(names) + 1)))
    # The likelihood ratio of the counts, which is about the number of domains less one if all use the bucket alike.
    ratio = F.aggregate(
        F.zip_with("counts", shares, lambda c, s: F.when(c > 0, 2 * c * F.log(c / (s * F.col("n")))).otherwise(0.0)), F.lit(0.0), lambda a, x: a + x
    )
    free = len(names) - 1
    odds = F.zip_with("counts", shares, lambda c, s: F.log((c + PRIOR_DOCUMENTS * F.col("n") / total) / (s * total + PRIOR_DOCUMENTS)) - F.log(F.col("n") / total))
    return cells.where(ratio > free + TELLING * math.sqrt(2 * free)).select("bucket", odds.alias("odds"))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, own: Column | None = None, label_error: float = LABEL_ERROR) -> DataFrame:
    """(doc_id, tokens, posterior): one row per doc_id, the posterior as (domain, share) by domain.

    `labelled` (text, domain) teaches the classifier; rows without a domain are
    ignored. `own` is the domain written down for a row of `docs`, if any, which
    is wrong in `label_error` of all cases. Tokens are words. A document whose
    words tell nothing, and no domain, has the domains' shares of labelled
    documents as its posterior. Rows that repeat a doc_id count as one document.
    Without labelled rows posteriors are empty.
    """
    own = F.lit(None).cast("string") if own is None else own.cast("string")
    known = labelled.where("domain is not null").select("text", F.col("domain").cast("string").alias("domain"))
    # One row per domain.
    domains = {r["domain"]: r["count"] for r in known.groupBy("domain").count().orderBy("domain").collect()}
    rows = docs.select("doc_id", "text", own.alias("own"))
    sizes = rows.groupBy("doc_id").agg(F.min("own").alias("own"), F.sum(F.size(_words(F.col("text")))).alias("tokens"))
    if not domains:
        return sizes.select("doc_id", "tokens", F.array().cast(POSTERIOR).alias("posterior"))

    told = F.broadcast(stored(telling_buckets(known, domains), "mixing-buckets"))
    found = rows.select("doc_id", F.explode(_buckets(F.col("text"))).alias("bucket")).join(told, "bucket")
    found = found.select("doc_id", F.posexplode("odds").alias("at", "odds")).groupBy("doc_id", "at").agg(F.sum("odds").alias("odds"), F.count(F.lit(1)).alias("words"))
    evidence = F.col("odds") * F.least(F.lit(1.0), EVIDENCE_WORDS / F.col("words"))
    found = found.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("at", evidence.alias("odds")))).alias("found"))

    names, total = list(domains), sum(domains.values())
    right, wrong = math.log(1 - label_error), math.log(label_error / max(1, len(names) - 1))
    base = F.array(*(F.struct(F.lit(name).alias("domain"), F.lit(math.log(n / total)).alias("score")) for name, n in domains.items()))
    label = lambda d: F.when(F.col("own") == d, right).when(F.col("own").isNull(), 0.0).otherwise(wrong)
    scores = F.zip_with(
        base, F.coalesce("found", F.array().cast("array<struct<at:int,odds:double>>")), lambda b, f: b["score"] + label(b["domain"]) + F.coalesce(f["odds"], F.lit(0.0))
    )
    weighed = sizes.join(found, "doc_id", "left").withColumn("scores", scores).withColumn("best", F.array_max("scores"))
    weighed = weighed.withColumn("odds", F.transform("scores", lambda s: F.exp(s - F.col("best"))))
    weighed = weighed.withColumn("total", F.aggregate("odds", F.lit(0.0), lambda a, x: a + x))
    posterior = F.zip_with(F.array(*map(F.lit, names)), "odds", lambda d, x: F.struct(d.alias("domain"), (x / F.col("total")).alias("share")))
    return weighed.select("doc_id", "tokens", posterior.cast(POSTERIOR).alias("posterior"))


def fit_rates(posteriors: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """`posteriors` with `rate`, at which each domain's expected tokens match its target, and `off_target`.

    `targets` are the domains' weights; by default their share of the tokens
    to the power TEMPERATURE. The total is the smallest at which no domain has
    to shrink, so rates below one are rare and no domain loses text. A domain
    without tokens can't grow. Stops when every domain is within TOLERANCE of
    its target, or after ROUNDS. off_target is the largest part by which a
    domain still misses its target, the same in all rows: targets can be out of
    reach, for instance if the same documents make up two domains.
    """
    tokens = posteriors.select("tokens", "posterior", F.col("posterior.share").alias("shares"))

    def expected(rate: Column) -> dict[str, float]:
        """Tokens of each domain if documents occur at `rate`."""
        parts = tokens.select((rate * F.col("tokens")).alias("tokens"), F.inline("posterior"))
        sums = parts.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("share")).alias("tokens"))
        return {r["domain"]: r["tokens"] for r in sums.orderBy("domain").collect()}

    def rate(steps: dict[str, float]) -> Column:
        moved = F.aggregate(F.zip_with("shares", F.array(*map(F.lit, steps.values())), lambda s, x: s * x), F.lit(0.0), lambda a, x: a + x)
        return F.greatest(F.lit(0.0), 1.0 - moved)

    mass = expected(F.lit(1.0))
    total = sum(mass.values()) or 1.0
    weights = {d: targets.get(d, 0.0) if targets else (m / total) ** TEMPERATURE for d, m in mass.items()}
    scale = max((mass[d] / w for d, w in weights.items() if w > 0), default=0.0)
    goals = {d: w * scale for d, w in weights.items()}
    # Dividing each domain's error by its mass makes a step of one safe whatever the domains' sizes.
    steps, off = dict.fromkeys(mass, 0.0), 0.0
    for last in range(ROUNDS, -1, -1):
        reached = expected(rate(steps)) if mass else {}
        off = max((abs(reached[d] - goals[d]) / max(goals[d], 1.0) for d in mass if mass[d] >= 1), default=0.0)
        if off <= TOLERANCE or not last:
            break
        steps = {d: s + ((reached[d] - goals[d]) / mass[d] if mass[d] >= 1 else 0.0) for d, s in steps.items()}
    fitted = posteriors.withColumn("shares", F.col("posterior.share"))
    return fitted.select("doc_id", "tokens", "posterior", (rate(steps) if mass else F.lit(1.0)).alias("rate"), F.lit(off).alias("off_target"))


def mix(docs: DataFrame, labelled: DataFrame, own: Column | None = None, targets: dict[str, float] | None = None) -> DataFrame:
    """Per doc_id: tokens, posterior, rate, off_target, and copies, how often the document goes into the mixture.

    copies is the rate rounded up or down at random, by a hash of the id, so
    that the expected number of copies is the rate.
    """
    posteriors = stored(domain_posteriors(docs, labelled, own), "mixing-posteriors")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return fit_rates(posteriors, targets).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix_documents(docs: DataFrame, domain: str) -> DataFrame:
    """`docs` with each row as often as its rate says; all columns stay. Rows without an id stay once.

    `domain` names the column with the documents' domains; where it is null, the text alone decides.
    """
    copies = mix(docs, docs.select("text", F.col(domain).alias("domain")), F.col(domain)).select(F.col("doc_id").alias("id"), "copies")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(copies.where("id is not null"), "id", "left")
    times = F.coalesce("copies", F.lit(1))
    return rows.where(times > 0).select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")


def mixture_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should occur for the sources to reach tempered weights."""
    docs = read(spark, root, "documents")
    return mix(docs, docs.select("text", F.col("source").alias("domain")), F.col("source"))
