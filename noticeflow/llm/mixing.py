"""Mixing documents so that the token totals of domains match target weights.

Documents belong to domains softly: a classifier that learns from a labelled
table gives each document a share in every domain. Projected-gradient least
squares then finds a rate for each document, zero or more, so that the expected
tokens of each domain come to its target. The rate of a document follows from its
shares and the steps taken; so no table of rates is kept, and documents with nearly
the same shares are fitted as one: the whole corpus comes down to a small table of tokens.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.quality_rules import let
from noticeflow.sources.store import new_work_dir

DOMAINS = ("clean", "poor", "toxic")
TARGETS = {"clean": 0.97, "poor": 0.03, "toxic": 0.0}
MAX_LABELLED = 10_000
# The classifier's doubt gives every document a small share in every domain. Shares are raised to
# this power, so that targets are met by documents of a domain and not by those small shares of all others.
SHARPNESS = 4
# Words for the classifier: so many for each domain at most, each used by so many documents and with
# so much evidence (a log likelihood ratio) that the domain uses it more or less often than others do.
DOMAIN_WORDS, LEAST_DOCUMENTS, LEAST_EVIDENCE = 1_000, 3, 6.0
# For fitting, shares count as nearly the same within one part of so many.
SHARE_PARTS = 200
_TOKEN = r"\p{L}+|[^\p{L}\s]+"


def domain_of(quality: Column, toxic: Column) -> Column:
    """Number of the domain in DOMAINS; null where a label is missing."""
    return F.when(quality.isNull() | toxic.isNull(), None).when(toxic == 1, 2).when(quality == 0, 1).otherwise(0)


@dataclass
class Mixture:
    """A fitted mixture. With no classifier (nothing to learn from), every document is wholly in the first domain."""

    classifier: PipelineModel | None
    steps: list[list[float]]

    def shares(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """docs with `n_tokens` (words and runs of other signs) and `shares` (one number per domain, sum 1)."""
        text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
        if self.classifier is None:
            first = F.array(*[F.lit(float(k == 0)) for k in range(len(DOMAINS))])
            return docs.withColumns({"n_tokens": F.size(F.regexp_extract_all(text, F.lit(_TOKEN), 0)).cast("long"),
                                     "shares": first})
        judged = self.classifier.transform(docs.select(F.struct("*").alias("_row"), text.alias("_text")))
        sharp = let(F.transform(vector_to_array("_shares"), lambda x: F.pow(x, F.lit(SHARPNESS))),
                    lambda xs: F.transform(xs, lambda x: x / sum((xs[k] for k in range(1, len(DOMAINS))), xs[0])))
        return judged.select("_row.*", F.size("_words").cast("long").alias("n_tokens"), sharp.alias("shares"))

    def rate(self, shares: Column) -> Column:
        """How many times a document with these shares is to be used on average."""
        rate = F.lit(1.0)
        if not self.steps:
            return rate
        steps = F.array(*[F.array(*map(F.lit, s)) for s in self.steps])
        move = lambda s: sum((shares[k] * s[k] for k in range(1, len(DOMAINS))), shares[0] * s[0])
        return F.aggregate(steps, rate, lambda r, s: F.greatest(F.lit(0.0), r - move(s)))


def telling_words(rows: DataFrame) -> list[str]:
    """The words that tell domains apart, from rows of `_domain` and `_words`.

    Each domain has its own list, so a rare domain keeps its words however few documents use them."""
    sizes = {int(r["_domain"]): r["count"] for r in rows.groupBy("_domain").count().collect()}
    path = new_work_dir(rows.sparkSession, "domain-words")
    (rows.select("_domain", F.explode(F.array_distinct("_words")).alias("word")).groupBy("word")
     .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("_domain") == k).alias(f"n{k}") for k in sizes])
     .where(F.col("n") >= LEAST_DOCUMENTS).write.parquet(path))
    counts = rows.sparkSession.read.parquet(path)

    def evidence(k: int) -> Column:
        share = sizes[k] / sum(sizes.values())
        part = lambda n, p: F.when(n > 0, n * F.log(n / (F.col("n") * p))).otherwise(0.0)
        return part(F.col(f"n{k}"), share) + part(F.col("n") - F.col(f"n{k}"), 1 - share)

    found = set()
    for k in sizes:
        best = counts.select("word", evidence(k).alias("evidence")).where(F.col("evidence") >= LEAST_EVIDENCE)
        found |= {r.word for r in best.orderBy(F.desc("evidence"), "word").limit(DOMAIN_WORDS).collect()}
    return sorted(found)


def learn(docs: DataFrame, labels: DataFrame, *, max_labelled: int = MAX_LABELLED, id_col: str = "doc_id",
          text_col: str = "text") -> PipelineModel | None:
    """A classifier of domains from at most max_labelled of the labelled documents, picked by a
    hash of their ids; None if fewer than two domains are labelled. Labels without a document don't count."""
    known = (labels.select(F.col(id_col).alias("_id"), domain_of(F.col("quality"), F.col("toxic")).cast("double").alias("_domain"))
             .dropna().dropDuplicates(["_id"]).join(docs.select(docs[id_col].alias("_id")), "_id", "left_semi")
             .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    rows = docs.join(F.broadcast(known), docs[id_col] == F.col("_id")).select(
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("_text"), "_domain")
    path = new_work_dir(docs.sparkSession, "labelled")
    rows.write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    if rows.select("_domain").distinct().count() < 2:
        return None
    # One row per domain keeps all domains known to the model, even where all labelled texts are of two.
    every = docs.sparkSession.range(len(DOMAINS)).select(F.lit("a").alias("_text"), F.col("id").cast("double").alias("_domain"))
    tokenizer = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=_TOKEN, gaps=False)
    return Pipeline(stages=[
        tokenizer,
        CountVectorizerModel.from_vocabulary(telling_words(tokenizer.transform(rows)) or ["a"], "_words", "_features", binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_domain", probabilityCol="_shares", rawPredictionCol="_raw",
                           predictionCol="_guess", regParam=1e-3, maxIter=40, family="multinomial"),
    ]).fit(rows.union(every))


def _fit(mixture: Mixture, known: DataFrame, targets: Mapping[str, float], tolerance: float, max_steps: int) -> None:
    """Add steps to mixture until the domains of `known` (n_tokens, shares) are near their targets.

    Each step is one pass of Spark over the rates so far, on one row for all documents with nearly the same shares."""
    if set(targets) != set(DOMAINS) or min(targets.values()) < 0 or targets[DOMAINS[0]] <= 0:
        raise ValueError(f"targets must name {', '.join(DOMAINS)} with weights of 0 or more, the first above 0")

    if mixture.classifier is None:
        return
    near = [F.floor(F.col("shares")[k] * SHARE_PARTS).alias(f"part{k}") for k in range(1, len(DOMAINS))]
    own = [F.sum(F.col("n_tokens") * F.col("shares")[k]).alias(d) for k, d in enumerate(DOMAINS)]
    path = new_work_dir(known.sparkSession, "alike-shares")
    known.where("n_tokens > 0").groupBy(*near).agg(*own).select(F.array(*DOMAINS).alias("tokens")).coalesce(1).write.parquet(path)
    tokens = F.col("tokens")
    alike = known.sparkSession.read.parquet(path).withColumn("shares", F.transform(tokens, lambda t: t / sum((tokens[k] for k in range(1, len(DOMAINS))), tokens[0])))

    def totals() -> np.ndarray:
        used = alike.select("tokens", mixture.rate(F.col("shares")).alias("rate"))
        return np.array([x or 0.0 for x in used.agg(*[F.sum(F.col("rate") * tokens[k]) for k in range(len(DOMAINS))]).first()])

    start = now = totals()
    wanted = start[0] * np.array([targets[d] / targets[DOMAINS[0]] for d in DOMAINS])
    # An absent domain can't be had, however often documents are used.
    far = lambda: (abs(now - wanted) > tolerance * start)[start > 0].any()
    while far() and len(mixture.steps) < max_steps:
        # Dividing by a domain's own tokens makes a full step safe: shares of a document sum to 1.
        mixture.steps.append(np.divide(now - wanted, start, out=np.zeros(len(DOMAINS)), where=start > 0).tolist())
        now = totals()
    report = logging.getLogger(__name__)
    report.log(logging.WARNING if far() else logging.INFO, "tokens by domain after %d steps: %s; wanted: %s", len(mixture.steps),
               dict(zip(DOMAINS, now.round().tolist())), dict(zip(DOMAINS, wanted.round().tolist())))


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, *, max_labelled: int = MAX_LABELLED,
        tolerance: float = 1e-2, max_steps: int = 200, keep: list[str] | None = None, id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """docs with `n_tokens`, `shares`, `rate` and `copies`: the rate rounded up or down to a whole number, with its
    fraction as the chance to go up, so that the copies of many documents come to the same total.

    The total is chosen so that the first domain keeps as many tokens as it has.
    Labels are rows of id, quality and toxic (0 or 1); labels without a
    document, with a null, or after the first for an id are not used. An empty
    table of documents, or labels of one domain only, give every document a rate of 1.
    Fitting ends once every domain is within `tolerance` of its target, as a part of
    the tokens that the domain has in docs, or after max_steps steps; the log says how near they came.

    One row per row of docs, with the columns in `keep` or all; those with the
    names above are replaced. A null text has no tokens. The judged documents are
    written to the shared work folder, so each text is judged once.
    """
    spark = docs.sparkSession
    mixture = Mixture(learn(docs, labels, max_labelled=max_labelled, id_col=id_col, text_col=text_col), [])
    path = new_work_dir(spark, "domain-shares")
    judged = mixture.shares(docs.drop("n_tokens", "shares", "rate", "copies"), text_col)
    judged = judged if keep is None else judged.select(*keep, "n_tokens", "shares")
    # The place of a row in the table decides how its rate is rounded, so repeated rows are rounded apart.
    judged.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    known = spark.read.parquet(path)
    _fit(mixture, known, targets, tolerance, max_steps)
    # A rate as near to a whole number as the fit is to its targets counts as whole.
    chance = F.greatest(F.lit(tolerance), F.least(F.lit(1 - tolerance), F.pmod(F.xxhash64("_place"), F.lit(1 << 20)) / (1 << 20)))
    return known.withColumn("rate", mixture.rate(F.col("shares"))).withColumn("copies", F.floor(F.col("rate") + chance).cast("int")).drop("_place")
