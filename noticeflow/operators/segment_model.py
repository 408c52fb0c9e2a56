"""A text classifier for segments, learned from the already labelled notices.

It labels pending notices without calling the external model. Descriptions
are folded before tokenizing (lower case, accents removed whether composed or
decomposed), so case and accent form never change a prediction. Features are
hashed unigrams and bigrams weighted by IDF; the classifier is multinomial
naive Bayes, fitted in one aggregation pass. Everything runs as Spark ML
stages: tokenizing and hashing are per-row JVM transforms and fitting is a
distributed tree aggregate, so training scales with the labelled table.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.functions.labels import is_success, resolve_label
from noticeflow.schema import KEY, LABEL, TAXONOMY

# Composed lower-case Latin letters with diacritics and their base letters, in
# matching order; decomposed marks are removed separately.
_ACCENTED = "".join(c for c in map(chr, [*range(0xE0, 0x250), *range(0x1E00, 0x1F00)])
                    if c.islower() and unicodedata.normalize("NFD", c) != c)
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def fold_text(c: Column) -> Column:
    """Case- and accent-folded text: lower case, combining marks dropped,
    composed accented letters mapped to their base letter."""
    no_marks = F.regexp_replace(F.lower(c), r"\p{M}+", "")
    return F.translate(no_marks, _ACCENTED, _PLAIN)


@dataclass
class SegmentModel:
    model: PipelineModel
    labels: list[str]

    def predict(self, rows: DataFrame) -> DataFrame:
        """rows(key, objeto_compra) -> key, predicted, confidence."""
        scored = self.model.transform(rows.withColumn("text", fold_text(F.col("objeto_compra"))))
        names = F.array(*[F.lit(x) for x in self.labels])
        return scored.select(
            KEY,
            F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )


def training_rows(notices: DataFrame) -> DataFrame:
    return notices.where(F.col(LABEL).isNotNull() & F.col("objeto_compra").isNotNull()).select(
        KEY, "objeto_compra", LABEL)


def fit(train: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.1) -> SegmentModel:
    """Fit on rows (key, objeto_compra, segmento_mei)."""
    indexer = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc",
                            handleInvalid="skip")
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]
    label_model = indexer.fit(train)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    pipeline = Pipeline(stages=stages + [nb])
    data = label_model.transform(train.withColumn("text", fold_text(F.col("objeto_compra"))))
    return SegmentModel(pipeline.fit(data), list(label_model.labels))


def holdout_report(notices: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[SegmentModel, DataFrame]:
    """Fit on a random (1 - fraction) of the labelled rows and score the
    withheld rest: one row per taxonomy label with withheld rows, hits and
    the overall withheld accuracy on every row."""
    rows = training_rows(notices)
    held, kept = rows.randomSplit([fraction, 1 - fraction], seed)
    model = fit(kept)
    scored = model.predict(held.select(KEY, "objeto_compra")).join(
        held.select(F.col(KEY).alias("_k"), LABEL), F.col(KEY).eqNullSafe(F.col("_k")))
    hit = (F.col("predicted") == F.col(LABEL)).cast("int")
    per = scored.groupBy(LABEL).agg(F.count(F.lit(1)).alias("holdout_rows"), F.sum(hit).alias("holdout_hits"))
    overall = scored.agg((F.sum(hit) / F.count(F.lit(1))).alias("holdout_accuracy")).withColumn("_one", F.lit(1))
    trained = kept.groupBy(LABEL).agg(F.count(F.lit(1)).alias("train_rows"))
    taxonomy = F.explode(F.array(*[F.lit(t) for t in TAXONOMY])).alias(LABEL)
    report = (
        notices.sparkSession.range(1).select(taxonomy)
        .join(trained, LABEL, "left").join(per, LABEL, "left")
        .withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one").drop("_one")
        .select(LABEL, F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
                F.coalesce("holdout_rows", F.lit(0)).cast("long").alias("holdout_rows"),
                F.coalesce("holdout_hits", F.lit(0)).cast("long").alias("holdout_hits"),
                "holdout_accuracy")
    )
    return model, report


def cross_predictions(notices: DataFrame, folds: int = 3) -> DataFrame:
    """Key, own label and predicted label of every notice with a description. Notices are dealt into folds by key, and
    each fold is judged by a model that learned from the labels of the others."""
    fold = F.pmod(F.xxhash64(KEY), F.lit(folds))
    rows = notices.where(F.col("objeto_compra").isNotNull()).select(KEY, "objeto_compra", LABEL, fold.alias("fold")).checkpoint()
    judged = None
    for k in range(folds):
        model = fit(training_rows(rows.where(F.col("fold") != k)))
        # Saved one by one: a task would otherwise carry the models of all folds, each of tens of megabytes.
        part = model.predict(rows.where(F.col("fold") == k)).select(F.col(KEY).alias("_k"), "predicted").checkpoint()
        judged = part if judged is None else judged.union(part)
    return rows.select(KEY, LABEL).join(judged, F.col(KEY).eqNullSafe(F.col("_k"))).drop("_k")


def label_agreement(replies: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per model version: successful calls, those for a notice with a prediction, and how many of these agree with it."""
    ok = is_success(F.col("reply"), F.col("error"))
    calls = replies.select("model_name", KEY, F.when(ok, resolve_label(F.col("reply"))).alias("label"))
    # Calls of a version that name the same label for a notice are counted before they are joined.
    calls = calls.groupBy("model_name", KEY, "label").agg(F.count(F.lit(1)).alias("n"))
    found = predictions.select(F.col(KEY).alias("_k"), "predicted")
    met = calls.join(found, F.col(KEY).eqNullSafe(F.col("_k")) & F.col("label").isNotNull(), "left")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    counts = met.groupBy("model_name").agg(
        total(F.col("label").isNotNull()).alias("calls"), total(F.col("predicted").isNotNull()).alias("compared"),
        total(F.col("predicted") == F.col("label")).alias("agreed"))
    return counts.withColumn("agreement", F.when(F.col("compared") > 0, F.col("agreed") / F.col("compared")))
