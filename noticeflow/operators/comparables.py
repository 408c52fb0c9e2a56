"""What similar purchases were awarded for.

Two notices are comparable when the sets of words in their descriptions overlap
enough. Descriptions repeat a lot, so sets are compared once, however many notices
share them, and only where they can reach the threshold: each set lists its words from
rare to frequent, and two similar sets share one near the start of both lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeflow.functions.words import word_set
from noticeflow.schema import KEY

PERCENT = 70
AWARDED, ESTIMATE = "valor_total_homologado", "valor_total_estimado"


def _with_words(notices: DataFrame) -> DataFrame:
    """Notices with a word, their values, and the digest of their set of words."""
    return notices.select(KEY, AWARDED, ESTIMATE, word_set(F.col("objeto_compra")).alias("words")).where(F.size("words") > 0).withColumn(
        "set", F.sha2(F.array_join("words", " "), 256))


def similar_sets(left: DataFrame, right: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs (a, b) of sets whose shared words are percent / 100 or more of the words in either.

    Both sides hold distinct rows of `set` (an id) and `words` (distinct, not empty).
    """
    spread = lambda df: df.select("set", F.size("words").alias("n"), F.explode("words").alias("word"))
    counts = spread(right).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))

    def prefixes(df: DataFrame) -> DataFrame:
        # A set of n words that shares enough with another shares one of its first n - needed + 1.
        order = F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word")))
        first = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100) - 1e-9) + 1
        return spread(df).join(counts, "word", "left").groupBy("set", "n").agg(order.alias("words")).select(
            "set", "n", F.explode(F.slice("words", F.lit(1), first.cast("int"))).alias("at")).select("set", "n", "at.word")

    a, b = prefixes(left).toDF("a", "n", "word"), prefixes(right).toDF("b", "m", "word")
    met = a.join(b, "word").where(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).select("a", "b").distinct()
    words = lambda df, name: df.select(F.col("set").alias(name), F.col("words").alias(f"words_{name}"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return (met.join(words(left, "a"), "a").join(words(right, "b"), "b")
            .where(100 * shared >= percent * (F.size("words_a") + F.size("words_b") - shared)).select("a", "b"))


def middle_values(values: DataFrame) -> DataFrame:
    """values (a, value, copies) -> a, total, middle: the values in places total / 2 (rounded down) and the next two.

    Equal values are counted before they are put in order, and the order is kept on disk where it is long."""
    order = Window.partitionBy("a").orderBy("value")
    counted = values.groupBy("a", "value").agg(F.sum("copies").alias("copies"))
    placed = counted.select("a", "value", F.sum("copies").over(order).alias("upto"), F.sum("copies").over(Window.partitionBy("a")).alias("total"))
    at = F.floor(F.col("total") / 2)
    return placed.groupBy("a", "total").agg(F.array(*[F.min(F.when(F.col("upto") >= at + k, F.col("value"))) for k in range(3)]).alias("middle"))


def median_of_others(total: Column, middle: Column, own: Column) -> Column:
    """Median of the values without one's own (null: none of them is)."""
    # Without the own value, each place from there on holds what the next one held.
    without = lambda k: F.when(own.isNotNull() & (own <= middle[k]), middle[k + 1]).otherwise(middle[k])
    even = total % 2 == 0
    return (F.when(own.isNull(), F.when(even, (middle[0] + middle[1]) / 2).otherwise(middle[1]))
            .when(total > 1, F.when(even, without(0)).otherwise((without(0) + without(1)) / 2)))


def comparable_awards(notices: DataFrame, alerts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per alert: the number of comparable awarded notices, the median of what they were awarded for, and of
    that divided by the estimate.

    An alert's own notice isn't compared with itself. Alerts without words have no comparable notices."""
    wanted = _with_words(notices.join(alerts.select(F.col(KEY).alias("_k")), F.col(KEY).eqNullSafe(F.col("_k")), "left_semi")).checkpoint()
    awarded = _with_words(notices.where(F.col(AWARDED).isNotNull())).checkpoint()
    distinct = lambda df: df.select("set", "words").dropDuplicates(["set"])
    pairs = similar_sets(distinct(wanted), distinct(awarded), percent)
    ratio = lambda: F.when(F.col(ESTIMATE) > 0, F.col(AWARDED) / F.col(ESTIMATE))
    values = awarded.groupBy(F.col("set").alias("b"), AWARDED, ratio().alias("ratio")).agg(F.count(F.lit(1)).alias("copies"))
    met = pairs.join(values, "b").checkpoint()

    def middles(column: str, name: str) -> DataFrame:
        found = middle_values(met.where(F.col(column).isNotNull()).select("a", F.col(column).alias("value"), "copies"))
        return found.select(F.col("a").alias("set"), F.col("total").alias(f"{name}_total"), F.col("middle").alias(f"{name}_middle"))

    own = wanted.select(F.col(KEY).alias("_k"), "set", F.col(AWARDED).alias("own"), ratio().alias("own_ratio"))
    judged = own.join(middles(AWARDED, "all"), "set", "left").join(middles("ratio", "ratio"), "set", "left")
    return alerts.select(KEY).join(judged, F.col(KEY).eqNullSafe(F.col("_k")), "left").select(
        KEY, (F.coalesce("all_total", F.lit(0)) - F.coalesce(F.col("own").isNotNull().cast("int"), F.lit(0))).cast("long").alias("comparables"),
        median_of_others(F.col("all_total"), F.col("all_middle"), F.col("own")).alias("median_awarded"),
        median_of_others(F.col("ratio_total"), F.col("ratio_middle"), F.col("own_ratio")).alias("median_ratio"))
