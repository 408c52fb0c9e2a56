"""Fingerprints that add up: a hash of the multiset of a text's sentences.

Each paragraph is taken sentence by sentence, and each sentence is hashed to a
wide vector. The fingerprint is the sum of these vectors modulo 2^32. So it
does not depend on the order of sentences, and text can be added to or taken from a
fingerprint without its other text (`plus`, `minus`).

The first lanes of a vector are filled by every sentence and make equal
fingerprints mean equal sentences. Of the other lanes each sentence fills one.
They come in levels that half as many sentences reach each time, so that some
level shows how many sentences differ, in short texts as in long ones. All of
it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from noticeflow.llm.quality_rules import let
from noticeflow.operators.ranking import ordered_rank
from noticeflow.sizing import bounded

# So many levels show the differing sentences of the longest strings there can be.
COUNT, DENSE, LEVELS, LANES = 1, 4, 24, 16
_LEVEL_BITS, _LANE_BITS = LEVELS - 1, 4
_LOW = (1 << 32) - 1
_BUCKET_IDS = 1024
_SENTENCE_END = r"(?<=[.!?])\x20|\n"


def _wrapped(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_LOW))


def vector(text: Column) -> Column:
    """The lanes of a text: the number of its sentences, dense lanes, then levels.
    A null or empty text has only zeros."""
    zero = F.lit(0).cast("long")
    total = lambda xs, f: F.aggregate(xs, zero, lambda a, x: a + f(x))
    sentences = F.filter(F.split(F.coalesce(text, F.lit("")), _SENTENCE_END), lambda s: s != "")

    def level(hashes: Column, k: int) -> Column:
        """The lanes of a level: k low bits of a hash are 0 and the next is 1, or all are 0 in the last level."""
        low = F.lit((1 << min(k + 1, _LEVEL_BITS)) - 1)
        own = F.filter(hashes, lambda h: h.bitwiseAND(low) == (1 << k if k < _LEVEL_BITS else 0))
        place = lambda h: F.shiftright(h, _LEVEL_BITS).bitwiseAND(F.lit(LANES - 1))
        value = lambda h: _wrapped(F.shiftright(h, _LEVEL_BITS + _LANE_BITS))
        return let(own, lambda hs: F.transform(F.sequence(F.lit(0), F.lit(LANES - 1)), lambda i: total(
            hs, lambda h: F.when(place(h) == i, value(h)).otherwise(zero))))

    def lanes(s: Column) -> Column:
        first = [F.size(s).cast("long"), *(total(s, lambda x, k=k: _wrapped(F.xxhash64(x, F.lit(k)))) for k in range(DENSE))]
        rest = let(F.transform(s, lambda x: F.xxhash64(x)), lambda hs: F.concat(*[level(hs, k) for k in range(LEVELS)]))
        return F.transform(F.concat(F.array(*first), rest), _wrapped)

    return let(sentences, lanes)


def plus(a: Column, b: Column) -> Column:
    """The vector of two texts together."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x + y))


def minus(a: Column, b: Column) -> Column:
    """The vector of a text without a part of it."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x - y))


def written(v: Column) -> Column:
    """A vector as text, eight hexadecimal digits for each lane."""
    return F.array_join(F.transform(v, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of sentences that two texts have in common, 0 to 1; null if a vector is null.

    Where d sentences differ, a lane that one of m sentences fills stays equal with a
    chance of exp(-d / m). d is read off the finest level with a quarter of its lanes equal."""
    def differing(both: Column) -> Column:
        found = F.lit(None).cast("double")
        for level in reversed(range(LEVELS)):
            at = COUNT + DENSE + level * LANES
            equal = F.size(F.filter(F.slice(both, at + 1, LANES), lambda x: x))
            share = F.greatest(equal, F.lit(0.5)) / LANES
            reach = LANES * 2 ** min(level + 1, LEVELS - 1)
            estimate = -F.log(share) * reach
            found = estimate if level == LEVELS - 1 else F.when(equal >= LANES / 4, estimate).otherwise(found)
        return found

    sentences = a[0] + b[0]
    part = let(F.zip_with(a, b, lambda x, y: x == y), differing)
    return F.when(a.isNull() | b.isNull(), None).when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - F.greatest(part, F.lit(1.0)) / sentences))


def with_next(docs: DataFrame, columns: list[str], *, id_col: str = "id") -> DataFrame:
    """docs with `next`, the given columns of the row with the next smaller id; after the smallest comes the largest.

    Ids are cut into stretches of 1,024 numbers, and each stretch is ordered by
    itself. The largest id of each stretch is also sent to the next higher one
    in use, and the largest of all to the lowest. Rows with a null id are left out.
    """
    stretch = F.floor(F.col(id_col) / _BUCKET_IDS)
    tops = ordered_rank(docs.where(F.col(id_col).isNotNull()).groupBy(stretch.alias("stretch")).agg(F.max(id_col).alias("top")),
                        [F.col("stretch")], "place").select("stretch", "top", F.col("place").cast("long").alias("place"))
    count = F.broadcast(tops.agg(F.count(F.lit(1)).alias("n")).withColumn("one", F.lit(1)))
    above = tops.withColumn("one", F.lit(1)).join(count, "one").select(
        "top", (F.col("place") % F.col("n") + 1).alias("place"))
    ghosts = above.join(tops.select("place", F.col("stretch").alias("to")), "place").select("top", "to")
    rows = docs.withColumn("stretch", stretch).join(bounded(ghosts), F.col(id_col) == F.col("top"), "left")
    own = F.struct(F.col("stretch").alias("stretch"), F.lit(False).alias("copied"))
    sent = F.struct(F.col("to").alias("stretch"), F.lit(True).alias("copied"))
    spread = (rows.where(F.col(id_col).isNotNull())
              .withColumn("at", F.explode(F.when(F.col("to").isNull(), F.array(own)).otherwise(F.array(own, sent))))
              .drop("stretch", "top", "to").withColumns({"stretch": F.col("at.stretch"), "copied": F.col("at.copied")}).drop("at"))
    order = Window.partitionBy("stretch").orderBy(F.col("copied"), F.col(id_col).desc(), *columns)
    return spread.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("copied")).drop("stretch", "copied")


def fingerprint_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs -> id, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next.

    `edited` is the text with its last third (rounded down) replaced by as many
    characters, or all, from the start of the next document in descending order of ids.
    near_* say how alike the fingerprint is to those of the edited text and the next
    document. One row per row of docs, in which equal ids follow the order of their
    texts; a null text counts as empty. A row with a null id has no next
    document: nothing replaces its last third, and near_next is null. Other
    columns are left out.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), text.alias("text"))
    placed = with_next(rows, ["text"])
    alone = rows.where(F.col("id").isNull()).withColumn("next", F.lit(None).cast("struct<text: string>"))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.coalesce(F.substring("next.text", F.lit(1), third), F.lit("")))
    found = placed.union(alone).select(
        "id", n.cast("long").alias("n_chars"), edited.alias("edited"), vector(F.col("text")).alias("own"),
        F.when(F.col("next").isNotNull(), vector(F.col("next.text"))).alias("after")).withColumn("changed", vector(F.col("edited")))
    return found.select(
        F.col("id").alias(id_col), "n_chars", "edited", written(F.col("own")).alias("fingerprint"),
        written(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("after")).alias("near_next"))
