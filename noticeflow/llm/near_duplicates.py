"""Near duplicates by an n-gram Jaccard join.

Two texts link when their sets of word shingles overlap enough. Equal sets are
first reduced to one node. Each node lists its shingles from rare to frequent;
two sets that are similar enough share a shingle near the start of both lists,
so nodes only meet on these prefixes.

In a large group of copies nearly all nodes meet on the same shingles. There,
each node is first compared with the group's hub: the node that has the shared
shingle nearest to its start, which is the one with the fewest changes. Only
nodes that are still apart after that are compared with each other. This finds
the same components as comparing all pairs, with work that grows with the
number of nodes rather than of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.batches import slices
from noticeflow.llm.components import connected_components
from noticeflow.llm.shingles import SHINGLE_WORDS, set_key, shingle_set
from noticeflow.sizing import bounded
from noticeflow.llm.work_tables import WorkTables

# Frequencies are counted in this many slots. Shingles that share a slot are
# ordered as if equally frequent, which costs time in a huge corpus, never links.
SLOT_BITS = 20
_PART_BITS = 14


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def frequency_classes(docs: DataFrame, text_col: str, words: int) -> np.ndarray:
    """For each slot, a number that grows with how many documents use its shingles."""
    parts = 1 << (SLOT_BITS - _PART_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                found = [shingle_set(t, words) for t in part.column("text").to_pylist()]
                counts += np.bincount(_slots(np.concatenate(found)), minlength=len(counts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts), pa.int32()), pa.array([c.tobytes() for c in counts.reshape(parts, -1)], pa.binary())],
            ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _PART_BITS, np.int64)
        for batch in batches:
            for c in batch.column("counts"):
                total += np.frombuffer(c.as_buffer(), np.int64)
        classes = np.round(4 * np.log2(total + 1)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([classes.tobytes()], pa.binary())],
                                         ["part", "classes"])

    rows = (docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInArrow(add, "part int, classes binary").collect())  # one megabyte in all
    out = np.zeros((parts, 1 << _PART_BITS), np.uint8)
    for r in rows:
        out[r.part] = np.frombuffer(r.classes, np.uint8)
    return out.reshape(-1)


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Shingles that sets of n and m must share to be similar enough."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent) - 1e-9)


def _can_meet(x: str, y: str, percent: int) -> Column:
    """Length, prefix and positional filter for two entries of the same shingle."""
    n, i, m, j = (F.col(f"{s}.{c}") for s in (x, y) for c in ("n", "pos"))
    need = _needed(n, m, percent)
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m)) & (i <= n - need) & (j <= m - need)
            & (F.least(i, j) + F.least(n - i, m - j) >= need))


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether sorted sets x and y are similar enough. The suffix filter compares
    how many members they have in each of 16 ranges before the exact count."""
    cuts = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
    differ = sum(abs(np.diff(np.searchsorted(x, cuts), prepend=0, append=len(x))
                     - np.diff(np.searchsorted(y, cuts), prepend=0, append=len(y))))
    total = len(x) + len(y)
    if 100 * (total - differ) < 2 * percent * (total + differ) / 2:
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (total - shared)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, tables: WorkTables, name: str, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough.

    nodes: node, key, first_doc. Only texts of nodes that occur in a pair are read."""
    pairs = tables.store(pairs, f"{name}-pairs")
    wanted = tables.store(nodes.join(pairs.select("a").union(pairs.select("b")).distinct().toDF("node"), "node").select(
        "node", "key", "first_doc"), f"{name}-wanted")
    texts = docs.join(bounded(wanted), F.col("id") == F.col("first_doc")).select(
        "node", "key", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [shingle_set(t, words) for t in part.column("text").to_pylist()]
                own = pa.array([set_key(s) == k for s, k in zip(found, part.column("key").to_pylist())])  # an id may have two texts
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([s.tobytes() for s in found], pa.binary())],
                                                 ["node", "shingles"]).filter(own)

    kept = tables.store(texts.mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"]), f"{name}-sets")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(
                [_similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                 for x, y in zip(batch.column("x"), batch.column("y"))], pa.bool_()))

    both = (pairs.join(kept.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(kept.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y"))
    return tables.store(both.mapInArrow(check, "a long, b long"), f"{name}-links")


def near_duplicates(docs: DataFrame, *, percent: int = 80, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """docs -> id, n_shingles, component_id.

    Two documents link when their sets of distinct shingles of `words` words
    have a Jaccard similarity of percent / 100 or more; component_id is the
    smallest id that links reach, the document's own included. One row per row
    of docs, repeated rows included; other columns are left out. A text without
    words has no shingles and its own component. A row with a null id is not
    compared and has a null component. The result is written to the shared work
    folder.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "near-duplicates")
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    classes = spark.sparkContext.broadcast(frequency_classes(rows, "text", words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, keys, prefixes = [], [], []
                for text in part.column("text").to_pylist():
                    s = shingle_set(text, words)
                    n = len(s)
                    length = n - -(-percent * n // 100) + 1 if n else 0
                    order = np.argsort(classes.value[_slots(s)], kind="stable")[:length]  # s is sorted: equals by hash
                    sizes.append(n)
                    keys.append(set_key(s) if n else None)
                    prefixes.append(s[order])
                ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int32()), pa.array(keys, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes).view(np.int64)))],
                    ["id", "n", "key", "prefix"])

    described = tables.store(rows.mapInArrow(describe, f"id {kind}, n int, key binary, prefix array<long>"), "documents")
    nodes = tables.store(described.where("n > 0 AND id IS NOT NULL").groupBy("key")
                         .agg(F.min("id").alias("first_doc"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
                         .withColumn("node", F.monotonically_increasing_id()), "nodes")

    entries = nodes.select("node", "n", F.posexplode("prefix").alias("pos", "shingle"))
    groups = (entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("members"), F.min("n").alias("least_n"),
                                             F.min(F.struct("pos", "node", "n")).alias("hub")).where("members > 1"))
    # An entry counts only if it can meet at least the shortest set of its group.
    shortest = F.greatest(F.col("least_n"), F.ceil(percent * F.col("n") / F.lit(100) - 1e-9))
    meetings = tables.store(entries.join(groups, "shingle").where(F.col("pos") <= F.col("n") - _needed(F.col("n"), shortest, percent))
                            .select("shingle", "node", "n", "pos", "hub"), "meetings")

    pair = (F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    to_hub = (meetings.select(F.struct("node", "n", "pos").alias("x"), F.col("hub").alias("y"))
              .where((F.col("x.node") != F.col("y.node")) & _can_meet("x", "y", percent)).select(*pair).distinct())
    links = _verified(to_hub, nodes, rows, tables, "hub", words, percent)
    near = connected_components(links)

    def placed(df: DataFrame, node: str, name: str) -> DataFrame:
        return df.join(near.select(F.col("node").alias("_n"), F.col("component").alias(name)), F.col(node) == F.col("_n"), "left"
                       ).withColumn(name, F.coalesce(name, F.col(node))).drop("_n")

    hubs = placed(meetings.select(F.col("hub.node").alias("hub_node")).distinct(), "hub_node", "hub_part")
    members = tables.store(placed(meetings.withColumn("hub_node", F.col("hub.node")), "node", "part").join(hubs, "hub_node").select(
        "shingle", F.struct("node", "n", "pos", "part").alias("x"), "hub_part"), "placed")
    tables.keep_only("documents", "nodes", "placed", "hub-pairs", "hub-links")
    apart = members.where("x.part != hub_part").select("shingle", "x")
    others = members.select("shingle", F.col("x").alias("y"), (F.col("x.part") != F.col("hub_part")).alias("y_apart"))
    rest = (apart.join(others, "shingle")
            .where((F.col("x.part") != F.col("y.part")) & (~F.col("y_apart") | (F.col("x.node") < F.col("y.node")))
                   & _can_meet("x", "y", percent)).select(*pair).distinct().join(spark.read.parquet(f"{tables.root}/hub-pairs"), ["a", "b"], "left_anti"))
    more = _verified(rest, nodes, rows, tables, "rest", words, percent)

    parts = connected_components(links.union(more))
    placed_nodes = nodes.select("node", "key", "first_doc").join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = placed_nodes.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_key = placed_nodes.join(smallest, "component").select("key", "component_id")
    found = tables.store(described.join(by_key, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")), "components")
    tables.keep_only("components")
    return found
