"""Removing long passages that occur more than once, byte for byte.

A byte goes when it lies in a string of `length` bytes (a window) that also
starts somewhere else in the corpus. Comparing all windows with each other, or
sorting all suffixes of a corpus, would move hundreds of times its size. So the
suffix arrays are kept for the places where it is open which windows repeat:

1. Each window is tied to an anchor: the place of the smallest hash in its first
   half. Equal windows have equal anchors. Neighbouring windows with the same
   anchor form a cell, about one for every hundred bytes. Only hashes of
   cells are shuffled. A cell whose common bytes are unique holds no repeat; cells
   that agree as a whole repeat as a whole.
2. What is left are cells at the edges of repeats. They are cut into pieces
   whose windows share all but a few bytes at either end. The shared bytes become
   one symbol, and a suffix array over such short strings finds, next to each
   suffix, whether another one starts with the same window.

Groups of copies are counted before they are shuffled, and a piece with very many
different ends is counted window by window instead of being gathered in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.batches import slices
from noticeflow.llm.shingles import RunHashes, mix
from noticeflow.llm.suffix_array import suffix_array
from noticeflow.llm.work_tables import WorkTables

WINDOW = 400
MARKS_BROADCAST_BYTES, MARK_BYTES = 32 << 20, 48
GATHERED_STRINGS = 20_000
_PLACE_BITS = 28
_SORTED_AT_ONCE = 100_000
_ALL = -1  # every window of a cell or piece


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each place on."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return mix(eights[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ mix(eights[8:]))


class Cells:
    """The cells of one text: anchors with their first and last window start."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.reach = data, length, length // 2
        self.step = length // 16
        windows = len(data) - length + 1
        if windows < 1:
            self.anchor = self.first = self.last = np.zeros(0, np.int64)
            return
        self.hashes = RunHashes(data)
        n = windows + self.reach - 1
        at = np.arange(n)
        low = np.uint64((1 << _PLACE_BITS) - 1)
        keys = (_gram_hashes(data)[:n] & ~low) | at.astype(np.uint64)
        # Smallest key of each stretch of `reach`, from smallest keys before and after block ends.
        blocks = np.full(-(-n // self.reach) * self.reach, ~np.uint64(0))
        blocks[:n] = keys
        blocks = blocks.reshape(-1, self.reach)
        before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        anchors = (np.minimum(after[:windows], before[self.reach - 1:n]) & low).astype(np.int64)
        self.first = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.last = np.append(self.first[1:], windows) - 1
        self.anchor = anchors[self.first]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the bytes that all windows of a cell share, and hash of the cell as a whole."""
        shared = self.hashes(self.anchor, self.anchor + self.length - self.reach + 1)
        whole = self.hashes(self.first, self.last + self.length)
        return shared, whole + (self.anchor - self.first).astype(np.uint64)

    def index(self, anchors: np.ndarray) -> np.ndarray:
        """Which cells have the given anchors; -1 for an anchor of another text."""
        if not len(self.anchor):
            return np.full(len(anchors), -1)
        i = np.minimum(np.searchsorted(self.anchor, anchors), len(self.anchor) - 1)
        return np.where(self.anchor[i] == anchors, i, -1)

    def pieces(self, cells: np.ndarray) -> Iterator[tuple[int, int, int, int, bytes, bytes]]:
        """Pieces of the given cells: anchor, number, two hashes of the shared bytes, the bytes left and right of them.

        Piece q has the windows that start q * step to (q + 1) * step - 1 bytes before the anchor."""
        span = self.step - 1
        anchor, first, last, shared = (x[cells] for x in (self.anchor, self.first, self.last, self.keys()[0]))
        least = (anchor - last) // self.step
        pieces = (anchor - first) // self.step + 1 - least
        cell = np.repeat(np.arange(len(cells)), pieces)
        q = np.arange(len(cell)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + least[cell]
        start = anchor[cell] - q * self.step
        end = start - span + self.length
        left, right = np.maximum(first[cell], start - span), end + span - np.maximum(0, start - last[cell])
        for *numbers, a, b, c, d in zip(*(x.tolist() for x in (anchor[cell], q, shared[cell], self.hashes(start, end), left, start, end, right))):
            yield *numbers, self.data[a:b].tobytes(), self.data[c:d].tobytes()

    def covered(self, a: np.ndarray, q: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Which bytes lie in a repeated window. Each mark has an anchor a, a piece q or _ALL,
        and the mask of its repeated windows or _ALL."""
        cell = self.index(a)
        a, q, mask, cell = (x[cell >= 0] for x in (a, q, mask, cell))
        whole = q == _ALL
        first, last = [self.first[cell[whole]]], [self.last[cell[whole]]]
        if not whole.all():
            a, q, mask, cell = (x[~whole] for x in (a, q, mask, cell))
            row, t = np.nonzero(mask[:, None] >> np.arange(self.step) & 1)
            start = a[row] - q[row] * self.step - t
            start = start[(start >= self.first[cell[row]]) & (start <= self.last[cell[row]])]
            first.append(start)
            last.append(start)
        edges = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(edges, np.concatenate(first), 1)
        np.add.at(edges, np.concatenate(last) + self.length, -1)
        return np.cumsum(edges[:-1]) > 0


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def repeated_windows(groups: list[list[tuple[bytes, bytes]]], step: int) -> list[list[int]]:
    """For each string (left and right bytes) of each group, a mask of the windows
    that another string of the group has too: bit t for the one that takes t bytes on the left."""
    text, where = [], []
    for g, strings in enumerate(groups):
        for k, (left, right) in enumerate(strings):
            where.append((g, k, len(text) + len(left), len(left), step - 1 - len(right)))
            text += [b + 2 for b in left]
            text.append(258 + g)
            text += [b + 2 for b in right]
            text.append(1)  # no window runs past its string
    owner = {}
    for g, k, middle, most, least in where:
        for t in range(least, most + 1):
            owner[middle - t] = (g, k, t)
    masks = [[0] * len(strings) for strings in groups]
    previous, window = None, None
    for s in suffix_array(text):
        if s not in owner:
            continue
        found = text[s:s + step]
        if found == window:
            for g, k, t in (owner[previous], owner[s]):
                masks[g][k] |= 1 << t
        previous, window = s, found
    return masks


def _with_marks(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """docs with the marks of their text, sent to every task while they are few bytes."""
    size = marks.agg(F.sum(F.size("marks") + 2)).first()[0] or 0
    return docs.join(F.broadcast(marks) if size * MARK_BYTES <= MARKS_BROADCAST_BYTES else marks, "text_key", how)


def _by_text(marks: DataFrame) -> DataFrame:
    """One row per text; a text has no more marks than it has pieces."""
    return marks.distinct().groupBy("text_key").agg(F.collect_list(F.struct("a", "q", "mask")).alias("marks"))


def _window_masks(strings: DataFrame, step: int) -> DataFrame:
    """Masks of strings in groups too large to gather, by counting each window."""
    windows = strings.select("shared", "common", "left", "right", F.explode(F.sequence(
        F.lit(step - 1) - F.length("right"), F.length("left"))).alias("t")).withColumn(
        "window", F.expr(f"concat(substring(left, length(left) - t + 1, t), substring(right, 1, {step - 1} - t))"))
    key = ["shared", "common", "t", "window"]
    repeated = windows.groupBy(*key).count().where("count > 1").drop("count")
    return windows.join(repeated, key).groupBy("shared", "common", "left", "right").agg(
        F.expr("bit_or(shiftleft(1L, t))").alias("mask"))


def remove_repeats(docs: DataFrame, *, length: int = WINDOW, least_words: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs -> id, kept (the bytes that stay), removed (array of start and end of each removed run).

    Texts count as UTF-8 bytes. A byte goes if a string of `length` bytes over it
    also starts elsewhere, in the same text or another; all occurrences go. Runs of such
    bytes stay if they have fewer than least_words words and are shorter than WINDOW.
    Strings are judged on the texts as given, and never run across two texts.
    One row per row of docs; repeated rows repeat each other. A null or empty
    text keeps nothing and loses nothing. Other columns are left out.
    Intermediate tables go to the shared work folder. length must be from 64 to 1,000.
    """
    if not 64 <= length <= 1_000:
        raise ValueError(f"length must be from 64 to 1,000 bytes, not {length}")
    step = length // 16
    tables = WorkTables(docs.sparkSession, "repeated-text")
    stored = tables.store
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                for key, text in zip(part.column("text_key").to_pylist(), part.column("text").to_pylist()):
                    cells = Cells(_bytes_of(text), length)
                    if len(cells.anchor):
                        out.append((*(k.view(np.int64) for k in cells.keys()), np.full(len(cells.anchor), key), cells.anchor))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                     ["shared", "whole", "text_key", "a"])

    long_texts = rows.where(F.octet_length("text") >= length).select("text_key", "text")
    cells = stored(long_texts.mapInArrow(scan, "shared long, whole long, text_key long, a long"), "cells")
    # Counts are stored before cells meet them: Spark splits a frequent key only where a join reads both sides from a plain shuffle.
    shared = cells.groupBy("shared").agg(F.count(F.lit(1)).alias("cells"), (F.min("whole") != F.max("whole")).alias("differ")).where("cells > 1")
    cells = stored(cells.join(stored(shared.drop("cells"), "shared"), "shared"), "shared-cells")
    tables.keep_only("shared-cells")
    # Of equal cells, those of one text stand for all when their edges are compared.
    alike = stored(cells.groupBy("shared", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min("text_key").alias("chosen")), "alike")
    known = stored(cells.join(alike, ["shared", "whole"]).select(
        "text_key", "a", (F.col("copies") > 1).alias("repeats"), (F.col("differ") & (F.col("text_key") == F.col("chosen"))).alias("open")).distinct(), "known")
    tables.keep_only("known")

    def mark(df: DataFrame) -> DataFrame:
        return df.select("text_key", "a", F.lit(_ALL).alias("q"), F.lit(_ALL).cast("long").alias("mask"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                for key, text, marks in zip(part.column("text_key").to_pylist(), part.column("text").to_pylist(), part.column("marks")):
                    found = Cells(_bytes_of(text), length)
                    chosen = found.index(marks.values.field("a").to_numpy())
                    out += [(key, *piece) for piece in found.pieces(chosen[chosen >= 0])]
                if out:
                    key, a, q, one, two, left, right = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key), pa.array(a, pa.int64()), pa.array(q, pa.int32()), pa.array(np.array(one, np.uint64).view(np.int64)),
                         pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(left, pa.binary()), pa.array(right, pa.binary())],
                        ["text_key", "a", "q", "shared", "common", "left", "right"])

    pieces = stored(_with_marks(long_texts, _by_text(mark(known.where("open"))), "inner").mapInArrow(
        cut, "text_key long, a long, q int, shared long, common long, left binary, right binary"), "pieces")
    tables.keep_only("known", "pieces")
    group, string = ["shared", "common"], ["shared", "common", "left", "right"]
    strings = pieces.groupBy(*string).agg(F.count(F.lit(1)).alias("copies"))
    sizes = strings.groupBy(*group).agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("pieces")).where("pieces > 1")
    strings = stored(strings.join(sizes, group), "strings")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a group follow each other."""
        groups, keys, held = [], [], 0

        def finish() -> pa.RecordBatch:
            masks = repeated_windows(groups, step)
            out = [(*k, *s, m) for k, strings_, ms in zip(keys, groups, masks) for s, m in zip(strings_, ms) if m]
            columns = list(zip(*out)) or [()] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()))],
                [*string, "mask"])

        for batch in batches:
            for a, b, left, right in zip(*(batch.column(c).to_pylist() for c in string)):
                if not keys or keys[-1] != (a, b):
                    if held > _SORTED_AT_ONCE:
                        yield finish()
                        groups, keys, held = [], [], 0
                    keys.append((a, b))
                    groups.append([])
                groups[-1].append((left, right))
                held += len(left) + len(right) + 2
        if groups:
            yield finish()

    mixed = strings.where("kinds > 1").select(*string, "kinds")
    gathered = (mixed.where(F.col("kinds") <= GATHERED_STRINGS).select(*string).repartition(*group).sortWithinPartitions(*group)
                .mapInArrow(compare, "shared long, common long, left binary, right binary, mask long"))
    masks = (gathered.union(_window_masks(mixed.where(F.col("kinds") > GATHERED_STRINGS), step))
             .union(strings.where("copies > 1").select(*string, F.lit(_ALL).cast("long").alias("mask"))))
    edges = pieces.join(masks, string).select("text_key", "a", "q", "mask")
    marks = stored(_by_text(mark(known.where("repeats")).union(edges)), "marks")
    tables.keep_only("marks")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in slices(batch):
                kept, removed = [], []
                for text, found in zip(part.column("text").to_pylist(), part.column("marks")):
                    data, spans = _bytes_of(text), []
                    if found.is_valid:
                        marked = found.values
                        gone = Cells(data, length).covered(*(marked.field(c).to_numpy() for c in ("a", "q", "mask")))
                        ends = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                        if least_words:
                            short = [b - a < WINDOW and len(data[a:b].tobytes().split()) < least_words for a, b in ends]
                            for a, b in ends[short]:
                                gone[a:b] = False
                            ends = ends[~np.array(short, bool)]
                        spans, data = [{"start": a, "end": b} for a, b in ends.tolist()], data[~gone]
                    kept.append(data.tobytes())
                    removed.append(spans)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(kept, pa.binary()), pa.array(removed, runs)],
                                                 ["id", "kept", "removed"])

    return _with_marks(rows, marks, "left").select("id", "text", "marks").mapInArrow(
        strip, f"id {kind}, kept binary, removed array<struct<start: long, end: long>>").withColumnRenamed("id", id_col)
