"""Taking passages of benchmark items out of training documents.

The items, as sequences of normalised words, are put into one generalised suffix
automaton. The words of a document are then read once; the automaton always knows
the longest run of words up to the current one that some item has too. Where the
run is as long as the limits say, its words are marked and later cut out.

The automaton of up to BLOCK_BYTES of item text is sent to every task. A larger
benchmark is dealt into several blocks, and the documents are read once for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.batches import slices
from noticeflow.sources.store import new_work_dir

BLOCK_BYTES = 2 << 20
PIECE_WORDS = 10_000
# A-Z count as a-z. Words are made of 0-9, a-z and all characters beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_AS_WORDS = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


class ItemAutomaton:
    """Generalised suffix automaton of item texts, with the items behind each telling run of words.

    pieces are (item, words, size): every run of `size` consecutive words gives the item away.
    """

    def __init__(self, pieces: Iterable[tuple[str, Sequence[bytes], int]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.found: dict[int, dict[int, set[str]]] = {}  # state -> size of a telling run -> items
        pieces = list(pieces)
        for _, words, _ in pieces:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for item, words, size in pieces:
            state = held = 0
            for word in words:
                state, held = self.next[state][word], held + 1
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                held = min(held, size)
                if held == size:
                    self.found.setdefault(state, {}).setdefault(size, set()).add(item)
        # The shortest telling run that ends where a run of the state ends.
        self.least = [math.inf] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.least[state] = min(self.least[self.link[state]], *self.found.get(state, [math.inf]), math.inf)

    def _state(self, length: int, link: int, after: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(after)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._ending(last, word)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._ending(p, word)
        return new

    def _ending(self, p: int, word: bytes) -> int:
        """The state whose longest run is that of p and the word; split off if the state there has longer ones."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        short = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = short
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = short
            p = self.link[p]
        return short

    def search(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The telling runs of words in a text (start and end, the longest at each end), and their items."""
        after, link, length, least, known = self.next, self.link, self.length, self.least, self.next[0]
        runs, items = [], set()
        state = size = 0
        for end, word in enumerate(words, 1):
            if word not in known:
                state = size = 0
                continue
            while word not in after[state]:
                state = link[state]
                size = length[state]
            state = after[state][word]
            size += 1
            if size >= least[state]:
                longest, s = 0, state
                while s > 0:
                    for n, owners in self.found.get(s, {}).items():
                        if n <= size:
                            longest = max(longest, n)
                            items |= owners
                    s = link[s]
                runs.append((end - longest, end))
        return runs, items


def _merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_words(text: str, runs: Sequence[tuple[int, int]]) -> str:
    """text without the given runs of words; what stands between two words of a run goes with it."""
    data = text.encode()
    inside = np.frombuffer(data.translate(_AS_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
    kept, at = [], 0
    for start, end in runs:
        kept.append(data[at:edges[start, 0]])
        at = edges[end - 1, 1]
    return b"".join([*kept, data[at:]]).decode()


def _item_pieces(items: DataFrame, length: int, coverage: float, item_col: str, text_col: str) -> DataFrame:
    """item, words and size of the telling runs; long items in pieces that overlap, so that no run is cut."""
    lower = F.translate(items[text_col].cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = items.select(F.coalesce(items[item_col].cast("string"), F.lit("")).alias("item"),
                        F.regexp_extract_all(lower, F.lit(_WORD), 0).alias("words")).where(F.size("words") > 0)
    rows = rows.withColumn("size", F.greatest(F.lit(1), F.least(F.lit(length), F.ceil(F.size("words") * coverage))).cast("int"))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("size"), F.lit(PIECE_WORDS))
    return rows.withColumn("start", F.explode(starts)).select(
        "item", F.slice("words", F.col("start") + 1, F.lit(PIECE_WORDS - 1) + F.col("size")).alias("words"), "size")


def decontaminate(docs: DataFrame, items: DataFrame, *, length: int = 10, coverage: float = 1.0, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """docs -> id, n_words, n_hit, items, cleaned.

    Words of a document are hit where `length` consecutive words of an item stand, or the
    part `coverage` of its words if these are fewer (1: short items count as a whole). n_hit is
    the number of hit words; items are the ids of the items found, as sorted strings, each
    once; cleaned is the text without the hit words, or null where none is hit.

    One row per row of docs, repeated rows included; a null text, or one without
    words, has no hits. Items with equal ids count as one, those with a null id as ''.
    Items without words are never found, and an empty table of items hits nothing. Other columns are left out.
    """
    if length < 1 or not 0 < coverage <= 1:
        raise ValueError("length must be 1 or more, and coverage above 0 and at most 1")
    spark = docs.sparkSession
    path = new_work_dir(spark, "decontamination")
    _item_pieces(items, length, coverage, item_col, item_text_col).write.parquet(f"{path}/items")
    pieces = spark.read.parquet(f"{path}/items")
    held = pieces.agg(F.sum(F.octet_length(F.array_join("words", " ")))).first()[0] or 0
    blocks = 1 + held // BLOCK_BYTES

    runs = "array<struct<start: int, end: int>>"
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"),
                       F.array().cast(runs).alias("runs"), F.array().cast("array<string>").alias("items"))
    kind = rows.schema["id"].dataType.simpleString()

    def step(automaton, last: bool):
        run_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = automaton.value.search
            for batch in batches:
                for part in slices(batch):
                    out = []
                    for text, before, known in zip(*(part.column(c).to_pylist() for c in ("text", "runs", "items"))):
                        words = (text or "").encode().translate(_AS_WORDS).split()
                        new, owners = search(words)
                        found = _merged([*((r["start"], r["end"]) for r in before), *new]) if before or new else []
                        owners = sorted({*known, *owners})
                        if last:
                            out.append((len(words), sum(b - a for a, b in found), owners, without_words(text, found) if found else None))
                        else:
                            out.append((text, [{"start": a, "end": b} for a, b in found], owners))
                    fields = ([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("cleaned", pa.string())]
                              if last else [("text", pa.string()), ("runs", run_type), ("items", pa.list_(pa.string()))])
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), *(pa.array(c, t) for c, (_, t) in zip(zip(*out), fields))], ["id", *(n for n, _ in fields)])
        return scan

    for k in range(blocks):
        block = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k).collect()
        automaton = spark.sparkContext.broadcast(ItemAutomaton((r.item, [w.encode() for w in r.words], r["size"]) for r in block))
        if k == blocks - 1:
            break
        rows.mapInArrow(step(automaton, False), f"id {kind}, text string, runs {runs}, items array<string>").write.parquet(f"{path}/{k}")
        rows = spark.read.parquet(f"{path}/{k}")
    return rows.mapInArrow(step(automaton, True), f"id {kind}, n_words long, n_hit long, items array<string>, cleaned string"
                           ).withColumnRenamed("id", id_col)
