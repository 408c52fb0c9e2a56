"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are
linked, and what lies between two such places is a group of tokens that stand for each other.
How often an id of one is linked with an id of the other tells which tokens correspond.

Corpora hold many exact copies, so documents are first brought together by their full text: each
text is cut and aligned once, and counts as often as it occurs. Of two linked tokens, one ends with the
other. So the number of linked id pairs is bounded by the two vocabularies, whatever the corpus, and their
counts can be sent to every task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.batches import share_file, slices
from noticeflow.llm.pretokens import SPLIT
from noticeflow.sources.store import new_work_dir

# Texts with more copies than one in so many of all rows are fewer than that; they are joined by broadcast.
FREQUENT = 1_000
BROADCAST_BYTES = 32 << 20


def byte_level_bytes() -> dict[str, int]:
    """What byte each character of a byte-level vocabulary stands for: printable ones for
    themselves, the others, in order, for the characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelTokens:
    """A byte-level BPE tokenizer from its JSON file. It encodes a blank and the text."""

    def __init__(self, data: bytes):
        import tiktoken
        model = json.loads(data)["model"]
        vocabulary = model["vocab"]
        parts = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        made = [vocabulary["".join(p)] for p in parts]
        if made != sorted(made):
            raise ValueError("ids must follow the order of the merges")
        table = byte_level_bytes()
        self.bytes = [b""] * (1 + max(vocabulary.values()))
        for token, k in vocabulary.items():
            self.bytes[k] = bytes(table[c] for c in token) if all(c in table for c in token) else token.encode()
        merged = {*made}
        ranks = {self.bytes[k]: k for k in vocabulary.values() if k in merged or len(self.bytes[k]) == 1}
        self._encode = tiktoken.Encoding("json", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, text: str) -> list[int]:
        return self._encode(" " + text)


class PieceTokens:
    """A sentencepiece model, which puts a blank in front of a text itself."""

    def __init__(self, data: bytes):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self._encode = model.encode
        size = model.get_piece_size()
        self.bytes = [bytes([int(model.id_to_piece(k)[3:-1], 16)]) if model.is_byte(k)
                      else model.id_to_piece(k).replace("▁", " ").encode() for k in range(size)]

    def __call__(self, text: str) -> list[int]:
        return self._encode(text, num_threads=1)


class Aligner:
    """Aligns the tokens of two tokenizers, each a function of a text with `bytes`, the bytes of each id."""

    def __init__(self, a, b):
        self._sides = [(side, np.array([len(x) for x in side.bytes])) for side in (a, b)]
        size = max(len(a.bytes), len(b.bytes))
        self._words = [f"{k}{end}" for end in ",|;" for k in range(size)]
        self._size = size

    def __call__(self, text: str) -> tuple[int, int, np.ndarray, np.ndarray, str]:
        """Numbers of tokens, the linked ids of both sides, and the groups."""
        wanted, ids, ends = (" " + text).encode(), [], []
        for side, lengths in self._sides:
            found = side(text) if text else []
            if b"".join(map(side.bytes.__getitem__, found)) != wanted:
                nothing = np.zeros(0, np.int64)
                return 0, 0, nothing, nothing, ""
            ids.append(np.array(found))
            ends.append(np.cumsum(lengths[ids[-1]]))
        last = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        # Tokens by group, those of the first side in front, each with the sign that follows it.
        group = np.concatenate([2 * (np.cumsum(last[0]) - last[0]), 2 * (np.cumsum(last[1]) - last[1]) + 1])
        signs = np.concatenate([last[0] * 1, last[1] * 2])
        words = (np.concatenate(ids) + self._size * signs)[np.argsort(group, kind="stable")]
        listed = "".join(map(self._words.__getitem__, words.tolist()))[:-1]
        return len(ids[0]), len(ids[1]), ids[0][last[0]], ids[1][last[1]], listed


def align(docs: DataFrame, a_file: str, b_file: str, *, groups: Callable[[Column], Column] = lambda g: g, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """docs -> id, n_a, n_b, n_links, groups, n_best, count_sum.

    a_file is the JSON file of a byte-level BPE tokenizer, b_file a sentencepiece model; both read a blank
    and the text. Strings of special tokens are ordinary text. `groups` lists the ids, like
    `a1,a2|b1;a3|b2,b3`; as that takes several times the room of the text, a function of the column may say what to keep
    of it. A link is a token of each side that end at the same byte, one for each group. Its count is how many links of
    all rows, repeated ones included, are of the same two ids; n_best links have the highest count of their b id,
    and count_sum adds up the counts. One row per row of docs; an empty table gives none, and other columns are left
    out. A null or empty text, and one that a tokenizer doesn't keep byte for byte, has no tokens: zeros and an empty list.
    """
    spark = docs.sparkSession
    root = new_work_dir(spark, "token-alignment")
    files = share_file(spark, a_file), share_file(spark, b_file)
    size_b = len(PieceTokens(files[1].value).bytes)
    # A pair of ids as one number.
    code = np.uint32 if len(ByteLevelTokens(files[0].value).bytes) * size_b <= 1 << 32 else np.uint64

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevelTokens(files[0].value), PieceTokens(files[1].value))
        for batch in batches:
            for part in slices(batch):
                out = []
                for text in part.column("text").to_pylist():
                    n_a, n_b, a, b, listed = aligner(text)
                    out.append((n_a, n_b, len(a), listed, (a.astype(code) * code(size_b) + b.astype(code)).tobytes()))
                types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("copies"), *(pa.array(c, t) for c, t in zip(zip(*out), types))],
                                                 ["key", "copies", "n_a", "n_b", "n_links", "groups", "pairs"])

    def pairs_of(part: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(p, code).astype(np.int64) for p in part.column("pairs").to_pylist()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each pair of a task once, with its links."""
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "pairs"):
                found = pairs_of(part)
                weights = np.repeat(part.column("copies").to_numpy(), [len(f) for f in found])
                pairs, at = np.unique(np.concatenate([pairs, *found]), return_inverse=True)
                total = np.zeros(len(pairs), np.int64)
                np.add.at(total, at, np.concatenate([counts, weights]))
                counts = total
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    texts = rows.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(F.sha2("text", 256).alias("key"), "copies", "text")
    texts = stored(texts.mapInArrow(cut, "key string, copies long, n_a long, n_b long, n_links long, groups string, pairs binary")
                   .withColumn("groups", groups(F.col("groups"))), "texts")
    found = stored(texts.select("copies", "pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    table = found.orderBy("pair").toArrow()  # no larger than the vocabularies allow
    pairs, counts = (table.column(c).to_numpy() for c in ("pair", "n"))
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, counts)
    known = spark.sparkContext.broadcast((pairs, counts, counts == highest[pairs % size_b]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            for part in slices(batch, "pairs"):
                at = [np.searchsorted(pairs, f) for f in pairs_of(part)]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array([int(best[i].sum()) for i in at], pa.int64()),
                                                  pa.array([int(counts[i].sum()) for i in at], pa.int64())], ["key", "n_best", "count_sum"])

    judged = texts.select("key", "pairs").mapInArrow(judge, "key string, n_best long, count_sum long")
    measures = stored(texts.drop("pairs").join(judged, "key"), "measures")
    return _join_measures(rows, measures).withColumnRenamed("id", id_col)


def _join_measures(rows: DataFrame, measures: DataFrame) -> DataFrame:
    """rows (id, text) with the measures of their text. Frequent texts are few and go to every task, so that
    their rows needn't meet in one."""
    total = measures.agg(F.sum("copies")).first()[0] or 0
    frequent = F.col("copies") * FREQUENT > total
    few = measures.where(frequent).drop("copies")
    held = few.agg(F.sum(F.octet_length("groups"))).first()[0] or 0
    keyed = rows.select("id", F.sha2("text", 256).alias("key"))
    hot = keyed.join(F.broadcast(few) if held <= BROADCAST_BYTES else few, "key")
    rest = keyed.join(F.broadcast(few.select("key")), "key", "left_anti").join(measures.where(~frequent).drop("copies"), "key")
    return hot.unionByName(rest).drop("key")
