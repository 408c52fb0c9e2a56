"""Token-id files: documents encoded, packed and written in document order.

The documents are range-partitioned by id and sorted, so every task holds a
stretch of the whole order. It encodes its stretch and writes runs of about
`RUN_IDS` ids, packed as `packed_ids` says, with the documents they hold. A
document is never cut between two runs. The runs go through Spark's own file
writer, so a lost executor leaves no half-written file and any file system that
Spark knows will do.

Columns of the files: `shard` (place of the stretch in the order), `first`
(ids of the shard before this run), `doc_ids`, `doc_tokens`, `packed`.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.llm.batches import share_file, slices
from noticeflow.llm.packed_ids import pack, unpack
from noticeflow.llm.pretokens import PieceCache
from noticeflow.llm.token_counts import byte_letters

RUN_IDS = 1 << 19
WORDS_AT_ONCE = 50


def is_word(part: str) -> bool:
    """Whether part is a blank and a text without blanks, and without white space at its ends. Such parts
    have the same tokens when they follow each other as when each is alone."""
    return part.rfind(" ") == 0 and 0 < len(part) - 1 == len(part.strip())


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> PieceCache[bytes]:
    """Pieces to their ids as little-endian unsigned 32-bit integers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    vocabulary, blank = tokenizer.get_vocab(), byte_letters()[0x20]
    starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
    starts_word[[i for token, i in vocabulary.items() if token.startswith(blank)]] = True

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(words: list[str]) -> list[bytes]:
        """Encode words a few dozen at a time as one text, which costs less than a text for each or one for all, and cut the ids
        at the blanks in front of them."""
        found = []
        groups = [words[at:at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        for group, joined in zip(groups, ids(["".join(group) for group in groups])):
            starts = (np.flatnonzero(starts_word[joined]) * 4).tolist()
            if len(starts) == len(group):
                data = joined.tobytes()
                found += [data[i:j] for i, j in zip(starts, [*starts[1:], len(data)])]
            else:
                found += [i.tobytes() for i in ids(group)]
        return found

    def encode(parts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(parts), 10_000):
            some = parts[at:at + 10_000]
            found = encode_words(list(filter(is_word, some)))
            if len(found) < len(some):
                others = [i for i, part in enumerate(some) if not is_word(part)]
                for i, own in zip(others, ids([some[i] for i in others])):
                    found.insert(i, own.tobytes())
            yield from found

    return PieceCache(encode)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, *, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append end_id, and write the ids under path in ascending id order.

    A null or empty text gives end_id alone. Rows with a null id come first;
    rows with equal ids follow each other in the order of their texts. An empty
    table gives files without rows.
    """
    shared = share_file(docs.sparkSession, tokenizer_json)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = (docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id", "text"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, shard, first = _encoder(shared.value), TaskContext.get().partitionId(), 0
        ids, sizes, held, waiting = [], [], [], 0

        def flush() -> pa.RecordBatch:
            all_ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([first], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), pa.concat_arrays(ids)),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([pack(all_ids)], pa.binary())],
                ["shard", "first", "doc_ids", "doc_tokens", "packed"])

        for batch in batches:
            for part in slices(batch):
                column = part.column("id")
                for i, values in enumerate(cache.values(part.column("text").to_pylist())):
                    data = b"".join(values) + end
                    ids.append(column.slice(i, 1))
                    held.append(data)
                    sizes.append(len(data) // 4)
                    waiting += sizes[-1]
                    if waiting >= RUN_IDS:
                        yield flush()
                        first += waiting
                        ids, sizes, held, waiting = [], [], [], 0
        if sizes:
            yield flush()

    rows.mapInArrow(run, f"shard int, first long, doc_ids array<{kind}>, doc_tokens array<long>, packed binary"
                    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents
    before it), n_tokens, ids (little-endian unsigned 32-bit integers)."""
    runs = spark.read.parquet(path)
    kind = runs.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per written shard: as many as there were tasks.
    before = (runs.groupBy("shard").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = np.asarray(batch.column("doc_tokens")[i].values, np.int64)
                data = pa.py_buffer(unpack(batch.column("packed")[i].as_py()).astype("<u4").tobytes())
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], ends * 4])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(ends - sizes + batch.column("start")[i].as_py()),
                     pa.array(sizes),
                     pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), data])],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (runs.join(F.broadcast(before), "shard")
            .select("doc_ids", "doc_tokens", "packed", (F.col("first") + F.col("before")).alias("start"))
            .mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary"))
