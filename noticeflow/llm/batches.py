"""Running a function over the texts of a table, batch by batch, in Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession

SHARED_FILE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a small file that the Spark driver can read, for all tasks."""
    with open(path, "rb") as f:
        data = f.read(SHARED_FILE_BYTES + 1)
    if len(data) > SHARED_FILE_BYTES:
        raise ValueError(f"{path} holds over {SHARED_FILE_BYTES} bytes, too many to send to every task")
    return spark.sparkContext.broadcast(data)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """batch in parts of about `size` bytes of `column`, at least one row each,
    so that memory doesn't grow with the number of long texts in a batch."""
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = held = 0
    for i, n in enumerate(lengths):
        if held and held + n > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield batch.slice(start)


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: str,
              start: Callable[[], Callable[[list[str | None]], list[pa.Array]]], size: int = BATCH_BYTES) -> DataFrame:
    """id_col and `fields` (a DDL string) for each row of docs.

    start() is called once per task and returns the function that turns a list
    of texts, about `size` bytes at a time, into one Arrow array per field. Only the two named columns of docs
    are read; rows with a null id or null text, and repeated rows, are kept.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    names = [f.split()[0] for f in fields.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, size=size):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *work(part.column("text").to_pylist())], ["id", *names])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {fields}").withColumnRenamed(
        "id", id_col)
