"""Read the three project tables from a folder holding `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noticeflow.schema import REPLY_SCHEMA
from noticeflow.sources.feed import read_pages
from noticeflow.sources.store import check_schema, read_notices


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_pages(spark, table_path(folder, "notice_pages"))


def notices(spark: SparkSession, folder: str) -> DataFrame:
    """The stored notices; fails if the files do not have the declared columns."""
    path = table_path(folder, "notices")
    check_schema(spark.read.parquet(path))
    return read_notices(spark, path)


def replies(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REPLY_SCHEMA).parquet(table_path(folder, "model_replies"))
