"""Connected components of a link table, by repeated star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.work_tables import WorkTables


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """links between ids -> node, component (the smallest id that links reach).

    Links from an id to itself and links with a null end are left out; nodes
    without other links are not returned. Each step ties every node to the
    smallest id next to it, so the number of steps grows with the logarithm of
    the longest chain. The links of the last step stay in the shared work folder.
    """
    tables = WorkTables(links.sparkSession, "components")

    def kept(df: DataFrame, name: str) -> DataFrame:
        return tables.store(df.where("a > b").distinct(), name)

    def least(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.min("b").alias("m"))

    now = kept(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
               .where(links[a].isNotNull() & links[b].isNotNull()), "links-0")
    mark, step = None, 0
    while True:
        step += 1
        both = now.union(now.select("b", "a"))
        # Larger neighbours go to the smallest id around.
        large = kept(both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")),
                     f"large-{step}")
        # A node and its smaller neighbours go to the smallest of these.
        small = large.join(least(large), "a")
        now = kept(small.select("b", "m").union(small.select("a", "m")).toDF("a", "b"), f"links-{step}")
        tables.keep_only(f"links-{step}")
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
