"""Landed pages of the paged notice feed: run acceptance and record decoding.

A fetch run asks the feed for one modality and window and reads pages 1, 2,
... until the envelope says no pages remain. The landing zone keeps every page
as it arrived, failures and repeats included. This module decides which pages
count, which runs are complete, and turns accepted pages into one raw record
per array element, keeping the arrival position (run_id, page, pos).

Scale notes: page bodies are the bulk of the data. The page verdict is
computed from a narrow per-page summary (no bodies), which is checkpointed so
the verdict is evaluated once; records are then decoded in a single map-side
pass over the bodies of accepted pages only. The run-level filter is a
broadcast join behind a row-count bound. A page that landed more than once is
resolved by the physical identity (file, row) of its chosen copy, so no body
is shuffled; sources without that identity shuffle only the repeated pages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.schema import ENVELOPE_SCHEMA, NESTED_FIELDS, PAGE_SCHEMA, TOP_FIELDS, TYPED_RAW_PATHS
from noticeflow.sizing import bounded, broadcast_if

PAGE_META_COLUMNS = ["run_id", "page", "window_start", "window_end", "modality_code"]
# Up to so many chosen runs are named in the scan's own filter.
PUSHED_RUNS = 1_000
# Physical identity of a landed page row (Parquet file and row index).
IDENTITY = ["_src_file", "_src_row"]


_TYPED = {r for path, _ in TYPED_RAW_PATHS for r in path.split(".")}
_TEXT_FIELDS = [r for _, r, k in TOP_FIELDS if k == "text"] + [r for _, _, leaves in NESTED_FIELDS for _, r, k in leaves if k == "text"]
# The search goes from colon to colon and looks at the name only in front of a number that isn't whole.
_TEXT_NUMBER = (r':(?=\s*-?[0-9]+[.eE])(?<="(?:' + "|".join(sorted({*_TEXT_FIELDS} - _TYPED)) + r')"\s{0,20}:)(\s*)(-?[0-9]+[.eE][0-9.eE+-]*)')


def with_identity(pages: DataFrame) -> DataFrame:
    """Pages with their file path and row index when they come straight from
    a file scan; unchanged otherwise. The identity is stable across scans, so
    one copy of a repeated page can be picked without shuffling bodies."""
    if all(c in pages.columns for c in IDENTITY):
        return pages
    try:
        return pages.withColumn("_src_file", F.col("_metadata.file_path")).withColumn(
            "_src_row", F.col("_metadata.row_index"))
    except AnalysisException:
        return pages


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pages with the declared page schema."""
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def _envelope(body: Column) -> Column:
    """Envelope of a page. Bare numbers in text fields are quoted first: the
    parser would write `10.50` as `10.5`. A quoted field name before a colon is
    never part of a string, where its quotes are escaped."""
    return F.from_json(F.regexp_replace(body, _TEXT_NUMBER, ':$1"$2"'), ENVELOPE_SCHEMA, {"columnNameOfCorruptRecord": "_bad"})


def body_state(body: Column, env: Column) -> Column:
    """'empty' (null or blank body), 'bad' (not a JSON object) or 'object'.
    An object whose `data` is not an array is still an object."""
    alone = F.from_json(body, "_bad string", {"columnNameOfCorruptRecord": "_bad"})
    return (
        F.when(body.isNull() | (F.btrim(body) == F.lit("")), F.lit("empty"))
        .when(env.isNull() | env["_bad"].isNotNull() & alone["_bad"].isNotNull(), F.lit("bad"))
        .otherwise(F.lit("object"))
    )


def page_summary(pages: DataFrame) -> DataFrame:
    """One narrow row per landed page row: status, body state, pages left and
    record count. Bodies are parsed here and then dropped."""
    env = F.from_json("body", ENVELOPE_SCHEMA, {"columnNameOfCorruptRecord": "_bad"})  # records are only counted here
    ident = [c for c in IDENTITY if c in pages.columns]
    return (
        pages.select(*PAGE_META_COLUMNS, "fetched_at", "http_status", *ident, F.col("body"), env.alias("env"))
        .select(
            *PAGE_META_COLUMNS, "fetched_at", "http_status", *ident,
            body_state(F.col("body"), F.col("env")).alias("body_state"),
            F.col("env.paginasRestantes").alias("remaining"),
            F.coalesce(F.size(F.col("env.data")), F.lit(0)).cast("int").alias("n_records"),
        )
        .withColumn("n_records", F.when(F.col("n_records") < 0, 0).otherwise(F.col("n_records")))
    )


def counted_pages(summary: DataFrame) -> DataFrame:
    """Per (run_id, page) the copy with the latest fetched_at; identical
    copies count once. Adds `copies`, the number of landed rows of the page."""
    ident = [c for c in IDENTITY if c in summary.columns]
    winner = F.max(F.struct(
        "fetched_at", "http_status", "body_state", "remaining", "n_records",
        "window_start", "window_end", "modality_code", *ident,
    ))
    return (
        summary.groupBy("run_id", "page")
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("copies"))
        .select("run_id", "page", "w.*", "copies")
    )


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Counted pages with the verdict of their run.

    Walking pages 1, 2, ..., a page ends the run when its body is empty or
    its envelope has no positive `paginasRestantes`. The run is accepted when
    every page from 1 to the ending page is present, has status 200 and a body
    that is empty or a JSON object. Pages after the end are ignored.
    Columns: run-level end_page, accepted, reason, scope_records plus the
    counted page fields and `ends`, `in_scope`.
    """
    counted = counted_pages(page_summary(pages))
    ends = (F.col("body_state") == "empty") | (
        (F.col("body_state") == "object") & (F.coalesce(F.col("remaining"), F.lit(0)) == 0)
    )
    counted = counted.withColumn("ends", ends)
    run = Window.partitionBy("run_id")
    # Window over the per-page summary only: one row per page, never records.
    with_end = counted.withColumn("end_page", F.min(F.when(F.col("ends"), F.col("page"))).over(run))
    in_scope = F.col("end_page").isNull() | (F.col("page") <= F.col("end_page"))
    ok = (F.col("http_status") == 200) & (F.col("body_state") != "bad")
    scoped = with_end.withColumn("in_scope", in_scope)
    stats = scoped.groupBy("run_id").agg(
        F.first("end_page", ignorenulls=True).alias("end_page_r"),
        F.count_if(F.col("in_scope") & (F.col("page") >= 1)).alias("present"),
        F.count_if(F.col("in_scope") & ok & (F.col("page") >= 1)).alias("ok_pages"),
        F.count_if(F.col("in_scope") & (F.col("http_status") != 200)).alias("http_errors"),
        F.count_if(F.col("in_scope") & (F.col("http_status") == 200) & (F.col("body_state") == "bad")).alias("bad_bodies"),
        F.sum(F.when(F.col("in_scope"), F.col("n_records")).otherwise(0)).alias("scope_records"),
    )
    accepted = (
        F.col("end_page_r").isNotNull()
        & (F.col("present") == F.col("end_page_r"))
        & (F.col("ok_pages") == F.col("end_page_r"))
    )
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(F.col("http_errors") > 0, F.lit("http_error"))
        .when(F.col("bad_bodies") > 0, F.lit("bad_body"))
        .otherwise(F.lit("missing_page"))
    )
    verdict = stats.select(
        "run_id", accepted.alias("accepted"), reason.alias("reason"), "scope_records",
    )
    return scoped.join(verdict, "run_id")


def run_health(pages: DataFrame) -> DataFrame:
    """One row per fetch run: pages expected and landed, verdict and reason."""
    v = page_verdicts(pages)
    first = F.when(
        (F.col("page") == 1) & (F.col("http_status") == 200) & (F.col("body_state") != "bad"),
        F.lit(1) + F.coalesce(F.col("remaining"), F.lit(0)),
    )
    return v.groupBy("run_id").agg(
        F.first("modality_code").alias("modality_code"),
        F.first("window_start").alias("window_start"),
        F.first("window_end").alias("window_end"),
        F.countDistinct("page").cast("int").alias("pages_landed"),
        F.max(first).cast("int").alias("pages_expected"),
        F.first("accepted").alias("accepted"),
        F.first("reason").alias("reason"),
        F.first("scope_records").cast("long").alias("records"),
    )


def paged_scan(pages: DataFrame) -> DataFrame:
    """One row per counted page: its run's verdict, whether it ends the run
    and its record count. Pages after the one that ends the run are left out."""
    return page_verdicts(pages).where("in_scope").select(
        "run_id", "page", "accepted", F.col("ends"), F.col("n_records").alias("records"),
    )


def accepted_pages(pages: DataFrame, runs: DataFrame | None = None,
                   verdicts: DataFrame | None = None) -> DataFrame:
    """Landed page rows (bodies included) that count: the chosen copy of each
    page from 1 to the ending page of an accepted run, each exactly once.

    `runs` optionally narrows the runs (a DataFrame with a run_id column);
    `verdicts` passes page_verdicts already computed on these pages.
    """
    pages = with_identity(pages)
    if runs is not None:
        # Verdicts are per run, so narrowing first gives the same answer and
        # parses only the chosen runs' bodies.
        chosen = runs.select("run_id").distinct().checkpoint(eager=True)
        few = [r.run_id for r in chosen.limit(PUSHED_RUNS + 1).collect()]
        if few and len(few) <= PUSHED_RUNS:
            # As plain predicates they reach the scan, which then skips the bodies of other runs.
            pages = pages.where(F.col("run_id").between(min(few), max(few)) & F.col("run_id").isin(few))
        else:
            pages = pages.join(bounded(chosen), "run_id", "left_semi")
    identified = all(c in pages.columns for c in IDENTITY)
    verdicts = (page_verdicts(pages) if verdicts is None else verdicts).where(
        F.col("accepted") & F.col("in_scope") & (F.col("page") >= 1))
    # Materialized once as a reliable checkpoint: the size checks and the
    # joins below read the same verdicts, never a stale cached plan.
    verdicts = verdicts.select(
        "run_id", "page", "end_page", "fetched_at", "copies", *(IDENTITY if identified else [])
    ).checkpoint(eager=True)
    # Both broadcast sides are sized in one pass over the checkpointed verdicts.
    sizes = verdicts.agg(F.count_distinct("run_id").alias("runs"),
                         F.count_if(F.col("copies") > 1).alias("repeated")).first()
    run_ends = broadcast_if(verdicts.groupBy("run_id").agg(F.max("end_page").alias("end_page")), sizes["runs"])
    keep = [F.col("fetched_at").alias("keep_at")] + (
        [F.col("_src_file").alias("keep_file"), F.col("_src_row").alias("keep_row")] if identified else [])
    repeated = broadcast_if(verdicts.where(F.col("copies") > 1).select("run_id", "page", *keep), sizes["repeated"])
    rows = (
        pages.join(run_ends, "run_id")
        .where((F.col("page") >= 1) & (F.col("page") <= F.col("end_page")))
        .join(repeated, ["run_id", "page"], "left")
    )
    if identified:
        # One pass: single-copy pages pass, repeated pages keep the chosen row.
        chosen = F.col("keep_at").isNull() | (
            (F.col("_src_file") == F.col("keep_file")) & (F.col("_src_row") == F.col("keep_row")))
        return rows.where(chosen).drop("end_page", "keep_at", "keep_file", "keep_row", *IDENTITY)
    single = rows.where(F.col("keep_at").isNull())
    multi = (
        rows.where(F.col("keep_at").isNotNull() & (F.col("fetched_at") == F.col("keep_at")))
        .dropDuplicates(["run_id", "page"])
    )
    return single.unionByName(multi).drop("end_page", "keep_at")


def _element_json(e: Column) -> Column:
    """Array elements come back as their JSON text, except JSON strings, which
    come back unquoted; those are re-quoted so every element is JSON text."""
    quoted = F.regexp_extract(F.to_json(F.array(e)), r"^\[(.*)\]$", 1)
    return (
        F.when(e.isNull(), F.lit("null"))
        .when(e.startswith("{") | e.startswith("["), e)
        .when(F.try_parse_json(e).isNull(), quoted)
        .otherwise(e)
    )


def page_records(pages: DataFrame, runs: DataFrame | None = None, received_text: bool = False,
                 verdicts: DataFrame | None = None) -> DataFrame:
    """One row per element of the data array of each counted page of an
    accepted run: run metadata, fetched_at, pos from 0 and record_json.

    record_json is the element as Spark's reader re-serializes it (values
    unchanged, number text possibly rewritten); with received_text it is
    the element's text exactly as it arrived, cut out of the body in Python.
    """
    chosen = accepted_pages(pages, runs, verdicts)
    env = _envelope(F.col("body"))
    parsed = F.transform(env["data"], _element_json)
    if received_text:
        from noticeflow.sources.json_text import data_element_texts
        elements = F.when(env["data"].isNull(), parsed).otherwise(
            F.coalesce(data_element_texts(F.col("body")), parsed))
    else:
        elements = parsed
    return (
        chosen.select(*PAGE_META_COLUMNS, "fetched_at", F.posexplode(elements).alias("pos", "record_json"))
        .select(*PAGE_META_COLUMNS, "fetched_at", F.col("pos").cast("int").alias("pos"), "record_json")
    )


def counted_windows(pages: DataFrame) -> DataFrame:
    """Window and modality of the counted copy of every page, without bodies."""
    latest = F.max(F.struct("fetched_at", "http_status", "window_start", "window_end", "modality_code"))
    return pages.groupBy("run_id", "page").agg(latest.alias("w")).select("run_id", "page", "w.*")


def window_runs(pages: DataFrame, start: str, end: str, modality: int | None) -> DataFrame:
    """Run ids whose requested window lies inside [start, end] (YYYYMMDD,
    compared as dates) and, when given, that asked for this modality."""
    ws = F.to_date(F.col("window_start"), "yyyyMMdd")
    we = F.to_date(F.col("window_end"), "yyyyMMdd")
    lo = F.to_date(F.lit(start), "yyyyMMdd")
    hi = F.to_date(F.lit(end), "yyyyMMdd")
    cond = ws.between(lo, hi) & we.between(lo, hi)
    if modality is not None:
        cond = cond & (F.col("modality_code") == modality)
    return counted_windows(pages).where(cond).select("run_id").distinct()


def land_pages(pages: DataFrame, landing_dir: str) -> None:
    """Write pages to a landing directory, one folder per fetch day, the way a
    fetcher lands them; a stream over the folder sees each day as new files.
    Each input partition writes its own file per day it holds (no shuffle)."""
    (
        pages.withColumn("fetch_day", F.date_format("fetched_at", "yyyy-MM-dd"))
        .sortWithinPartitions("fetch_day", "fetched_at", "run_id", "page")
        .write.mode("errorifexists")
        .partitionBy("fetch_day")
        .parquet(landing_dir, compression="zstd")
    )


def feed_coverage(pages: DataFrame) -> DataFrame:
    """Per requested modality and window end day: fetch runs attempted, runs
    accepted, whether the day is covered by an accepted run, and the records
    those accepted runs delivered. An uncovered day means reports on it miss
    notices until a later run fetches it again."""
    runs = run_health(pages)
    return runs.groupBy("modality_code", "window_end").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if("accepted").cast("long").alias("accepted_runs"),
        F.bool_or("accepted").alias("covered"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("records"))), F.lit(0)).cast("long").alias("records"),
    )
