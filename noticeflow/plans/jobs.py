"""Ready-to-run jobs over a folder of project tables.

Each job takes (spark, folder), where folder holds notice_pages.parquet,
notices.parquet and model_replies.parquet, and returns a DataFrame. Jobs that
write tables (snapshots, outcomes) put them in a fresh folder under the
shared work root (spark.checkpoint.dir) and return what they wrote, read back.
Report parameters are keyword arguments; their defaults are the ones the
daily run uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions import text as T
from noticeflow.operators import alerts as A
from noticeflow.operators import classify as C
from noticeflow.operators import comparables as CA
from noticeflow.operators import day_sketches as D
from noticeflow.operators import history as H
from noticeflow.operators import keysets as K
from noticeflow.operators import merge as M
from noticeflow.operators import profile as P
from noticeflow.operators import withdrawals as W
from noticeflow.operators.ranking import ordered_rank, top_ranked
from noticeflow.plans import classification as CL
from noticeflow.plans import ingest as I
from noticeflow.plans import opportunities as O
from noticeflow.plans.fetch import answer_from, schedule
from noticeflow.schema import KEY
from noticeflow.sources import feed, tables
from noticeflow.sources.json_fields import field_profile
from noticeflow.sources.records import nested_rebuild as _nested_rebuild
from noticeflow.sources.records import normalize, quarantine
from noticeflow.sources.store import key_violations as _key_violations
from noticeflow.sources.store import new_work_dir

AS_OF = datetime(2026, 3, 31, 12, 0, 0)
TODAY, YESTERDAY = "2026-03-31", "2026-03-30"
FEED_TODAY, FEED_YESTERDAY = "2026-04-10", "2026-04-09"


# ---- feed pages -------------------------------------------------------------

def paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    return feed.paged_scan(tables.pages(spark, folder))


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    return feed.run_health(tables.pages(spark, folder))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed.page_records(tables.pages(spark, folder), received_text=True).select(
        "run_id", "page", "pos", "record_json")


def source_window(spark: SparkSession, folder: str, start: str = "20260401", end: str = "20260406",
                  modality: int = 1) -> DataFrame:
    pages = tables.pages(spark, folder)
    runs = feed.window_runs(pages, start, end, modality)
    return feed.page_records(pages, runs, received_text=True).select("run_id", "page", "pos", "record_json")


def concat_pages(spark: SparkSession, folder: str) -> DataFrame:
    recs = feed.page_records(tables.pages(spark, folder)).select("run_id", "page", "pos")
    order = [F.col("run_id"), F.col("page"), F.col("pos")]
    ranked = ordered_rank(recs, order, "arrival")
    return ranked.select("arrival", "run_id", "page", "pos")


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    records = feed.page_records(tables.pages(spark, folder), received_text=True)
    return quarantine(normalize(records, keep=["run_id", "page", "pos", "record_json"]))


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that the feed delivers, with their JSON types, unknown ones included."""
    return field_profile(feed.page_records(tables.pages(spark, folder), received_text=True))


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    return normalize(feed.page_records(tables.pages(spark, folder)))


def nested_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return _nested_rebuild(feed.page_records(tables.pages(spark, folder)))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return normalize(feed.page_records(tables.pages(spark, folder))).select("run_id", "page", "pos", "objeto_compra")


def null_key_collapse(spark: SparkSession, folder: str) -> DataFrame:
    return H.null_key_collapse(I.feed_records(tables.pages(spark, folder)))


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    return M.last_write_wins(I.feed_records(tables.pages(spark, folder)))


def merge_match(spark: SparkSession, folder: str) -> DataFrame:
    winners = M.last_write_wins(I.feed_records(tables.pages(spark, folder)))
    return M.merge_match(tables.notices(spark, folder), winners)


def field_changes(spark: SparkSession, folder: str) -> DataFrame:
    winners = M.last_write_wins(I.feed_records(tables.pages(spark, folder)))
    return M.field_changes(tables.notices(spark, folder), winners)


def notice_versions(spark: SparkSession, folder: str) -> DataFrame:
    return H.notice_versions(I.feed_records(tables.pages(spark, folder)))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return H.late_arrivals(I.feed_records(tables.pages(spark, folder)))


def feed_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    return H.feed_redundancy(I.feed_records(tables.pages(spark, folder)), tables.notices(spark, folder))


def _feed_flags(spark: SparkSession, folder: str, today: str, yesterday: str) -> DataFrame:
    return K.key_flags(I.feed_records(tables.pages(spark, folder)), today, yesterday)


def comparison_counts(spark: SparkSession, folder: str, today: str = FEED_TODAY,
                      yesterday: str = FEED_YESTERDAY) -> DataFrame:
    return K.comparison_counts(_feed_flags(spark, folder, today, yesterday))


def keys_added(spark: SparkSession, folder: str, today: str = FEED_TODAY,
               yesterday: str = FEED_YESTERDAY) -> DataFrame:
    return K.keys_added(_feed_flags(spark, folder, today, yesterday))


def keys_removed(spark: SparkSession, folder: str, today: str = FEED_TODAY,
                 yesterday: str = FEED_YESTERDAY) -> DataFrame:
    return K.keys_removed(_feed_flags(spark, folder, today, yesterday))


def approx_daily_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return H.daily_distinct(I.feed_records(tables.pages(spark, folder)))


def compare_fetch_days(spark: SparkSession, folder: str) -> DataFrame:
    """What each fetch day delivered that another didn't, from one saved sketch per day."""
    pages, work = tables.pages(spark, folder), new_work_dir(spark, "day-sketches")
    D.day_sketches(pages, I.feed_records(pages)).write.parquet(work)
    return D.compare_days(spark.read.parquet(work))


def withdrawn_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Notices that later fetches of their day and modality no longer delivered."""
    pages = tables.pages(spark, folder)
    return W.withdrawn_notices(pages, I.feed_records(pages))


# ---- ingest -----------------------------------------------------------------

def ingest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    return I.dry_run_counts(tables.pages(spark, folder))


def _ingest(spark: SparkSession, folder: str, name: str, runs_of=None, skip_empty: bool = False) -> I.IngestResult:
    pages = tables.pages(spark, folder)
    runs = runs_of(pages) if runs_of is not None else None
    return I.ingest(spark, pages, tables.notices(spark, folder), new_work_dir(spark, name), runs, skip_empty)


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "ingest").table(spark)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "ingest").counts


def land_and_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the feed page by page, land each answer once, and load what was landed. Here the
    page table of the folder answers for the feed."""
    pages = tables.pages(spark, folder)
    return I.land_and_ingest(spark, schedule(pages), answer_from(pages), tables.notices(spark, folder), new_work_dir(spark, "live")).table(spark)


def open_opportunities(spark: SparkSession, folder: str, as_of: datetime = datetime(2026, 4, 24, 12, 0, 0)) -> DataFrame:
    """Every notice still open for bids, with its segment, after loading the feed and labelling what is pending."""
    return O.open_opportunities(spark, tables.pages(spark, folder), tables.notices(spark, folder), tables.replies(spark, folder),
                                new_work_dir(spark, "open"), as_of)


def backfill_ingest(spark: SparkSession, folder: str, start: str = "20260105", end: str = "20260331",
                    modality: int = 6) -> DataFrame:
    return _ingest(spark, folder, "backfill", lambda p: feed.window_runs(p, start, end, modality)).table(spark)


def upsert_notices(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "upsert", I.latest_accepted_run, skip_empty=True).table(spark)


def snapshot_as_of(spark: SparkSession, folder: str,
                   cutoff: datetime = datetime(2026, 4, 10, 7, 20, tzinfo=timezone.utc)) -> DataFrame:
    return _ingest(spark, folder, "as-of", lambda p: I.runs_fetched_by(p, cutoff)).table(spark)


# ---- stored table -----------------------------------------------------------

def notice_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    return M.table_health(tables.notices(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _key_violations(tables.notices(spark, folder)).select(KEY, F.col("rows").cast("long"))


def nested_project(spark: SparkSession, folder: str) -> DataFrame:
    return A.nested_project(tables.notices(spark, folder))


def deadline_window(spark: SparkSession, folder: str, lo: str = "2026-04-06T12:00:00",
                    hi: str = "2026-04-13T12:00:00") -> DataFrame:
    return A.deadline_window(tables.notices(spark, folder), lo, hi).select(KEY, A.DEADLINE)


def published_on_day(spark: SparkSession, folder: str, day: str = TODAY) -> DataFrame:
    return K.published_on(tables.notices(spark, folder), day).select(KEY, K.PUBLISHED)


def valid_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.valid_keys(tables.notices(spark, folder)).select(KEY)


def day_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.day_keys(tables.notices(spark, folder))


def truncate_text(spark: SparkSession, folder: str) -> DataFrame:
    n = tables.notices(spark, folder).where(F.col("objeto_compra").isNotNull())
    return n.select(KEY, T.truncate("objeto_compra", 70).alias("short70"), T.truncate("objeto_compra", 65).alias("short65"))


def format_money(spark: SparkSession, folder: str) -> DataFrame:
    return tables.notices(spark, folder).select(KEY, T.format_money("valor_total_estimado").alias("valor_text"))


def _alerts(spark: SparkSession, folder: str, as_of: datetime, days: int) -> DataFrame:
    return A.deadline_alerts(tables.notices(spark, folder), as_of, days)


def deadline_alerts(spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 7) -> DataFrame:
    return _alerts(spark, folder, as_of, days)


def alert_count(spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 7) -> DataFrame:
    return A.alert_count(_alerts(spark, folder, as_of, days))


def deadline_order(spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 7) -> DataFrame:
    return A.deadline_order(_alerts(spark, folder, as_of, days))


def display_defaults(spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 7) -> DataFrame:
    return A.display_defaults(_alerts(spark, folder, as_of, days))


def report_lines(spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 7) -> DataFrame:
    return A.report_lines(_alerts(spark, folder, as_of, days))


def alert_digest(spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 7) -> DataFrame:
    return A.alert_digest(_alerts(spark, folder, as_of, days))


def alerts_by_state(spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 7) -> DataFrame:
    return A.alerts_by_state(_alerts(spark, folder, as_of, days))


def comparable_awards(spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 7) -> DataFrame:
    """For each alert, what purchases with a similar description were awarded for."""
    notices = tables.notices(spark, folder)
    return CA.comparable_awards(notices, A.deadline_alerts(notices, as_of, days))


def agency_deadline_load(spark: SparkSession, folder: str) -> DataFrame:
    """Notices closing and their value per agency and deadline day."""
    return P.agency_deadline_load(tables.notices(spark, folder))


def day_comparison(spark: SparkSession, folder: str, today: str = TODAY, yesterday: str = YESTERDAY) -> DataFrame:
    return K.comparison_counts(K.key_flags(tables.notices(spark, folder), today, yesterday))


def new_notice_details(spark: SparkSession, folder: str, today: str = TODAY,
                       yesterday: str = YESTERDAY) -> DataFrame:
    return K.new_notice_details(tables.notices(spark, folder), today, yesterday)


def _new_sample(notices: DataFrame, today: str, yesterday: str, k: int = 10) -> DataFrame:
    details = K.new_notice_details(notices, today, yesterday)
    return top_ranked(details, [F.col(KEY).asc_nulls_first()], "sample_rank", k)


def new_sample(spark: SparkSession, folder: str, today: str = TODAY, yesterday: str = YESTERDAY) -> DataFrame:
    return _new_sample(tables.notices(spark, folder), today, yesterday)


def new_notice_digest(spark: SparkSession, folder: str, today: str = TODAY,
                      yesterday: str = YESTERDAY) -> DataFrame:
    s = _new_sample(tables.notices(spark, folder), today, yesterday)
    line = T.new_notice_line(F.col("uf_sigla"), F.col("objeto_compra"), F.col("valor_total_estimado"))
    return s.select("sample_rank", line.alias("line"))


# ---- classification ---------------------------------------------------------

def pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    return C.pending_rows(tables.notices(spark, folder))


def pending_batch(spark: SparkSession, folder: str, limit: int | None = 50) -> DataFrame:
    return C.pending_batch(tables.notices(spark, folder), limit)


def build_prompt(spark: SparkSession, folder: str) -> DataFrame:
    return C.prompts(C.pending_rows(tables.notices(spark, folder)))


def resolve_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.resolved_replies(tables.replies(spark, folder))


def enrich_errors(spark: SparkSession, folder: str) -> DataFrame:
    return C.enrich_errors(tables.replies(spark, folder))


def _classify(spark: SparkSession, folder: str) -> CL.ClassifyResult:
    notices = tables.notices(spark, folder)
    return CL.classify(spark, notices, C.pending_rows(notices), tables.replies(spark, folder),
                       new_work_dir(spark, "classify"))


def classify_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _classify(spark, folder).outcome_table(spark)


def classify_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _classify(spark, folder).counts(spark)


def label_patch(spark: SparkSession, folder: str) -> DataFrame:
    return CL.table(spark, _classify(spark, folder).snapshot)


def classify_until_done(spark: SparkSession, folder: str) -> DataFrame:
    notices = tables.notices(spark, folder)
    outcomes, _ = CL.classify_until_done(spark, notices, C.pending_rows(notices), tables.replies(spark, folder),
                                         new_work_dir(spark, "classify-all"))
    return spark.read.parquet(outcomes)


def stuck_pending(spark: SparkSession, folder: str) -> DataFrame:
    return C.stuck_pending(C.pending_rows(tables.notices(spark, folder)), tables.replies(spark, folder))


def reply_quality(spark: SparkSession, folder: str) -> DataFrame:
    return C.reply_quality(tables.replies(spark, folder))


# ---- profiles ---------------------------------------------------------------

def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.segment_summary(tables.notices(spark, folder))


def agency_activity(spark: SparkSession, folder: str) -> DataFrame:
    return P.agency_activity(tables.notices(spark, folder))


def approx_estimate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.estimate_quantiles(tables.notices(spark, folder))


def approx_heavy_agencies(spark: SparkSession, folder: str) -> DataFrame:
    return P.heavy_agencies(tables.notices(spark, folder))


# ---- the daily run ----------------------------------------------------------

def daily_summary(spark: SparkSession, folder: str,
                  as_of: datetime = datetime(2026, 4, 24, 12, 0, 0), modality: int = 1,
                  days: int = 7, limit: int = 50) -> DataFrame:
    """Ingest yesterday-to-today, then alerts, comparison and one bounded
    classification run on the new table, all with one clock. Steps run in
    order and an exception stops the rest."""
    from noticeflow.plans.daily import run_daily
    return run_daily(spark, tables.pages(spark, folder), tables.notices(spark, folder),
                     tables.replies(spark, folder), new_work_dir(spark, "daily"),
                     as_of=as_of, modality=modality, days=days, limit=limit)



# ---- learned classifier and model calls --------------------------------------

def segment_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the segment classifier on a random four fifths of the labelled
    notices, save it, and report per-label withheld rows and hits."""
    from noticeflow.operators import segment_model as S
    work = new_work_dir(spark, "segment-model")
    model, report = S.holdout_report(tables.notices(spark, folder))
    model.model.write().save(f"{work}/model")
    report.write.parquet(f"{work}/holdout")
    return spark.read.parquet(f"{work}/holdout")


def segment_model_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a segment for every pending notice with a classifier fitted on
    all labelled notices; the withheld-row accuracy of the same recipe is
    written next to the predictions and logged."""
    import logging

    from noticeflow.operators import segment_model as S
    work = new_work_dir(spark, "segment-predict")
    notices = tables.notices(spark, folder)
    _, report = S.holdout_report(notices)
    report.write.parquet(f"{work}/holdout")
    accuracy = spark.read.parquet(f"{work}/holdout").first()["holdout_accuracy"]
    logging.getLogger(__name__).info("segment model withheld-row accuracy %.4f", accuracy or 0.0)
    model = S.fit(S.training_rows(notices))
    model.predict(C.pending_rows(notices)).write.parquet(f"{work}/predictions")
    return spark.read.parquet(f"{work}/predictions")


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each model version agrees with a classifier learned from other notices' labels.

    The predictions are written with the agreement, and the classifier's accuracy on labelled notices is logged."""
    import logging

    from noticeflow.operators import segment_model as S
    work = new_work_dir(spark, "label-agreement")
    S.cross_predictions(tables.notices(spark, folder)).write.parquet(f"{work}/predictions")
    predictions = spark.read.parquet(f"{work}/predictions")
    accuracy = predictions.where(F.col("segmento_mei").isNotNull()).agg(F.avg((F.col("segmento_mei") == F.col("predicted")).cast("int")).alias("accuracy"))
    accuracy.write.parquet(f"{work}/accuracy")
    logging.getLogger(__name__).info("segment model accuracy on withheld rows: %s", spark.read.parquet(f"{work}/accuracy").first()[0])
    return S.label_agreement(tables.replies(spark, folder), predictions)


def model_enrich(spark: SparkSession, folder: str, client_factory=None,
                 rate_per_partition: float | None = 25.0, partitions: int | None = 8,
                 record_dir: str | None = None) -> DataFrame:
    """Send every pending notice's prompt to a text model and save each
    outcome once, at most `rate_per_partition` calls per second in each of
    `partitions` partitions. Without a client factory an offline keyword
    client answers, so the job runs where there is no network. After a stop, a
    run with the same record_dir sends only the prompts still open."""
    from noticeflow.operators.enrich import OfflineKeywordClient
    from noticeflow.plans.enrichment import enrich_recorded
    prompts = C.prompts(C.pending_rows(tables.notices(spark, folder)))
    return enrich_recorded(prompts, client_factory or OfflineKeywordClient, record_dir or new_work_dir(spark, "enrich"),
                           rate_per_partition=rate_per_partition, partitions=partitions)


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_coverage(tables.pages(spark, folder))
