"""Keyword crawls: scope lists, crawl windows, page budgets, bookmarks and the
per-scope accounting of an ingest.

A scope is a keyword. Its bookmark (``crawl_state``) holds a cursor and a date
window; a run takes at most ``per_page * max_pages`` matching works after the
cursor, in work-ID order, and the window is complete when fewer remain.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.functions import non_empty, py_strip, wall_time
from papertrail.operators.scopes import tag_by_phrases
from papertrail.plans.common import DEFAULT_RUN_TS, SEED_KEYWORDS, current_works, landed, run_date
from papertrail.plans.works import normalize_keyword_list, search_text
from papertrail.sources import pages as P

DEFAULT_PER_PAGE = 200
DEFAULT_MAX_PAGES = 1


def expand_keyword_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept entry of each sync request's comma-separated keyword
    list (stripped, blanks dropped, order, case and repeats kept); a NULL or ''
    list stands for the six seed keywords."""
    req = landed(spark, tables_dir, "sync_requests")
    seeds = F.array(*[F.lit(k) for k in SEED_KEYWORDS])
    entries = F.when(F.col("keywords").isNull() | (F.col("keywords") == ""), seeds).otherwise(
        F.split(F.col("keywords"), ",")
    )
    kept = F.filter(F.transform(entries, py_strip), lambda k: k != "")
    return req.select("request_id", F.posexplode(kept).alias("position", "keyword")).select(
        "request_id", F.col("position").cast("int").alias("position"), "keyword"
    )


def scope_key(c):
    """The form in which a scope value matches a keyword: stripped and lower-cased."""
    return F.lower(py_strip(c))


def take_scope_budget(
    spark: SparkSession,
    tables_dir: str,
    per_page: int | None = DEFAULT_PER_PAGE,
    max_pages: int | None = DEFAULT_MAX_PAGES,
) -> DataFrame:
    """Per crawl scope, the matching works taken after its cursor within the
    budget, the greatest taken ID, whether the window is complete, and the next cursor.

    The ``row_number() <= budget`` filter is planned as a group limit applied
    before the shuffle, so a popular scope ships at most ``budget`` rows per
    partition.
    """
    state = landed(spark, tables_dir, "crawl_state").select("scope_value", "last_cursor")
    phrases = state.select(scope_key(F.col("scope_value")).alias("phrase")).distinct()
    text = search_text(current_works(spark, tables_dir))
    hits = tag_by_phrases(text, phrases, "phrase").select("source_record_id", "phrase")
    cands = state.withColumn("phrase", scope_key(F.col("scope_value"))).join(hits, "phrase").filter(
        F.col("last_cursor").isNull() | (F.col("source_record_id") > F.col("last_cursor"))
    )
    total = cands.groupBy("scope_value").agg(F.count(F.lit(1)).alias("_total"))
    budget = per_page * max_pages if per_page and max_pages else None
    if budget is None:
        taken = cands.groupBy("scope_value").agg(
            F.count(F.lit(1)).alias("taken"), F.max("source_record_id").alias("last_taken")
        )
    else:
        rn = F.row_number().over(Window.partitionBy("scope_value").orderBy("source_record_id"))
        taken = cands.withColumn("_rn", rn).filter(F.col("_rn") <= budget).groupBy("scope_value").agg(
            F.count(F.lit(1)).alias("taken"), F.max("source_record_id").alias("last_taken")
        )
    out = state.select("scope_value").join(taken, "scope_value", "left").join(total, "scope_value", "left")
    complete = F.lit(True) if budget is None else F.coalesce(F.col("_total"), F.lit(0)) <= budget
    return out.select(
        "scope_value",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        "last_taken",
        complete.alias("complete"),
    ).withColumn("next_cursor", F.when(~F.col("complete"), F.col("last_taken")))


def crawl_windows(state: DataFrame, today: dt.date) -> DataFrame:
    """Mode and request bounds of each stored bookmark (``scope_value``,
    ``last_cursor``, ``last_from_updated_date``, ``last_to_updated_date``)."""
    cursor = F.when(non_empty(F.col("last_cursor")), F.col("last_cursor"))
    frm, to = F.to_date("last_from_updated_date"), F.to_date("last_to_updated_date")
    t = F.lit(today)
    has_c, has_f, has_t = cursor.isNotNull(), frm.isNotNull(), to.isNotNull()
    mode = F.when(has_c, F.lit("resume")).when(has_t, F.lit("incremental")).otherwise(F.lit("initial"))
    request_from = F.when(has_c & has_f, frm).when(~has_c & has_t, to)
    request_to = F.when(has_c & has_f, F.coalesce(to, t)).when(~has_c & has_t, t)
    saved = F.when(has_c & has_f, F.coalesce(to, t)).when(has_c, F.coalesce(to, t)).otherwise(t)
    return state.select(
        "scope_value",
        mode.alias("mode"),
        request_from.alias("request_from"),
        request_to.alias("request_to"),
        saved.alias("saved_last_to"),
        cursor.alias("cursor"),
    )


def next_crawl_windows(
    spark: SparkSession, tables_dir: str, today: dt.date | None = None, keywords: list[str] | None = None
) -> DataFrame:
    """Crawl mode and request dates of every stored scope and of each keyword
    that has no bookmark yet (which starts an initial crawl)."""
    state = landed(spark, tables_dir, "crawl_state").select(
        "scope_value", "last_cursor", "last_from_updated_date", "last_to_updated_date"
    )
    kws = spark.createDataFrame([(k,) for k in (SEED_KEYWORDS if keywords is None else keywords)], "scope_value string")
    new = kws.distinct().join(state.select("scope_value"), "scope_value", "left_anti").select(
        "scope_value",
        F.lit(None).cast("string").alias("last_cursor"),
        F.lit(None).cast("timestamp_ntz").alias("last_from_updated_date"),
        F.lit(None).cast("timestamp_ntz").alias("last_to_updated_date"),
    )
    return crawl_windows(state.unionByName(new), today or run_date(DEFAULT_RUN_TS))


def advance_watermarks(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime | None = None,
    today: dt.date | None = None,
    per_page: int | None = DEFAULT_PER_PAGE,
    max_pages: int | None = DEFAULT_MAX_PAGES,
) -> DataFrame:
    """Each stored scope's bookmark after a successful run: NULL keeps the old
    value and a completed window clears the cursor."""
    ts = run_ts or DEFAULT_RUN_TS
    state = landed(spark, tables_dir, "crawl_state")
    win = crawl_windows(state, today or run_date(ts))
    prog = take_scope_budget(spark, tables_dir, per_page, max_pages)
    j = state.join(win, "scope_value").join(prog, "scope_value")
    stamp = wall_time(ts)
    return j.select(
        "scope_value",
        stamp.alias("last_started_at"),
        stamp.alias("last_success_at"),
        F.when(~F.col("complete"), F.col("next_cursor")).alias("last_cursor"),
        F.coalesce(F.col("request_from"), F.to_date("last_from_updated_date")).alias("last_from_updated_date"),
        F.col("saved_last_to").alias("last_to_updated_date"),
        F.coalesce(F.col("last_taken"), F.col("last_processed_record_id")).alias("last_processed_record_id"),
    )


def sighting_changes(sightings: DataFrame) -> DataFrame:
    """Sightings with ``changed``: true when no payload was stored for the work
    before it or the fingerprint differs from the one stored just before.
    Copies of a twice-delivered page (same ``seq``) are dropped."""
    w = Window.partitionBy("source_record_id").orderBy("seq")
    prev_fp, prev_seq = F.lag("fingerprint").over(w), F.lag("seq").over(w)
    s = sightings.select("source_record_id", "seq", "scope_value", "page_id", "landed_at", "fingerprint").withColumns(
        {"_prev_fp": prev_fp, "_prev_seq": prev_seq}
    )
    s = s.filter(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
    return s.withColumn("changed", F.col("_prev_fp").isNull() | (F.col("_prev_fp") != F.col("fingerprint"))).drop(
        "_prev_fp", "_prev_seq"
    )


def sync_report(pages: DataFrame, scopes: list[str]) -> DataFrame:
    """Per requested scope: pages landed and failed, sightings fetched and changed."""
    spark = pages.sparkSession
    sel = pages.withColumn("_scope", scope_key(F.col("scope_value"))).filter(F.col("_scope").isin(*scopes))
    parsed = P.parse_pages(sel, dedupe=False)
    page_counts = parsed.groupBy(F.col("_scope").alias("scope")).agg(
        F.countDistinct(F.when(F.col("readable"), F.col("page_id"))).alias("pages_landed"),
        F.countDistinct(F.when(~F.col("readable"), F.col("page_id"))).alias("failed_pages"),
    )
    s = P.work_sightings(sel.drop("_scope"), with_fingerprint=True)
    ch = sighting_changes(s).groupBy(scope_key(F.col("scope_value")).alias("scope")).agg(
        F.count(F.lit(1)).alias("records_fetched"), F.count_if("changed").alias("records_changed")
    )
    req = spark.createDataFrame([(k,) for k in scopes], "scope string")
    out = req.join(page_counts, "scope", "left").join(ch, "scope", "left")
    return out.select(
        F.col("scope").alias("scope_value"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pages_landed", "failed_pages", "records_fetched", "records_changed")],
    )


def sync_works(spark: SparkSession, tables_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Per-scope accounting of an incremental keyword ingest of the landed pages."""
    return sync_report(landed(spark, tables_dir, "work_pages"), normalize_keyword_list(keywords))


def ingest_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched, changed and failed counts per ingest run (scope and weekly run
    date, the Monday on or before the landing date)."""
    pages = landed(spark, tables_dir, "work_pages")
    monday = F.to_date(F.date_trunc("week", F.col("landed_at")))
    parsed = P.parse_pages(pages, dedupe=False)
    failed = parsed.groupBy("scope_value", monday.alias("run_date")).agg(
        F.countDistinct(F.when(~F.col("readable"), F.col("page_id"))).alias("records_failed")
    )
    ch = sighting_changes(P.work_sightings(pages, with_fingerprint=True)).groupBy(
        "scope_value", monday.alias("run_date")
    ).agg(F.count(F.lit(1)).alias("records_fetched"), F.count_if("changed").alias("records_inserted"))
    j = failed.join(ch, ["scope_value", "run_date"], "full_outer")
    cols = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("records_fetched", "records_inserted", "records_failed")}
    return j.select("scope_value", "run_date", *[v.alias(k) for k, v in cols.items()]).withColumn(
        "status", F.when(F.col("records_failed") > 0, F.lit("failed")).otherwise(F.lit("success"))
    )
