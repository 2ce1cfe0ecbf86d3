"""The raw layer: the latest payload per record, with change detection and a status.

The raw tables double as the work queue: a new or changed payload becomes
``pending``; processing marks rows ``processed`` or ``failed``; a re-queue resets
them to ``pending``. A change is a sighting whose fingerprint differs from the
payload stored just before it, so ``A`` stored, then ``B`` and ``A`` landed,
counts two changes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions import fingerprint, normalized_json_text, record_url, short_id, surrogate_key
from papertrail.operators.ranking import top_ranked
from papertrail.sources.fetches import parse_fetches
from papertrail.sources.pages import work_sightings
from papertrail.sources.registry import parse_registry

RAW_COLUMNS = [
    "entity", "record_id", "raw_id", "query_keyword", "source_record_url", "pipeline_run_id", "raw_data",
    "fingerprint", "fetched_at", "last_seen_at", "processed_status", "process_error",
    "sightings", "times_changed", "seq", "first_seq", "first_primary_topic_id",
]


def work_raw_sightings(pages: DataFrame) -> DataFrame:
    """Work sightings in raw-merge form."""
    s = work_sightings(pages)
    return s.select(
        F.lit("work").alias("entity"),
        F.col("source_record_id").alias("record_id"),
        "seq",
        "landed_at",
        F.col("scope_value").alias("query_keyword"),
        F.lit(None).cast("string").alias("source_record_url"),
        F.col("payload").alias("raw_data"),
        "fingerprint",
        short_id(F.get_json_object("payload", "$.primary_topic.id")).alias("primary_topic_id"),
    )


def fetch_raw_sightings(fetches: DataFrame, entity: str) -> DataFrame:
    """Good detail fetches (status 200, readable, non-empty ``id``) in raw-merge form,
    keyed by the short ID of the document."""
    p = parse_fetches(fetches, entity).filter(
        (F.col("http_status") == 200) & F.col("parse_ok") & F.col("entity_id").isNotNull()
    )
    text = F.coalesce(normalized_json_text(F.col("body")), F.col("body"))
    return p.select(
        F.lit(entity).alias("entity"),
        F.col("entity_id").alias("record_id"),
        F.struct("landed_at", "fetch_id").alias("seq"),
        "landed_at",
        F.lit(None).cast("string").alias("query_keyword"),
        F.col("d.works_api_url").alias("source_record_url"),
        F.col("body").alias("raw_data"),
        fingerprint(text).alias("fingerprint"),
    )


def registry_raw_sightings(responses: DataFrame) -> DataFrame:
    """Readable registry work answers keyed by the lookup form of the requested DOI.
    A sighting whose key is NULL cannot be stored; it is returned with a NULL key."""
    p = parse_registry(responses).filter(
        (F.col("kind") == "work") & (F.col("http_status") == 200) & F.col("parse_ok")
    )
    text = F.coalesce(normalized_json_text(F.col("body")), F.col("body"))
    return p.select(
        F.lit("registry").alias("entity"),
        F.col("lookup_doi").alias("record_id"),
        F.struct("fetched_at", "response_id").alias("seq"),
        F.col("fetched_at").alias("landed_at"),
        F.lit(None).cast("string").alias("query_keyword"),
        record_url(F.col("r.message.URL"), F.col("lookup_doi")).alias("source_record_url"),
        F.col("body").alias("raw_data"),
        fingerprint(text).alias("fingerprint"),
    )


def merge_raw(
    current: DataFrame | None,
    sightings: DataFrame,
    run_id: str,
    requeue_unprocessed: bool = False,
) -> DataFrame:
    """Merge sightings into a raw table.

    Every sighting refreshes ``last_seen_at``, the run ID and the keyword or URL.
    With ``requeue_unprocessed`` (the registry variant) an unchanged payload whose
    row is not ``processed`` is re-queued and counted as well.

    A sighting older than the stored one arrived late: it counts, and may move the
    first sighting back, but leaves the stored payload and its status as they are.
    """
    s = sightings.filter(F.col("record_id").isNotNull())
    keys = ["entity", "record_id"]
    if current is not None:
        stored = current.select(
            *keys,
            F.col("fingerprint").alias("_stored_fp"),
            F.col("processed_status").alias("_stored_status"),
            F.col("seq").alias("_stored_seq"),
        )
        s = s.join(stored, keys, "left").withColumn("_late", F.coalesce(F.col("seq") < F.col("_stored_seq"), F.lit(False)))
    else:
        s = s.withColumns(
            {
                "_stored_fp": F.lit(None).cast("string"),
                "_stored_status": F.lit(None).cast("string"),
                "_late": F.lit(False),
            }
        )
    w = Window.partitionBy(*keys, "_late").orderBy("seq")
    prev = F.coalesce(F.lag("fingerprint").over(w), F.when(F.row_number().over(w) == 1, F.col("_stored_fp")))
    changed = prev.isNull() | (prev != F.col("fingerprint"))
    s = s.withColumn("_changed", changed)
    if requeue_unprocessed:
        # The row is re-queued, and the sighting counted, whenever the row is not
        # processed at that moment: it was stored unprocessed, or an earlier
        # sighting of the batch already changed it.
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        any_change = F.max(F.col("_changed").cast("int")).over(upto) > 0
        stored_open = F.coalesce(F.col("_stored_status"), F.lit("pending")) != F.lit("processed")
        s = s.withColumn("_changed", any_change | stored_open)
    # A copy of a twice-delivered page repeats the sighting before it with the same
    # seq and fingerprint: it never counts as a change, and is not counted at all.
    s = s.withColumn("_copy", F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False))).filter(~F.col("_copy"))
    last = F.struct("raw_data", "fingerprint", "query_keyword", "source_record_url", "landed_at")
    if "primary_topic_id" not in s.columns:
        s = s.withColumn("primary_topic_id", F.lit(None).cast("string"))
    agg = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_changed").alias("_c"),
        F.count_if(F.col("_changed") & ~F.col("_late")).alias("_new"),
        F.min("landed_at").alias("_first"),
        F.max_by(last, "seq").alias("_last"),
        F.max("seq").alias("_seq"),
        F.min("seq").alias("_first_seq"),
        F.min_by("primary_topic_id", "seq").alias("_first_topic"),
    )
    inc = agg.select(
        *keys,
        surrogate_key(F.concat(F.lit("raw_"), F.col("entity")), F.col("record_id")).alias("raw_id"),
        F.col("_last.query_keyword").alias("query_keyword"),
        F.col("_last.source_record_url").alias("source_record_url"),
        F.lit(run_id).alias("pipeline_run_id"),
        F.col("_last.raw_data").alias("raw_data"),
        F.col("_last.fingerprint").alias("fingerprint"),
        F.col("_first").alias("fetched_at"),
        F.col("_last.landed_at").alias("last_seen_at"),
        F.col("_n").alias("sightings"),
        F.col("_c").alias("times_changed"),
        F.col("_seq").alias("seq"),
        F.col("_first_seq").alias("first_seq"),
        F.col("_first_topic").alias("first_primary_topic_id"),
        "_new",
    )
    if current is None:
        return inc.withColumns(
            {"processed_status": F.lit("pending"), "process_error": F.lit(None).cast("string"), "_change": F.lit("inserted")}
        ).select(*RAW_COLUMNS, "_change")
    cur = current.alias("c")
    j = cur.drop("_change").join(inc.alias("i"), keys, "full_outer")
    hit = F.col("i.raw_id").isNotNull()
    requeued = hit & (F.col("i._new") > 0)
    newest = hit & F.coalesce(F.col("i.seq") >= F.col("c.seq"), F.lit(True))
    earlier = hit & F.coalesce(F.col("i.first_seq") < F.col("c.first_seq"), F.lit(True))
    cols = [F.col(k) for k in keys]
    for c in RAW_COLUMNS:
        if c in keys:
            continue
        if c == "processed_status":
            cols.append(F.when(requeued, F.lit("pending")).otherwise(F.col("c.processed_status")).alias(c))
        elif c == "process_error":
            cols.append(F.when(requeued, F.lit(None)).otherwise(F.col("c.process_error")).alias(c))
        elif c in ("fetched_at", "first_seq", "first_primary_topic_id"):
            cols.append(F.when(earlier, F.col(f"i.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
        elif c in ("sightings", "times_changed"):
            # Counts over the life of the row: stored plus this batch.
            total = F.coalesce(F.col(f"c.{c}"), F.lit(0)) + F.coalesce(F.col(f"i.{c}"), F.lit(0))
            cols.append(total.cast("bigint").alias(c))
        else:
            cols.append(F.when(hit if c == "pipeline_run_id" else newest, F.col(f"i.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
    cols.append(
        F.when(F.col("c.raw_id").isNull(), F.lit("inserted")).when(hit, F.lit("updated")).otherwise(F.lit("unchanged")).alias("_change")
    )
    return j.select(*cols)


def pending_batch(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """The ``limit`` pending rows first fetched earliest (ties by record ID), ranked.
    With no limit every pending row is taken."""
    pending = raw.filter(F.col("processed_status") == "pending")
    return top_ranked(pending, [F.col("fetched_at"), F.col("record_id")], limit)


def apply_process_outcomes(raw: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mark rows ``processed`` (error cleared) or ``failed`` (error stored) from
    outcomes keyed by ``entity, record_id`` with ``processed_status, process_error``."""
    o = outcomes.select(
        "entity", "record_id",
        F.col("processed_status").alias("_status"), F.col("process_error").alias("_error"),
    )
    j = raw.join(o, ["entity", "record_id"], "left")
    hit = F.col("_status").isNotNull()
    return j.withColumns(
        {
            "processed_status": F.when(hit, F.col("_status")).otherwise(F.col("processed_status")),
            "process_error": F.when(hit, F.when(F.col("_status") == "failed", F.col("_error"))).otherwise(F.col("process_error")),
        }
    ).drop("_status", "_error")


def requeue_raw(raw: DataFrame, limit: int | None = 0, record_id: str | Column | None = None) -> DataFrame:
    """Reset ``processed`` or ``failed`` rows to ``pending``: the one ID if given,
    else the ``limit`` first fetched earliest (ties by record ID); 0 or NULL means all.
    Adds ``requeued``."""
    eligible = F.col("processed_status").isin("processed", "failed")
    if record_id is not None:
        rid = record_id if isinstance(record_id, Column) else F.lit(record_id)
        selected = eligible & (F.col("record_id") == rid)
        marked = raw.withColumn("requeued", F.coalesce(selected, F.lit(False)))
    elif not limit:
        marked = raw.withColumn("requeued", F.coalesce(eligible, F.lit(False)))
    else:
        picks = (
            raw.filter(eligible).select("entity", "record_id", "fetched_at")
            .orderBy("fetched_at", "record_id").limit(int(limit))
            .select("entity", "record_id", F.lit(True).alias("requeued"))
        )
        marked = raw.join(picks, ["entity", "record_id"], "left").withColumn(
            "requeued", F.coalesce("requeued", F.lit(False))
        )
    return marked.withColumns(
        {
            "processed_status": F.when(F.col("requeued"), F.lit("pending")).otherwise(F.col("processed_status")),
            "process_error": F.when(F.col("requeued"), F.lit(None)).otherwise(F.col("process_error")),
        }
    )
