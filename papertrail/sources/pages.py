"""Landed catalogue result pages: split into work sightings and reduce to current works.

A page row may be delivered twice as an exact copy; it is read once. A page is
readable when its HTTP status is 200 and its body parses as a JSON object. Each
element of ``results`` is one sighting of a work, ordered by
``seq = (landed_at, page_id, position)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail import schemas
from papertrail.functions import fingerprint, short_id
from papertrail.functions.json import is_json_object
from papertrail.sources.landing import spread


def seq_of(landed_at: Column, page_id: Column, position: Column) -> Column:
    return F.struct(landed_at.alias("landed_at"), page_id.alias("page_id"), position.alias("position"))


def parse_pages(pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Pages with their parsed envelope, a ``readable`` flag and a ``reason``.

    A page delivered twice is an exact copy. ``dedupe`` keeps one copy (a shuffle
    on ``page_id``); without it both copies stay, which every reduction by work ID
    tolerates because the copies carry the same ``seq``.
    """
    # Removing copies shuffles on page_id, which also spreads the parsing; without
    # it an input read in few splits is spread before the documents are parsed.
    distinct = pages.dropDuplicates(["page_id"]) if dedupe else spread(pages)
    parsed = distinct.withColumn("_page", F.from_json("body", schemas.PAGE, schemas.CORRUPT))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("body").isNull(), F.lit("empty_body"))
        .when(~is_json_object(F.col("body"), F.col("_page")), F.lit("invalid_json"))
    )
    return parsed.withColumn("reason", reason).withColumn("readable", F.col("reason").isNull())


def quarantined_pages(parsed: DataFrame) -> DataFrame:
    """Pages that cannot be read, with the reason."""
    return parsed.filter(~F.col("readable")).select(
        "page_id", "scope_type", "scope_value", "landed_at", "http_status", "reason"
    )


def scan_work_pages(pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per result element of every readable page.

    ``payload`` is the element's JSON text with its keys in their order;
    ``source_record_id`` is NULL when the element has no usable ``id``.
    """
    # No filter looks into the parsed page: Spark would move it below the parsing and parse
    # the page again for it. Unreadable pages have no results instead, and make one empty row.
    results = F.transform("_page.results", lambda r: F.struct(short_id(F.get_json_object(r, "$.id")).alias("id"), r.alias("payload")))
    parsed = parse_pages(pages, dedupe).withColumn("_results", F.when(F.col("readable"), results))
    exploded = parsed.select(
        "page_id",
        "scope_value",
        "landed_at",
        F.col("_page.meta.next_cursor").alias("next_cursor"),
        F.posexplode_outer("_results").alias("position", "_result"),
    ).filter(F.col("position").isNotNull())
    return exploded.select(
        "page_id",
        "position",
        "scope_value",
        "landed_at",
        "next_cursor",
        F.col("_result.id").alias("source_record_id"),
        F.col("_result.payload").alias("payload"),
    )


def work_sightings(pages: DataFrame, with_fingerprint: bool = True, dedupe: bool = False) -> DataFrame:
    """Sightings that carry a work ID, with ``seq`` and (optionally) the change fingerprint.

    Copies of a twice-delivered page are kept unless ``dedupe``: they share
    ``seq``, so consumers drop a sighting whose ``seq`` equals the one before it
    instead of shuffling every page body once more just to remove copies.
    """
    s = scan_work_pages(pages, dedupe).filter(F.col("source_record_id").isNotNull())
    s = s.withColumn("seq", seq_of(F.col("landed_at"), F.col("page_id"), F.col("position")))
    if with_fingerprint:
        s = s.withColumn("fingerprint", fingerprint(F.col("payload")))
    return s


def current_works(sightings: DataFrame) -> DataFrame:
    """One row per work: its last sighting by ``seq`` (the current payload), the
    ``seq`` of its first sighting and the primary topic that first sighting named.

    ``max_by`` / ``min_by`` reduce map-side before the shuffle on the work ID, so a
    frequently seen work costs one row per partition, and copies of a page
    (same ``seq``) change nothing.
    """
    cur = F.struct("seq", "payload", "scope_value", "landed_at", "page_id", "position")
    first_topic = short_id(F.get_json_object("payload", "$.primary_topic.id"))
    return sightings.groupBy("source_record_id").agg(
        F.max_by(cur, "seq").alias("cur"),
        F.min("seq").alias("first_seq"),
        F.min_by(first_topic, "seq").alias("first_primary_topic_id"),
    ).select(
        "source_record_id",
        F.col("cur.seq").alias("seq"),
        "first_seq",
        "first_primary_topic_id",
        F.col("cur.payload").alias("payload"),
        F.col("cur.scope_value").alias("scope_value"),
        F.col("cur.landed_at").alias("landed_at"),
    )


def parse_works(works: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``w`` (the parsed work document) and ``keys`` (its top-level keys)."""
    return works.withColumn("w", F.from_json(payload, schemas.WORK)).withColumn(
        "keys", F.json_object_keys(payload)
    )


def parsed_current_works(pages: DataFrame) -> DataFrame:
    """Current works of the landed pages, parsed."""
    return parse_works(current_works(work_sightings(pages, with_fingerprint=False)))
