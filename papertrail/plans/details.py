"""Jobs over landed author and venue detail fetches: scans, profiles, refresh
queues, the detail merges and the enrichment runs.

A detail fetch is "good" when its status is 200, its body is a JSON object and
it names a non-empty ``id`` (venues also a non-empty ``display_name``). All
"latest" choices order by ``(landed_at, fetch_id)`` and are ``max_by``
reductions, combined map-side before the shuffle on the entity ID.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail import schemas
from papertrail.functions import non_empty, short_id
from papertrail.operators import projections
from papertrail.operators.quality import rule_names, too_long, outside
from papertrail.operators.ranking import top_ranked
from papertrail.plans.common import current_works, landed
from papertrail.sources import fetches as FE

TABLE = {"author": "author_fetches", "venue": "venue_fetches"}
NEVER_SEEN = dt.datetime(1900, 1, 1)


def _fetches(spark, tables_dir, entity):
    return landed(spark, tables_dir, TABLE[entity])


def scan_author_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per author fetch: requested ID, status, readability and the ID the body names."""
    return FE.scan_entity_fetches(_fetches(spark, tables_dir, "author"), "author")


def scan_venue_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per venue fetch: requested ID, status, readability and the ID the body names."""
    return FE.scan_entity_fetches(_fetches(spark, tables_dir, "venue"), "venue")


def project_author_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author profile from each requested ID's latest readable detail document."""
    latest = FE.latest_readable(_fetches(spark, tables_dir, "author"), "author")
    return projections.project_author_details(latest).select(
        "author_id", "display_name", "orcid", "works_count", "cited_by_count", "h_index", "i10_index",
        "two_year_mean_citedness", "raw_author_names", "source_updated_date",
    )


def project_journal_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue profile from each requested ID's latest readable detail document."""
    latest = FE.latest_readable(_fetches(spark, tables_dir, "venue"), "venue")
    return projections.project_journal_details(latest).select(
        "venue_id", "journal_name", "type_code", "issn_print", "issn_electronic", "country_code", "works_count",
        "oa_works_count", "cited_by_count", "h_index", "i10_index", "two_year_mean_citedness",
        "first_publication_year", "last_publication_year", "is_open_access",
    )


def share_decimal(c: Column) -> Column:
    """A topic share as stored: decimal(10,7), rounded half up."""
    return F.round(c.cast("decimal(38,18)"), 7).try_cast("decimal(10,7)")


def journal_topic_rows(details: DataFrame, venue_id: Column) -> DataFrame:
    """One row per (venue, topic) of parsed venue details (column ``d``): the
    count of the last ``topics`` entry, the share of the last ``topic_share``
    entry, the name of the first entry; entries without an ID are dropped."""
    d = F.col("d")
    base = details.select(venue_id.alias("venue_id"), "d", *[c for c in ("_order",) if c in details.columns])
    empty = F.array().cast(f"array<{schemas.TOPIC}>")

    def side(field, measure):
        e = base.select(
            "venue_id", *[c for c in ("_order",) if c in base.columns],
            F.posexplode(F.coalesce(d[field], empty)).alias("pos", "t"),
        ).select(
            "venue_id", *[c for c in ("_order",) if c in base.columns], "pos",
            short_id(F.col("t.id")).alias("topic_id"), F.col("t.display_name").alias("topic_name"),
            F.col(f"t.{measure}").alias(measure),
        ).filter(F.col("topic_id").isNotNull())
        keys = ["venue_id", "topic_id"] + [c for c in ("_order",) if c in base.columns]
        return e.groupBy(*keys).agg(
            F.max_by(measure, "pos").alias(measure), F.min_by("topic_name", "pos").alias(f"{field}_name")
        )

    counts = side("topics", "count")
    shares = side("topic_share", "value")
    keys = ["venue_id", "topic_id"] + [c for c in ("_order",) if c in base.columns]
    j = counts.join(shares, keys, "full_outer")
    return j.select(
        *keys,
        F.col("count").cast("int").alias("works_count"),
        share_decimal(F.col("value")).alias("topic_share"),
        F.coalesce("topics_name", "topic_share_name").alias("topic_name"),
    )


def combine_journal_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per venue and topic of each venue's latest readable detail,
    joining its topic count list with its topic share list."""
    latest = FE.latest_readable(_fetches(spark, tables_dir, "venue"), "venue")
    vid = F.coalesce(short_id(F.col("d.id")), F.col("record_id"))
    return journal_topic_rows(latest, vid).select("venue_id", "topic_id", "works_count", "topic_share", "topic_name")


def good_details(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Good detail fetches keyed by the short ID the body names, with ``_order``."""
    p = FE.parse_fetches(_fetches(spark, tables_dir, entity), entity).filter(FE.is_good(entity))
    return p.withColumn("_order", F.struct("landed_at", "fetch_id"))


def lookup_entity_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetch of every author and venue named by current works, with
    whether it was found; a miss is a failure of that entity only."""
    works = current_works(spark, tables_dir)
    authors = projections.explode_authorships(works, keep=()).select(
        F.lit("author").alias("kind"), F.col("author_id").alias("record_id")
    ).distinct()
    venues = projections.project_journal_stubs(works).select(
        F.lit("venue").alias("kind"), F.col("venue_id").alias("record_id")
    ).distinct()
    out = None
    for kind, ents in (("author", authors), ("venue", venues)):
        latest = FE.latest_fetch(_fetches(spark, tables_dir, kind), kind)
        found = (F.col("http_status") == 200) & F.col("parse_ok") & F.col("entity_id").isNotNull()
        m = ents.join(latest.select("record_id", "fetch_id", F.coalesce(found, F.lit(False)).alias("found")), "record_id", "left")
        m = m.select("kind", "record_id", "fetch_id", F.coalesce("found", F.lit(False)).alias("found"))
        out = m if out is None else out.unionByName(m)
    return out.withColumn("failed", ~F.col("found"))


def _refresh_queue(entity_ids: DataFrame, good: DataFrame, id_col: str, limit: int | None, mapped: DataFrame | None) -> DataFrame:
    seen = good.groupBy(F.col("entity_id").alias(id_col)).agg(F.max("landed_at").alias("_last_seen"))
    q = entity_ids.join(seen, id_col, "left")
    order = [
        F.col("_last_seen").isNotNull(),
        F.coalesce(F.col("_last_seen"), F.lit(NEVER_SEEN).cast("timestamp_ntz")),
    ]
    if mapped is not None:
        q = q.join(mapped, id_col, "left")
        order.append(F.col("_mapped_at"))
    order.append(F.col(id_col))
    return top_ranked(q, order, limit)


def loaded_author_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author IDs of works that load their authors, with the time of their first work sighting."""
    from papertrail.plans.catalog import loaded_children

    auth = loaded_children(spark, tables_dir)["authors"]
    return auth.groupBy("author_id").agg(F.min("first_seq.landed_at").alias("_mapped_at"))


def loaded_venue_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue IDs of works that load their journal, with the time of their first work sighting."""
    from papertrail.plans.catalog import loaded_children

    stubs = loaded_children(spark, tables_dir)["journals"]
    return stubs.groupBy("venue_id").agg(F.min("first_seq.landed_at").alias("_mapped_at"))


def author_refresh_queue(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Authors to refresh: never enriched first, then least recently seen, then oldest mapping."""
    ids = loaded_author_ids(spark, tables_dir)
    q = _refresh_queue(ids.select("author_id"), good_details(spark, tables_dir, "author"), "author_id", limit, ids)
    return q.select("author_id", "rank")


def journal_refresh_queue(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Venues to refresh: never enriched first, then least recently seen, then oldest mapping."""
    ids = loaded_venue_ids(spark, tables_dir)
    q = _refresh_queue(ids.select("venue_id"), good_details(spark, tables_dir, "venue"), "venue_id", limit, ids)
    return q.select("venue_id", "rank")


def _latest_good(spark, tables_dir, entity):
    g = good_details(spark, tables_dir, entity)
    cols = [c for c in g.columns if c not in ("entity_id",)]
    return g.groupBy("entity_id").agg(F.max_by(F.struct(*cols), "_order").alias("x")).select("entity_id", "x.*")


def merge_author_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors after a detail refresh: a later work sighting overwrites the stub
    columns again, while the metrics come from the latest good detail."""
    from papertrail.plans.catalog import loaded_children

    auth = projections.author_stub_columns(loaded_children(spark, tables_dir)["authors"])
    stub = auth.groupBy("author_id").agg(
        F.max_by(
            F.struct(F.col("stub_display_name").alias("name"), "orcid", F.col("seq.landed_at").alias("at")),
            F.struct("seq", "author_order"),
        ).alias("s")
    )
    det = projections.project_author_details(_latest_good(spark, tables_dir, "author")).join(
        _latest_good(spark, tables_dir, "author").select(F.col("entity_id").alias("author_id"), F.col("landed_at").alias("_at")),
        "author_id",
    )
    j = stub.join(det, "author_id", "full_outer")
    stub_later = F.col("s").isNotNull() & (F.col("_at").isNull() | (F.col("s.at") > F.col("_at")))
    return j.select(
        "author_id",
        F.when(stub_later, F.col("s.name")).otherwise(F.col("display_name")).alias("display_name"),
        F.when(stub_later, F.col("s.orcid")).otherwise(F.col("orcid")).alias("orcid"),
        "h_index", "works_count", "cited_by_count",
    )


def merge_journal_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals after a detail refresh: a later work sighting overwrites the stub
    columns again; the metrics survive from the latest good detail."""
    from papertrail.plans.catalog import loaded_children

    stubs = loaded_children(spark, tables_dir)["journals"]
    stub = stubs.groupBy("venue_id").agg(
        F.max_by(F.struct("journal_name", "type_code", F.col("seq.landed_at").alias("at")), "seq").alias("s")
    )
    latest = _latest_good(spark, tables_dir, "venue")
    det = projections.project_journal_details(latest).join(
        latest.select(F.col("entity_id").alias("venue_id"), F.col("landed_at").alias("_at")), "venue_id"
    )
    j = stub.join(det, "venue_id", "full_outer")
    stub_later = F.col("s").isNotNull() & (F.col("_at").isNull() | (F.col("s.at") > F.col("_at")))
    return j.select(
        "venue_id",
        F.when(stub_later, F.col("s.journal_name")).otherwise(F.col("journal_name")).alias("journal_name"),
        F.when(stub_later, F.col("s.type_code")).otherwise(F.col("type_code")).alias("type_code"),
        "h_index", "works_count", "first_publication_year",
    )


def merge_journal_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share per venue and topic over all good venue fetches: the
    latest fetch that lists a topic sets both measures, NULLs included; topics
    that later fetches no longer list stay."""
    d = F.col("d")
    good = good_details(spark, tables_dir, "venue").filter(d["topics"].isNotNull() & d["topic_share"].isNotNull())
    rows = journal_topic_rows(good, F.col("entity_id"))
    return rows.groupBy("venue_id", "topic_id").agg(
        F.max_by(F.struct("works_count", "topic_share"), "_order").alias("x")
    ).select("venue_id", "topic_id", "x.works_count", "x.topic_share")


def detail_outcomes(spark: SparkSession, tables_dir: str, entity: str, ids: DataFrame, id_col: str) -> DataFrame:
    """Per entity ID, its latest fetch (by requested ID) and the enrichment outcome:
    ``enriched``, ``missing`` (no fetch, or a 404) or ``failed``."""
    latest = FE.latest_fetch(_fetches(spark, tables_dir, entity), entity).withColumnRenamed("record_id", id_col)
    j = ids.join(latest, id_col, "left")
    good = (F.col("http_status") == 200) & F.col("parse_ok") & F.col("entity_id").isNotNull()
    if entity == "venue":
        good = good & F.col("d.topics").isNotNull() & F.col("d.topic_share").isNotNull()
    outcome = (
        F.when(F.col("fetch_id").isNull() | (F.col("http_status") == 404), F.lit("missing"))
        .when(good, F.lit("enriched"))
        .otherwise(F.lit("failed"))
    )
    return j.withColumn("outcome", outcome)


def _enrich_order(spark, tables_dir, entity, ids, id_col, limit):
    seen = good_details(spark, tables_dir, entity).groupBy(F.col("entity_id").alias(id_col)).agg(
        F.max("landed_at").alias("_last_seen")
    )
    q = ids.join(seen, id_col, "left")
    order = [F.col("_last_seen").isNotNull(), F.coalesce("_last_seen", F.lit(NEVER_SEEN).cast("timestamp_ntz")), F.col(id_col)]
    return top_ranked(q, order, limit).drop("_last_seen")


def enrich_authors(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Refresh the stalest authors of current works from their latest detail
    fetch and report each queued author's outcome."""
    from papertrail.plans.catalog import parsed_works

    works = parsed_works(spark, tables_dir)
    ids = projections.explode_authorships(works, keep=()).select("author_id").distinct()
    queue = _enrich_order(spark, tables_dir, "author", ids, "author_id", limit)
    o = detail_outcomes(spark, tables_dir, "author", queue, "author_id")
    enriched = F.col("outcome") == "enriched"
    d = F.col("d")
    name = F.when(non_empty(d["display_name"]), d["display_name"]).otherwise(F.col("entity_id"))
    return o.select(
        "author_id", "outcome",
        F.when(enriched, name).alias("display_name"),
        F.when(enriched, d["summary_stats"]["h_index"]).alias("h_index"),
    )


def enrich_venues(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Refresh the stalest venues of current works and their topic lists from
    their latest detail fetch, and report each queued venue's outcome."""
    from papertrail.plans.catalog import parsed_works

    works = parsed_works(spark, tables_dir)
    ids = projections.project_journal_stubs(works).select("venue_id").distinct()
    queue = _enrich_order(spark, tables_dir, "venue", ids, "venue_id", limit)
    o = detail_outcomes(spark, tables_dir, "venue", queue, "venue_id")
    enriched = F.col("outcome") == "enriched"
    d = F.col("d")
    name = F.when(non_empty(d["display_name"]), d["display_name"]).otherwise(F.col("entity_id"))
    ids_of = lambda field: F.transform(F.coalesce(d[field], F.array().cast(f"array<{schemas.TOPIC}>")), lambda t: short_id(t["id"]))
    topic_ids = F.filter(F.array_distinct(F.concat(ids_of("topics"), ids_of("topic_share"))), lambda x: x.isNotNull())
    return o.select(
        "venue_id", "outcome",
        F.when(enriched, name).alias("journal_name"),
        F.when(enriched, F.size(topic_ids).cast("bigint")).alias("topic_rows"),
    )


def detail_rule_failures(details: DataFrame, entity: str) -> Column:
    """First broken row rule of a detail record (authors: lengths; venues:
    year range, non-negative counts, lengths); NULL when it passes."""
    d = F.col("d")
    if entity == "author":
        checks = [
            ("author_name_length", too_long(d["display_name"], 500)),
            ("full_name_length", too_long(d["full_name"], 500)),
            ("orcid_length", too_long(F.coalesce(F.when(non_empty(d["orcid"]), d["orcid"]), d["ids"]["orcid"]), 100)),
            ("works_api_url_length", too_long(d["works_api_url"], 1000)),
        ]
    else:
        checks = [
            ("year_range", outside(d["first_publication_year"], 1500, 2100) | outside(d["last_publication_year"], 1500, 2100)),
            ("count_negative", (d["works_count"] < 0) | (d["cited_by_count"] < 0) | (d["oa_works_count"] < 0)),
            ("name_length", too_long(d["display_name"], 500)),
            ("issn_length", too_long(d["issn_l"], 50) | too_long(F.get(d["issn"], 0), 50) | too_long(F.get(d["issn"], 1), 50)),
            ("host_name_length", too_long(d["host_organization_name"], 500)),
            ("homepage_length", too_long(d["homepage_url"], 1000)),
            ("country_code_length", too_long(d["country_code"], 20)),
            ("type_code_length", too_long(d["type"], 100)),
        ]
    return F.get(rule_names(checks), 0)

