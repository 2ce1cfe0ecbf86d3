"""Jobs over the current works: scans, projections, explodes and per-value columns.

Each job reads the landed ``work_pages`` table, reduces the sightings to one
current payload per work (the last by ``seq``) and derives its rows with native
column expressions; list fields are exploded with ``posexplode``. Nothing is
collected on the driver.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions import (
    abstract_tokens,
    fingerprint,
    lookup_doi,
    normalized_name,
    normalized_title,
    page_range,
    short_id_list,
    stored_doi,
    surrogate_key,
    title_key,
    type_code,
    type_label,
    wall_time,
)
from papertrail.operators import projections
from papertrail.operators.scopes import tag_by_phrases
from papertrail.plans.common import DEFAULT_RUN_TS, SEED_KEYWORDS, current_works, landed, sightings
from papertrail.sources import pages as P
from papertrail.sources import registry as R

W = projections.W


def scan_work_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per work document of every readable landed page (a repeated page read once)."""
    return P.scan_work_pages(landed(spark, tables_dir, "work_pages"))


def quarantined_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages that cannot be read, with the reason."""
    return P.quarantined_pages(P.parse_pages(landed(spark, tables_dir, "work_pages")))


def project_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat paper row per current work."""
    return projections.project_papers(current_works(spark, tables_dir))


def project_journal_stubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The venue named by each current work's primary location."""
    return projections.project_journal_stubs(current_works(spark, tables_dir))


AUTHORSHIP_COLUMNS = [
    "source_record_id", "author_order", "author_id", "author_position", "raw_author_name",
    "is_corresponding", "display_name", "orcid",
]


def explode_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper-author rows of every current work, 1-based order with gaps kept."""
    return projections.explode_authorships(current_works(spark, tables_dir)).select(*AUTHORSHIP_COLUMNS)


def explode_author_stubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per author ID with the attributes of its last sighting.

    The reduction is ``max_by`` per author ID, combined map-side, so a very
    frequent author costs one row per partition before the shuffle.
    """
    a = projections.author_stub_columns(projections.explode_authorships(current_works(spark, tables_dir)))
    last = F.struct(
        F.col("stub_display_name").alias("display_name"), "orcid", "raw_author_names"
    )
    return a.groupBy("author_id").agg(
        F.max_by(last, F.struct("seq", "author_order")).alias("x"),
        F.countDistinct("source_record_id").alias("works_seen"),
    ).select("author_id", "x.display_name", "x.orcid", "x.raw_author_names", "works_seen")


def explode_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored keywords of every current work; entries without an ID are dropped."""
    return projections.explode_keywords(current_works(spark, tables_dir)).select(
        "source_record_id", "position", "keyword_id", "keyword_name", "normalized_name", "score"
    )


def explode_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored topics of every current work with their subfield, field and domain."""
    return projections.explode_topics(current_works(spark, tables_dir)).select(
        "source_record_id", "position", "topic_id", "topic_name", "score",
        "subfield_id", "subfield_name", "field_id", "field_name", "domain_id", "domain_name",
    )


def normalize_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short record IDs of each current work and of its reference list."""
    return current_works(spark, tables_dir).select(
        "source_record_id",
        W["id"].alias("raw_id"),
        short_id_list(W["referenced_works"]).alias("reference_ids"),
    )


def normalize_dois(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored and the lookup DOI form of each current work."""
    return current_works(spark, tables_dir).select(
        "source_record_id",
        W["doi"].alias("raw_doi"),
        stored_doi(W["doi"]).alias("stored_doi"),
        lookup_doi(W["doi"]).alias("lookup_doi"),
    )


def reconstruct_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abstract text rebuilt from each current work's word-to-positions index.

    Works whose document has no ``abstract_inverted_index`` key give no row.
    """
    works = current_works(spark, tables_dir).filter(F.array_contains("keys", "abstract_inverted_index"))
    tokens = abstract_tokens(W["abstract_inverted_index"])
    return works.select(
        "source_record_id",
        F.when(F.size(tokens) > 0, F.array_join(tokens, " ")).alias("abstract"),
        F.coalesce(F.size(tokens), F.lit(0)).cast("int").alias("n_words"),
    )


def format_page_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page text of each current work from its first and last page."""
    bib = W["biblio"]
    return current_works(spark, tables_dir).select(
        "source_record_id", page_range(bib["first_page"], bib["last_page"]).alias("page")
    )


def split_issns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print and electronic ISSN of each current work's venue, by list position."""
    return project_journal_stubs(spark, tables_dir).select("source_record_id", "issn_print", "issn_electronic")


def title_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized title and a-z0-9 key for current works and readable registry works."""
    papers = current_works(spark, tables_dir).select(
        F.lit("paper").alias("side"), F.col("source_record_id").alias("record_key"), W["title"].alias("title")
    )
    reg = R.readable_work_responses(landed(spark, tables_dir, "registry_responses")).select(
        F.lit("registry").alias("side"),
        F.col("response_id").cast("string").alias("record_key"),
        projections.registry_title(F.col("r")).alias("title"),
    )
    both = papers.unionByName(reg)
    return both.select(
        "side", "record_key", normalized_title(F.col("title")).alias("normalized"), title_key(F.col("title")).alias("match_key")
    )


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw names seen in current works with their normalized form;
    venue types also get a display label."""
    works = current_works(spark, tables_dir)
    src = W["primary_location"]["source"]
    types = works.select(F.lit("type").alias("kind"), src["type"].alias("raw"))
    journals = works.select(F.lit("journal").alias("kind"), src["display_name"].alias("raw"))
    authors = works.select(
        F.lit("author").alias("kind"),
        F.explode(F.transform(F.coalesce(W["authorships"], F.array()), lambda a: a["author"]["display_name"])).alias("raw"),
    )
    keywords = works.select(
        F.lit("keyword").alias("kind"),
        F.explode(F.transform(F.coalesce(W["keywords"], F.array()), lambda k: k["display_name"])).alias("raw"),
    )
    raw = types.unionByName(journals).unionByName(authors).unionByName(keywords).filter(F.col("raw").isNotNull()).distinct()
    is_type = F.col("kind") == "type"
    norm = F.when(is_type, type_code(F.col("raw"))).otherwise(normalized_name(F.col("raw")))
    return raw.withColumn("normalized", norm).withColumn(
        "label", F.when(is_type, type_label(F.col("normalized")))
    )


def fingerprint_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A change fingerprint per sighting, equal exactly when the documents are
    equal as JSON values (key order and number notation ignored)."""
    s = P.scan_work_pages(landed(spark, tables_dir, "work_pages")).filter(F.col("source_record_id").isNotNull())
    return s.select("page_id", "position", "source_record_id", fingerprint(F.col("payload")).alias("fingerprint"))


NESTED_TEXT = (
    "struct<referenced_works:string,related_works:string,counts_by_year:string,"
    "abstract_inverted_index:string,is_retracted:boolean>"
)


def encode_nested_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested paper fields as JSON text for a relational copy; NULL stays NULL.

    Reading a subtree as ``string`` keeps its JSON text, with null members
    written out, so parsing the text gives the field's value back.
    """
    works = current_works(spark, tables_dir).withColumn("_t", F.from_json("payload", NESTED_TEXT))
    t = F.col("_t")
    return works.select(
        "source_record_id",
        t["referenced_works"].alias("referenced_works_json"),
        t["related_works"].alias("related_works_json"),
        t["counts_by_year"].alias("counts_by_year_json"),
        t["abstract_inverted_index"].alias("abstract_index_json"),
        t["is_retracted"].alias("is_retracted"),
    )


def assign_keys_and_stamps(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Surrogate keys of papers, journals, authors and keywords of the current
    works, with the creation stamp of ``run_ts`` in UTC+7 wall time."""
    works = current_works(spark, tables_dir)
    papers = works.select(F.lit("paper").alias("kind"), "source_record_id")
    journals = projections.project_journal_stubs(works).select(
        F.lit("journal").alias("kind"), F.col("venue_id").alias("source_record_id")
    )
    authors = projections.explode_authorships(works, keep=()).select(
        F.lit("author").alias("kind"), F.col("author_id").alias("source_record_id")
    )
    keywords = projections.explode_keywords(works, keep=()).select(
        F.lit("keyword").alias("kind"), F.col("keyword_id").alias("source_record_id")
    )
    ents = papers.unionByName(journals).unionByName(authors).unionByName(keywords).distinct()
    return ents.select(
        "kind",
        "source_record_id",
        surrogate_key(F.col("kind"), F.col("source_record_id")).alias("surrogate_key"),
        wall_time(run_ts or DEFAULT_RUN_TS).alias("created_at"),
    )


# Default boundary between stored mappings and incoming sightings.
DEFAULT_CUTOFF = dt.datetime(2025, 1, 1)


def resolve_source_ids(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """For each work sighted at or after ``cutoff``, whether a mapping from an
    earlier sighting exists, and when that mapping was first made."""
    s = sightings(spark, tables_dir)
    ts = F.lit(cutoff or DEFAULT_CUTOFF).cast("timestamp_ntz")
    mapped = s.filter(F.col("landed_at") < ts).groupBy("source_record_id").agg(
        F.min("landed_at").alias("first_mapped_at")
    )
    incoming = s.filter(F.col("landed_at") >= ts).select("source_record_id").distinct()
    return incoming.join(mapped, "source_record_id", "left").select(
        "source_record_id", F.col("first_mapped_at").isNull().alias("is_new"), "first_mapped_at"
    )


def normalize_keyword_list(keywords: list[str] | None) -> list[str]:
    """Search phrases: trimmed, lower-cased, blanks dropped, each once, in order."""
    out = []
    for k in SEED_KEYWORDS if keywords is None else keywords:
        k = (k or "").strip().lower()
        if k and k not in out:
            out.append(k)
    return out


def search_text(works: DataFrame) -> DataFrame:
    """Lower-cased title and rebuilt abstract of parsed works."""
    tokens = abstract_tokens(W["abstract_inverted_index"])
    return works.select(
        "source_record_id",
        "seq",
        F.lower(W["title"]).alias("title_lc"),
        F.lower(F.when(F.size(tokens) > 0, F.array_join(tokens, " "))).alias("abstract_lc"),
    )


def search_works(spark: SparkSession, tables_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Each current work tagged with every phrase found in its title or abstract."""
    phrases = normalize_keyword_list(keywords)
    scopes = spark.createDataFrame([(k,) for k in phrases], "keyword string")
    text = search_text(current_works(spark, tables_dir))
    return tag_by_phrases(text, scopes, "keyword").select("source_record_id", "keyword")


def filter_updated_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current works whose update date lies in a crawl scope's date window."""
    from papertrail.operators.scopes import join_date_windows

    works = current_works(spark, tables_dir).select(
        "source_record_id", F.to_date(F.try_to_timestamp(W["updated_date"])).alias("updated_date")
    )
    windows = landed(spark, tables_dir, "crawl_state").select(
        "scope_value",
        F.to_date("last_from_updated_date").alias("date_from"),
        F.to_date("last_to_updated_date").alias("date_to"),
    )
    return join_date_windows(works, "updated_date", windows).select("scope_value", "source_record_id", "updated_date")


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record checked for its required fields: works need a title, authors an
    ID, venues an ID and a name, registry works a DOI; unreadable bodies fail."""
    from papertrail.sources import fetches as FE

    def reason(checks):
        expr = None
        for cond, name in checks:
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr

    def missing(c):
        return c.isNull() | (c == "")

    works = current_works(spark, tables_dir).select(
        F.lit("work").alias("kind"),
        F.col("source_record_id").alias("record_key"),
        reason([(F.col("w").isNull(), "unreadable"), (missing(W["title"]), "title")]).alias("reason"),
    )
    out = works
    for entity, table in (("author", "author_fetches"), ("venue", "venue_fetches")):
        latest = FE.latest_fetch(landed(spark, tables_dir, table), entity, F.col("http_status") == 200)
        d = F.col("d")
        checks = [(~F.col("parse_ok"), "unreadable"), (missing(d["id"]), "id")]
        if entity == "venue":
            checks.append((missing(d["display_name"]), "display_name"))
        out = out.unionByName(
            latest.select(F.lit(entity).alias("kind"), F.col("record_id").alias("record_key"), reason(checks).alias("reason"))
        )
    reg = R.parse_registry(landed(spark, tables_dir, "registry_responses")).filter(
        (F.col("kind") == "work") & (F.col("http_status") == 200) & F.col("lookup_doi").isNotNull()
    )
    reg = reg.groupBy("lookup_doi").agg(
        F.max_by(F.struct("parse_ok", F.col("r.message.DOI").alias("doi")), F.struct("fetched_at", "response_id")).alias("x")
    )
    out = out.unionByName(
        reg.select(
            F.lit("registry").alias("kind"),
            F.col("lookup_doi").alias("record_key"),
            reason([(~F.col("x.parse_ok"), "unreadable"), (missing(F.col("x.doi")), "DOI")]).alias("reason"),
        )
    )
    return out.select("kind", "record_key", F.col("reason").isNull().alias("is_valid"), "reason")


def journal_stub_rows(works: DataFrame) -> DataFrame:
    return projections.project_journal_stubs(works).join(works.select("source_record_id", "seq"), "source_record_id")

