"""Core catalogue tables: venue types, journals, papers, authors, keywords and links.

Each builder is ``(current, incoming, stamp) -> next``. Surrogate keys are hashes
of the entity kind and source key; a stored mapping always wins, so a key
survives renames (:func:`resolve_source_ids`). Entities take the last value;
mappings created from works keep their first value; links only grow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.functions import json_text, surrogate_key, type_label
from papertrail.operators.merge import insert_only_merge, overwrite_merge, reduce_first, reduce_last
from papertrail.operators.quality import score_decimal

OPENALEX = "OpenAlex"
CROSSREF = "Crossref"

# Seed venue types of the warehouse, with their display labels.
SEED_TYPES = [
    ("journal", "Journal"),
    ("repository", "Repository"),
    ("conference", "Conference"),
    ("book-series", "Book Series"),
    ("ebook-platform", "Ebook Platform"),
    ("book", "Book"),
    ("proceedings", "Proceedings"),
    ("database", "Database"),
    ("report", "Report"),
    ("other", "Other"),
]

# Registered data sources and their base URLs.
SEED_SOURCES = [
    (OPENALEX, "https://api.openalex.org"),
    (CROSSREF, "https://api.crossref.org"),
]


def source_id(name: str) -> Column:
    return surrogate_key("source", F.lit(name))


def register_sources(spark, current: DataFrame | None, names: list[tuple[str, str]], stamp: Column) -> DataFrame:
    """Get-or-create data sources by name; a missing URL is ''."""
    inc = spark.createDataFrame(names, "source_name string, base_url string").select(
        source_id_from(F.col("source_name")).alias("source_id"),
        "source_name",
        F.coalesce("base_url", F.lit("")).alias("base_url"),
        F.lit(True).alias("is_active"),
        F.monotonically_increasing_id().alias("_order"),
    )
    reduced = reduce_first(inc, ["source_name"], ["source_id", "base_url", "is_active"], "_order")
    return insert_only_merge(current, reduced, ["source_name"], stamp)


def source_id_from(name: Column) -> Column:
    return surrogate_key("source", name)


def resolve_source_ids(incoming: DataFrame, mappings: DataFrame | None, id_col: str, kind: str, out: str) -> DataFrame:
    """Attach the surrogate key of each source key: the stored mapping's if there is
    one, else the key a new entity gets. ``_is_new`` tells them apart."""
    fresh = surrogate_key(kind, source_id(OPENALEX), F.col(id_col))
    if mappings is None:
        return incoming.withColumn(out, fresh).withColumn("_is_new", F.lit(True))
    m = mappings.select(F.col("source_record_id").alias(id_col), F.col(out).alias("_mapped"))
    joined = incoming.join(m, id_col, "left")
    return joined.withColumn("_is_new", F.col("_mapped").isNull()).withColumn(out, F.coalesce("_mapped", fresh)).drop("_mapped")


def merge_journal_types(current: DataFrame | None, seen_codes: DataFrame, stamp: Column) -> DataFrame:
    """Get-or-create venue types: the ten seeds plus every code seen."""
    spark = seen_codes.sparkSession
    seeds = spark.createDataFrame([(c, l, True, i) for i, (c, l) in enumerate(SEED_TYPES)], "type_code string, display_name string, is_seed boolean, _o int")
    seen = (
        seen_codes.filter(F.col("type_code").isNotNull()).select("type_code").distinct()
        .select("type_code", type_label(F.col("type_code")).alias("display_name"), F.lit(False).alias("is_seed"), F.lit(100).alias("_o"))
    )
    both = seeds.unionByName(seen)
    reduced = reduce_first(both, ["type_code"], ["display_name", "is_seed"], "_o").drop("_seq")
    reduced = reduced.withColumn("journal_type_id", surrogate_key("journal_type", F.col("type_code"))).withColumn(
        "description", F.lit(None).cast("string")
    )
    return insert_only_merge(current, reduced, ["type_code"], stamp)


STUB_COLUMNS = [
    "journal_name", "issn_l", "issn_print", "issn_electronic", "host_organization_name",
    "journal_type", "journal_type_id", "is_open_access", "is_in_doaj", "is_core",
]
DETAIL_ONLY = [
    "publisher", "homepage_url", "country_code", "works_count", "cited_by_count", "oa_works_count",
    "h_index", "i10_index", "two_year_mean_citedness", "first_publication_year", "last_publication_year",
    "counts_by_year", "source_created_date", "source_updated_date",
]


def merge_journal_stubs(current: DataFrame | None, mappings: DataFrame | None, stubs: DataFrame, stamp: Column):
    """Upsert the ten stub columns of every venue named by a loaded work; metrics stay.

    ``stubs`` are :func:`project_journal_stubs` rows with the work's ``seq``.
    Returns ``(journals, mappings)``.
    """
    s = stubs.withColumns(
        {"journal_type": F.col("type_code"), "journal_type_id": F.when(F.col("type_code").isNotNull(), surrogate_key("journal_type", F.col("type_code")))}
    )
    reduced = reduce_last(s, ["venue_id"], STUB_COLUMNS, "seq")
    reduced = resolve_source_ids(reduced, mappings, "venue_id", "journal", "journal_id")
    journals = overwrite_merge(
        None if current is None else current.drop("_change"),
        reduced.drop("venue_id", "_is_new", "_seq"),
        ["journal_id"], STUB_COLUMNS, stamp, keep=DETAIL_ONLY,
    )
    new_maps = reduced.filter("_is_new").select(
        F.col("venue_id").alias("source_record_id"),
        "journal_id",
        source_id(OPENALEX).alias("source_id"),
        F.lit(None).cast("string").alias("raw_source_id"),
        F.lit(None).cast("string").alias("source_record_url"),
        F.lit(None).cast("string").alias("source_specific_data"),
    ).withColumn("mapping_id", surrogate_key("journal_mapping", F.col("source_id"), F.col("source_record_id")))
    maps = insert_only_merge(mappings, new_maps, ["source_record_id"], stamp)
    return journals, maps


PAPER_COLUMNS = [
    "doi", "title", "abstract", "publication_year", "publication_date", "paper_type", "language",
    "cited_by_count", "reference_count", "volume", "issue", "page", "is_open_access", "is_retracted",
    "journal_id", "referenced_works", "related_works", "abstract_inverted_index", "counts_by_year", "load_seq",
]


def merge_papers(current: DataFrame | None, mappings: DataFrame | None, papers: DataFrame, stamp: Column):
    """Upsert papers by work ID (never by DOI); the last version overwrites, NULLs included.

    ``papers`` are full paper projections with ``seq``, ``first_seq``,
    ``primary_topic_id`` and ``raw_work_id``. The mapping is written once and keeps
    the primary topic of the first version. Returns ``(papers, mappings)``.
    """
    p = papers.withColumns(
        {
            "journal_id": F.when(F.col("journal_source_id").isNotNull(), surrogate_key("journal", source_id(OPENALEX), F.col("journal_source_id"))),
            "referenced_works": json_text(F.col("referenced_works")),
            "related_works": json_text(F.col("related_works")),
            "abstract_inverted_index": json_text(F.col("abstract_inverted_index")),
            "load_seq": F.struct(F.col("seq.landed_at").alias("fetched_at"), F.col("source_record_id")),
        }
    )
    reduced = reduce_last(p, ["source_record_id"], PAPER_COLUMNS, "seq")
    reduced = resolve_source_ids(reduced, mappings, "source_record_id", "paper", "paper_id")
    out = overwrite_merge(
        None if current is None else current.drop("_change"),
        reduced.drop("source_record_id", "_is_new", "_seq"),
        ["paper_id"], PAPER_COLUMNS, stamp,
    )
    firsts = reduce_first(
        papers.select("source_record_id", "first_seq", "primary_topic_id", "raw_work_id"),
        ["source_record_id"], ["primary_topic_id", "raw_work_id"], "first_seq",
    ).drop("_seq")
    new_maps = (
        firsts.join(reduced.filter("_is_new").select("source_record_id", "paper_id"), "source_record_id")
        .select(
            "source_record_id",
            "paper_id",
            source_id(OPENALEX).alias("source_id"),
            "raw_work_id",
            F.lit(None).cast("string").alias("source_record_url"),
            F.to_json(F.struct(F.col("primary_topic_id").alias("primary_topic_id"))).alias("source_specific_data"),
        )
        .withColumn("mapping_id", surrogate_key("paper_mapping", F.col("source_id"), F.col("source_record_id")))
    )
    maps = insert_only_merge(mappings, new_maps, ["source_record_id", "source_id"], stamp)
    return out, maps


AUTHOR_STUB_COLUMNS = ["display_name", "orcid", "raw_author_names", "affiliations", "last_known_institutions"]
AUTHOR_DETAIL_ONLY = [
    "full_name", "works_count", "cited_by_count", "h_index", "i10_index", "two_year_mean_citedness",
    "display_name_alternatives", "topics", "topic_share", "x_concepts", "counts_by_year", "works_api_url",
    "source_created_date", "source_updated_date",
]


def merge_author_stubs(current: DataFrame | None, mappings: DataFrame | None, authorships: DataFrame, stamp: Column):
    """Upsert five author columns from work sightings; the last sighting by
    ``(seq, author_order)`` wins. Returns ``(authors, mappings)``."""
    a = authorships.withColumns(
        {
            "display_name": F.col("stub_display_name"),
            "raw_author_names": json_text(F.col("raw_author_names")),
            "last_known_institutions": F.col("institutions"),
            "_order": F.struct("seq", "author_order"),
        }
    )
    reduced = reduce_last(a, ["author_id"], AUTHOR_STUB_COLUMNS, "_order")
    reduced = resolve_source_ids(reduced, mappings, "author_id", "author", "author_pk")
    out = overwrite_merge(
        None if current is None else current.drop("_change"),
        reduced.drop("_is_new", "_seq"),
        ["author_pk"], ["author_id"] + AUTHOR_STUB_COLUMNS, stamp, keep=AUTHOR_DETAIL_ONLY,
    )
    new_maps = reduced.filter("_is_new").select(
        F.col("author_id").alias("source_record_id"),
        "author_pk",
        source_id(OPENALEX).alias("source_id"),
        F.lit(None).cast("string").alias("raw_author_id"),
    ).withColumn("mapping_id", surrogate_key("author_mapping", F.col("source_id"), F.col("source_record_id")))
    maps = insert_only_merge(mappings, new_maps, ["source_record_id"], stamp)
    return out, maps


def link_paper_authors(current: DataFrame | None, authorships: DataFrame, stamp: Column) -> DataFrame:
    """Add missing paper-author links; for an author listed twice the first wins."""
    reduced = reduce_first(
        authorships, ["source_record_id", "author_id"],
        ["author_order", "author_position", "raw_author_name", "is_corresponding"], "author_order",
    ).drop("_seq")
    reduced = reduced.withColumns(
        {
            "paper_id": surrogate_key("paper", source_id(OPENALEX), F.col("source_record_id")),
            "author_pk": surrogate_key("author", source_id(OPENALEX), F.col("author_id")),
        }
    ).withColumn("paper_author_id", surrogate_key("paper_author", F.col("paper_id"), F.col("author_pk")))
    return insert_only_merge(current, reduced, ["source_record_id", "author_id"], stamp)


def merge_keywords(current: DataFrame | None, mappings: DataFrame | None, keywords: DataFrame, stamp: Column):
    """Upsert keywords by ID; the latest entry by ``(seq, position)`` names it."""
    k = keywords.withColumn("_order", F.struct("seq", "position"))
    reduced = reduce_last(k, ["keyword_id"], ["keyword_name", "normalized_name"], "_order")
    reduced = resolve_source_ids(reduced, mappings, "keyword_id", "keyword", "keyword_pk")
    out = overwrite_merge(
        None if current is None else current.drop("_change"),
        reduced.drop("_is_new", "_seq"),
        ["keyword_pk"], ["keyword_id", "keyword_name", "normalized_name"], stamp,
    )
    new_maps = reduced.filter("_is_new").select(
        F.col("keyword_id").alias("source_record_id"), "keyword_pk", source_id(OPENALEX).alias("source_id")
    ).withColumn("mapping_id", surrogate_key("keyword_mapping", F.col("source_id"), F.col("source_record_id")))
    maps = insert_only_merge(mappings, new_maps, ["source_record_id"], stamp)
    return out, maps


def link_paper_keywords(current: DataFrame | None, keywords: DataFrame, stamp: Column) -> DataFrame:
    """Add missing paper-keyword links; the first entry wins and scores are never refreshed."""
    reduced = reduce_first(keywords, ["source_record_id", "keyword_id"], ["score", "position"], "position").drop("_seq")
    reduced = reduced.withColumns(
        {
            "score": score_decimal(F.col("score")),
            "paper_id": surrogate_key("paper", source_id(OPENALEX), F.col("source_record_id")),
            "keyword_pk": surrogate_key("keyword", source_id(OPENALEX), F.col("keyword_id")),
            "source_id": source_id(OPENALEX),
        }
    ).withColumn("paper_keyword_id", surrogate_key("paper_keyword", F.col("paper_id"), F.col("keyword_pk")))
    return insert_only_merge(current, reduced, ["source_record_id", "keyword_id"], stamp)
