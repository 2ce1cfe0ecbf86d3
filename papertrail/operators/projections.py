"""Flatten parsed documents into table rows.

Every function takes a DataFrame of parsed documents (column ``w`` for works, ``d``
for details, ``r`` for registry responses) and returns flat rows; list-valued
fields become one row per element with ``posexplode``, so nothing is gathered
per record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail import schemas
from papertrail.functions import (
    abstract_text,
    contributor_names,
    empty_to_null,
    non_empty,
    normalized_name,
    page_range,
    partial_date,
    partial_date_year,
    py_strip,
    short_id,
    short_id_list,
    type_code,
)



class ParsedDocument:
    """Lazy access to fields of a parsed-document column, so that building an
    expression needs no running session until it is used."""

    def __init__(self, name: str):
        self.name = name

    def __getitem__(self, field: str):
        return F.col(self.name)[field]


W = ParsedDocument("w")


def _present(key: str):
    return F.array_contains(F.col("keys"), key)


def _count_field(key: str):
    """0 when the key is absent, NULL when it is an explicit null."""
    return F.when(_present(key), W[key]).otherwise(F.lit(0))


def paper_columns(full: bool = False, abstract: bool = True) -> list:
    """Columns of the flat paper row of a parsed work; ``full`` adds the columns
    only the warehouse stores (type, language, related works, nested JSON).
    Without ``abstract`` its text, which costs more than all others, is not built."""
    bib = W["biblio"]
    cols = [
        F.col("source_record_id"),
        F.lower(py_strip(F.replace(W["doi"], F.lit("https://doi.org/"), F.lit("")))).alias("doi"),
        W["title"].alias("title"),
        *([abstract_text(W["abstract_inverted_index"]).alias("abstract")] if abstract else []),
        W["publication_year"].alias("publication_year"),
        F.try_to_date(W["publication_date"], "yyyy-MM-dd").alias("publication_date"),
        _count_field("cited_by_count").cast("int").alias("cited_by_count"),
        _count_field("referenced_works_count").cast("int").alias("reference_count"),
        bib["volume"].alias("volume"),
        bib["issue"].alias("issue"),
        page_range(bib["first_page"], bib["last_page"]).alias("page"),
        W["open_access"]["is_oa"].alias("is_open_access"),
        W["is_retracted"].alias("is_retracted"),
        short_id(W["primary_location"]["source"]["id"]).alias("journal_source_id"),
        short_id(W["primary_topic"]["id"]).alias("primary_topic_id"),
        short_id_list(W["referenced_works"]).alias("referenced_works"),
    ]
    if full:
        cols += [
            W["type"].alias("paper_type"),
            W["language"].alias("language"),
            short_id_list(W["related_works"]).alias("related_works"),
            W["counts_by_year"].alias("counts_by_year"),
            W["abstract_inverted_index"].alias("abstract_inverted_index"),
        ]
    return cols


def project_papers(works: DataFrame, full: bool = False) -> DataFrame:
    """One flat paper row per current work."""
    return works.select(*paper_columns(full))


def venue_stub_id():
    return short_id(W["primary_location"]["source"]["id"])


def journal_stub_columns() -> list:
    """Columns of the journal stub named by a parsed work's primary location."""
    src = W["primary_location"]["source"]
    venue_id = venue_stub_id()
    return [
        venue_id.alias("venue_id"),
        F.when(non_empty(src["display_name"]), src["display_name"]).otherwise(venue_id).alias("journal_name"),
        type_code(src["type"]).alias("type_code"),
        src["issn_l"].alias("issn_l"),
        F.get(src["issn"], 0).alias("issn_print"),
        F.get(src["issn"], 1).alias("issn_electronic"),
        src["host_organization_name"].alias("host_organization_name"),
        src["is_oa"].alias("is_open_access"),
        src["is_in_doaj"].alias("is_in_doaj"),
        src["is_core"].alias("is_core"),
    ]


def project_journal_stubs(works: DataFrame) -> DataFrame:
    """The venue in each work's primary location; works without a venue ID give no row."""
    return works.filter(venue_stub_id().isNotNull()).select("source_record_id", *journal_stub_columns())


def explode_authorships(works: DataFrame, keep=("seq",)) -> DataFrame:
    """One row per authorship that carries an author ID; ``author_order`` is the
    1-based index among all authorships, so authorships without an ID leave gaps."""
    exploded = works.select(
        "source_record_id",
        *keep,
        F.posexplode(F.coalesce(W["authorships"], F.array().cast(f"array<{schemas.AUTHORSHIP}>"))).alias("pos", "a"),
    )
    a = F.col("a")
    return exploded.select(
        "source_record_id",
        *keep,
        (F.col("pos") + 1).cast("int").alias("author_order"),
        short_id(a["author"]["id"]).alias("author_id"),
        a["author_position"].alias("author_position"),
        a["raw_author_name"].alias("raw_author_name"),
        a["is_corresponding"].alias("is_corresponding"),
        a["author"]["display_name"].alias("display_name"),
        a["author"]["orcid"].alias("orcid"),
        a["countries"].alias("countries"),
        a["raw_affiliation_strings"].alias("raw_affiliation_strings"),
        a["affiliations"].alias("affiliations"),
        a["institutions"].alias("institutions"),
    ).filter(F.col("author_id").isNotNull())


def author_stub_columns(authorships: DataFrame) -> DataFrame:
    """The author columns one sighting implies: name (else the ID), ORCID, a
    one-element list of the raw name, affiliations and institutions."""
    return authorships.withColumns(
        {
            "stub_display_name": F.when(non_empty(F.col("display_name")), F.col("display_name")).otherwise(
                F.col("author_id")
            ),
            "raw_author_names": F.when(
                F.col("raw_author_name").isNotNull(), F.array(F.col("raw_author_name"))
            ).otherwise(F.array().cast("array<string>")),
        }
    )


def explode_keywords(works: DataFrame, keep=("seq",)) -> DataFrame:
    """Scored keywords with an ID; ``position`` is the 0-based index among all entries."""
    kw_type = "array<struct<id:string,display_name:string,score:double>>"
    exploded = works.select(
        "source_record_id", *keep, F.posexplode(F.coalesce(W["keywords"], F.array().cast(kw_type))).alias("position", "k")
    )
    k = F.col("k")
    return exploded.select(
        "source_record_id",
        *keep,
        F.col("position").cast("int").alias("position"),
        short_id(k["id"]).alias("keyword_id"),
        k["display_name"].alias("keyword_name"),
        normalized_name(k["display_name"]).alias("normalized_name"),
        k["score"].alias("score"),
    ).filter(F.col("keyword_id").isNotNull())


def _node(n, prefix: str):
    return [short_id(n["id"]).alias(f"{prefix}_id"), empty_to_null(n["display_name"]).alias(f"{prefix}_name")]


def explode_topics(works: DataFrame, keep=("seq",), column: str = "topics") -> DataFrame:
    """Scored topics with their subfield, field and domain; a topic needs an ID or a name."""
    source = F.col("w")[column] if column == "topics" else F.col(column)
    exploded = works.select(
        "source_record_id", *keep, F.posexplode(F.coalesce(source, F.array().cast(f"array<{schemas.TOPIC}>"))).alias("position", "t")
    )
    t = F.col("t")
    out = exploded.select(
        "source_record_id",
        *keep,
        F.col("position").cast("int").alias("position"),
        *_node(t, "topic"),
        t["score"].alias("score"),
        t["count"].alias("count"),
        t["value"].alias("value"),
        *_node(t["subfield"], "subfield"),
        *_node(t["field"], "field"),
        *_node(t["domain"], "domain"),
    )
    return out.filter(F.col("topic_id").isNotNull() | F.col("topic_name").isNotNull())


def project_author_details(details: DataFrame) -> DataFrame:
    """Full author profiles from parsed detail documents (column ``d``)."""
    d = F.col("d")
    author_id = short_id(d["id"])
    stats = d["summary_stats"]
    return details.filter(author_id.isNotNull()).select(
        author_id.alias("author_id"),
        F.when(non_empty(d["display_name"]), d["display_name"]).otherwise(author_id).alias("display_name"),
        d["full_name"].alias("full_name"),
        F.when(non_empty(d["orcid"]), d["orcid"]).otherwise(d["ids"]["orcid"]).alias("orcid"),
        d["works_count"].alias("works_count"),
        d["cited_by_count"].alias("cited_by_count"),
        stats["h_index"].alias("h_index"),
        stats["i10_index"].alias("i10_index"),
        stats["2yr_mean_citedness"].alias("two_year_mean_citedness"),
        F.coalesce(d["raw_author_names"], F.array().cast("array<string>")).alias("raw_author_names"),
        d["display_name_alternatives"].alias("display_name_alternatives"),
        d["affiliations"].alias("affiliations"),
        d["last_known_institutions"].alias("last_known_institutions"),
        d["topics"].alias("topics"),
        d["topic_share"].alias("topic_share"),
        d["x_concepts"].alias("x_concepts"),
        d["counts_by_year"].alias("counts_by_year"),
        d["works_api_url"].alias("works_api_url"),
        F.try_to_timestamp(d["created_date"]).cast("timestamp_ntz").alias("source_created_date"),
        F.try_to_timestamp(d["updated_date"]).cast("timestamp_ntz").alias("source_updated_date"),
    )


def project_journal_details(details: DataFrame) -> DataFrame:
    """Full venue profiles from parsed detail documents with an ID and a name."""
    d = F.col("d")
    venue_id = short_id(d["id"])
    stats = d["summary_stats"]
    return details.filter(venue_id.isNotNull() & non_empty(d["display_name"])).select(
        venue_id.alias("venue_id"),
        d["display_name"].alias("journal_name"),
        type_code(d["type"]).alias("type_code"),
        d["issn_l"].alias("issn_l"),
        F.get(d["issn"], 0).alias("issn_print"),
        F.get(d["issn"], 1).alias("issn_electronic"),
        d["host_organization_name"].alias("host_organization_name"),
        d["homepage_url"].alias("homepage_url"),
        d["country_code"].alias("country_code"),
        d["works_count"].alias("works_count"),
        d["oa_works_count"].alias("oa_works_count"),
        d["cited_by_count"].alias("cited_by_count"),
        stats["h_index"].alias("h_index"),
        stats["i10_index"].alias("i10_index"),
        stats["2yr_mean_citedness"].alias("two_year_mean_citedness"),
        d["first_publication_year"].alias("first_publication_year"),
        d["last_publication_year"].alias("last_publication_year"),
        d["is_oa"].alias("is_open_access"),
        d["is_in_doaj"].alias("is_in_doaj"),
        d["is_core"].alias("is_core"),
        d["counts_by_year"].alias("counts_by_year"),
        F.try_to_timestamp(d["created_date"]).cast("timestamp_ntz").alias("source_created_date"),
        F.try_to_timestamp(d["updated_date"]).cast("timestamp_ntz").alias("source_updated_date"),
    )


def registry_date_parts(r):
    """First date-parts element of ``published`` when that object has keys, else of ``issued``."""
    msg = r["message"]
    pub = F.from_json(msg["published"], schemas.DATE_PARTS)
    iss = F.from_json(msg["issued"], schemas.DATE_PARTS)
    pub_has_keys = F.coalesce(F.size(F.json_object_keys(msg["published"])) > 0, F.lit(False))
    return F.when(pub_has_keys, F.get(pub["date-parts"], 0)).otherwise(F.get(iss["date-parts"], 0))


def registry_title(r):
    """``title`` when it is a string, else its first element; '' gives NULL."""
    t = r["message"]["title"]
    as_list = F.try_variant_get(t, "$", "array<string>")
    first = F.when(as_list.isNotNull(), F.get(as_list, 0)).otherwise(F.try_variant_get(t, "$", "string"))
    return empty_to_null(first)


def _urls(c):
    empty = F.array().cast("array<struct<URL:string>>")
    return F.filter(F.transform(F.coalesce(c, empty), lambda x: x["URL"]), lambda u: non_empty(u))


def project_registry_summaries(responses: DataFrame) -> DataFrame:
    """Summary of each readable registry work response (column ``r`` parsed)."""
    r = F.col("r")
    m = r["message"]
    parts = registry_date_parts(r)
    return responses.select(
        "response_id",
        F.lower(py_strip(m["DOI"])).alias("doi"),
        registry_title(r).alias("title"),
        partial_date_year(parts).alias("publication_year"),
        partial_date(parts).alias("publication_date"),
        contributor_names(m["author"]).alias("contributors"),
        _urls(m["license"]).alias("license_urls"),
        _urls(m["link"]).alias("link_urls"),
        F.coalesce(m["reference-count"], m["references-count"]).alias("reference_count"),
        F.get(m["container-title"], 0).alias("container_title"),
        m["URL"].alias("url"),
        m["type"].alias("type"),
        m["publisher"].alias("publisher"),
        m["page"].alias("page"),
        m["ISSN"].alias("issn"),
        m["is-referenced-by-count"].alias("is_referenced_by_count"),
    )
