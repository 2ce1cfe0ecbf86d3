"""Reports over the loaded works: sources, duplicate papers, citations, research trends and journals by year."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail import schemas
from papertrail.functions import lookup_doi, non_empty, short_id, title_key, wall_time
from papertrail.operators import catalog as CAT
from papertrail.operators import projections
from papertrail.operators.components import connected_components
from papertrail.plans import catalog
from papertrail.plans.common import DEFAULT_RUN_TS, landed
from papertrail.plans.scratch import materialize


def register_sources(
    spark: SparkSession, tables_dir: str, requests: list[tuple[str, str | None]] | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Every data source with its key and the rows landed from it.

    ``requests`` are further sources by name and URL. A name that exists keeps its
    row, and a new one the URL of its first request.
    """
    wanted = [*CAT.SEED_SOURCES, *(requests or [])]
    sources = CAT.register_sources(spark, None, wanted, wall_time(run_ts or DEFAULT_RUN_TS))
    rows = None
    for table, name in (("work_pages", CAT.OPENALEX), ("author_fetches", CAT.OPENALEX), ("venue_fetches", CAT.OPENALEX),
                        ("registry_responses", CAT.CROSSREF)):
        part = landed(spark, tables_dir, table)
        part = part.select("page_id").distinct() if table == "work_pages" else part
        part = part.agg(F.count("*").alias("n")).select(F.lit(name).alias("source_name"), "n")
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("source_name").agg(F.sum("n").alias("n"))
    return sources.join(counts, "source_name", "left").select(
        "source_name", "base_url", F.col("source_id").alias("source_key"), F.coalesce("n", F.lit(0).cast("bigint")).alias("landed_rows")
    )


def merge_duplicate_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paper that stands for each publication, for every paper: the most recently loaded of its group.

    Papers with one lookup DOI are the same publication, and so are papers with one
    title key and year if at least one of them has no lookup DOI.
    """
    papers = materialize(catalog.merge_papers(spark, tables_dir).select(
        "source_record_id", "load_order", lookup_doi(F.col("doi")).alias("doi"), title_key(F.col("title")).alias("title"), "publication_year"
    ))
    titled = papers.filter(non_empty(F.col("title")) & F.col("publication_year").isNotNull())
    # A paper without a DOI joins all that share its title; without one, equal titles prove nothing.
    open_titles = titled.filter("doi is null").select("title", "publication_year").distinct()
    by_title = titled.join(open_titles, ["title", "publication_year"], "left_semi").select(
        F.col("load_order").alias("node"), F.concat_ws(" ", F.lit("title"), "publication_year", "title").alias("key")
    )
    by_doi = papers.filter("doi is not null").select(F.col("load_order").alias("node"), F.concat_ws(" ", F.lit("doi"), "doi").alias("key"))
    groups = connected_components(by_doi.unionByName(by_title)).withColumnRenamed("node", "load_order")
    grouped = materialize(papers.join(groups, "load_order", "left").select(
        "source_record_id", "load_order", F.coalesce("component", "load_order").alias("component")
    ))
    canonical = grouped.groupBy("component").agg(
        F.max_by("source_record_id", "load_order").alias("canonical_id"), F.count("*").alias("group_size")
    )
    return grouped.join(canonical, "component").select("source_record_id", "canonical_id", "group_size")


def citations(papers: DataFrame) -> DataFrame:
    """``work_id, cited_id``: each other work that a loaded paper refers to, once."""
    cited = F.explode(F.array_distinct(F.col("referenced_works")))
    rows = projections.project_papers(papers).select(F.col("source_record_id").alias("work_id"), cited.alias("cited_id"))
    return rows.filter((F.col("cited_id") != "") & (F.col("cited_id") != F.col("work_id")))


def citation_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is cited within the collection, for every loaded paper and every work that one cites."""
    papers = catalog.loaded_children(spark, tables_dir)["papers"]
    edges = materialize(citations(papers))
    ids = papers.select(F.col("source_record_id").alias("work_id"))
    # Counted before any join, so a work that is cited very often is one row by then.
    cited = edges.groupBy(F.col("cited_id").alias("work_id")).agg(F.count("*").alias("cited_by_papers"))
    loaded = edges.join(ids.select(F.col("work_id").alias("cited_id"), F.lit(1).alias("here")), "cited_id", "left")
    made = loaded.groupBy("work_id").agg(F.count("*").alias("references_made"), F.count("here").alias("references_loaded"))
    rows = ids.withColumn("is_loaded", F.lit(True)).join(made, "work_id", "left").join(cited, "work_id", "full_outer")
    here = F.coalesce("is_loaded", F.lit(False))
    zero = F.lit(0).cast("bigint")
    return rows.select(
        "work_id", here.alias("is_loaded"), F.coalesce("cited_by_papers", zero).alias("cited_by_papers"),
        F.when(here, F.coalesce("references_made", zero)).alias("references_made"),
        F.when(here, F.coalesce("references_loaded", zero)).alias("references_loaded"),
    )


def topic_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers, citations and share of the year's output for every domain, field, subfield and topic.

    A work counts once under each node, however many of its topics lie there. Nodes
    are told apart by ID, so a renamed one stays one.
    """
    children = catalog.loaded_children(spark, tables_dir)
    done = children["outcomes"].filter("processed_status = 'processed'").select("source_record_id")
    works = children["works"].join(done, "source_record_id").filter("w.publication_year is not null")
    # A work's nodes are made distinct within its row, so counting needs one shuffle.
    listed = F.filter(F.coalesce(F.col("w.topics"), F.array().cast(f"array<{schemas.TOPIC}>")), lambda t: short_id(t["id"]).isNotNull() | t["display_name"].isNotNull())

    def node(level: str, entry) -> Column:
        return F.struct(F.lit(level).alias("level"), short_id(entry["id"]).alias("node_id"), entry["display_name"].alias("node_name"))

    nodes = F.flatten(F.transform(listed, lambda t: F.array(*[node(x, t[x]) for x in ("domain", "field", "subfield")], node("topic", t))))
    counted = F.col("cited_by_count")
    rows = works.select(*projections.paper_columns(), nodes.alias("nodes")).select("publication_year", counted, "nodes").withColumn(
        "keys", F.transform("nodes", lambda n: F.concat_ws(" ", n["level"], n["node_id"]))
    )
    once = F.filter("nodes", lambda n, i: n["node_id"].isNotNull() & (F.array_position(F.col("keys"), F.get(F.col("keys"), i)) == i + 1))
    trends = rows.select("publication_year", "cited_by_count", F.explode(once).alias("n")).groupBy("n.level", "n.node_id", "publication_year").agg(
        F.max("n.node_name").alias("node_name"), F.count("*").alias("papers"),
        F.sum(F.coalesce("cited_by_count", F.lit(0))).alias("citations"),
    )
    years = works.groupBy(F.col("w.publication_year").alias("publication_year")).agg(F.count("*").alias("in_year"))
    return trends.join(years, "publication_year").select(
        "level", "node_id", "publication_year", "node_name", "papers", "citations", (F.col("papers") / F.col("in_year")).alias("year_share")
    )


def journal_yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers, citations, open-access papers and authors per journal and year, with the change on the calendar year before."""
    papers = projections.project_papers(catalog.loaded_children(spark, tables_dir)["papers"]).filter(
        "journal_source_id is not null and publication_year is not null"
    ).select("source_record_id", F.col("journal_source_id").alias("venue_id"), "publication_year", "cited_by_count", "is_open_access")
    keys = ["venue_id", "publication_year"]
    totals = papers.groupBy(*keys).agg(
        F.count("*").alias("papers"), F.sum(F.coalesce("cited_by_count", F.lit(0))).alias("citations"),
        F.count_if(F.coalesce("is_open_access", F.lit(False))).alias("open_access_papers"),
    )
    links = catalog.link_paper_authors(spark, tables_dir).select("source_record_id", "author_id")
    authors = papers.join(links, "source_record_id").select(*keys, "author_id").distinct().groupBy(*keys).agg(F.count("*").alias("authors"))
    names = catalog.merge_journal_stubs(spark, tables_dir).select("venue_id", "journal_name")
    by_year = Window.partitionBy("venue_id").orderBy("publication_year")
    before = F.when(F.lag("publication_year").over(by_year) == F.col("publication_year") - 1, F.lag("papers").over(by_year)).otherwise(0)
    return totals.withColumn("papers_change", F.col("papers") - before).join(authors, keys, "left").join(names, "venue_id", "left").select(
        *keys, "journal_name", "papers", "citations", "open_access_papers", F.coalesce("authors", F.lit(0).cast("bigint")).alias("authors"), "papers_change"
    )
