"""Jobs over the works a processing run loads: outcomes, core tables, links and checks.

The whole landed history is one batch. Every current work is pending; its stages
(1 journal, 2 paper, 3 authors, 4 keywords, 5 topics) load unless an earlier
stage failed, so each table below is built from the works whose
``failed_stage`` is NULL or greater than the table's stage. Within the batch a
later current-sighting ``seq`` overwrites an earlier one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions import normalized_name, type_code, type_label
from papertrail.operators import catalog as cat
from papertrail.operators import projections
from papertrail.operators import quality as q
from papertrail.operators import taxonomy
from papertrail.operators.ranking import global_rank
from papertrail.plans.common import current_works, landed
from papertrail.plans.process import child_rows, evaluate_stages, loaded_at, paper_failures
from papertrail.plans.scratch import materialize
from papertrail.sources import fetches as FE


def work_outcomes(works: DataFrame) -> tuple[DataFrame, tuple[DataFrame, DataFrame, DataFrame]]:
    """Outcome per work (``failed_stage``, ``process_error``, ``processed_status``)
    and the child rows (authorships, keywords, topics) it was computed from."""
    auth, kw, tp = child_rows(works)
    out = evaluate_stages(works, auth, kw, tp, materialize=materialize).withColumn(
        "processed_status", F.when(F.col("failed_stage").isNull(), F.lit("processed")).otherwise(F.lit("failed"))
    )
    return out, (auth, kw, tp)


_LOADED: dict = {}
_PAPERS: dict = {}


def _landed_version(spark: SparkSession, tables_dir: str) -> tuple:
    """Identifies one version of the landed pages: path and modification time."""
    path = f"{tables_dir.rstrip('/')}/work_pages.parquet"
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (spark.sparkContext.applicationId, path, fs.getFileStatus(hp).getModificationTime())


def share_loaded(spark: SparkSession, tables_dir: str, works: DataFrame, outcomes: DataFrame) -> None:
    """Lets later jobs of the session read works that a run over all landed pages has parsed, with their outcomes."""
    _LOADED[_landed_version(spark, tables_dir)] = (works, outcomes)


def parsed_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current works: the shared copy if a job of the session has written one, else parsed from the landed pages."""
    shared = _LOADED.get(_landed_version(spark, tables_dir))
    return shared[0] if shared else current_works(spark, tables_dir)


def loaded_children(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The rows each stage loads: ``journals`` (stubs, stage 1), ``papers``
    (parsed works, stage 2), ``authors`` (authorships, stage 3), ``keywords``
    (stage 4) and ``topics`` (stage 5), plus ``works`` and ``outcomes``.

    The parsed works and their outcomes are written once per session and
    version of the landed pages and shared by every job that reads them.
    """
    key = _landed_version(spark, tables_dir)
    if key not in _LOADED:
        works = materialize(current_works(spark, tables_dir))
        outcomes, _ = work_outcomes(works)
        _LOADED[key] = (works, materialize(outcomes))
    works, outcomes = _LOADED[key]
    auth, kw, tp = child_rows(works)
    seqs = works.select("source_record_id", "seq", "first_seq")
    at = {n: loaded_at(outcomes, n) for n in range(1, 6)}
    stubs = projections.project_journal_stubs(works.join(at[1], "source_record_id")).join(seqs, "source_record_id")
    return {
        "works": works,
        "outcomes": outcomes,
        "journals": stubs,
        "papers": works.join(at[2], "source_record_id"),
        "authors": auth.join(at[3], "source_record_id"),
        "keywords": kw.join(at[4], "source_record_id"),
        "topics": tp.join(at[5], "source_record_id"),
    }


def loaded_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works whose paper a processing run loads: their paper columns without the abstract, ``seq``, the
    primary topic of the first sighting and, as ``w``, the fields that registry answers are compared with.

    Only what decides on the paper is tested, and only these columns are written, once per session and
    version of the landed pages.
    """
    key = _landed_version(spark, tables_dir)
    if key not in _PAPERS:
        rows = paper_failures(parsed_works(spark, tables_dir), keep=("seq", "first_primary_topic_id", "w"))
        columns = ["doi", "title", "publication_year", "cited_by_count", "page", "journal_source_id"]
        _PAPERS[key] = materialize(rows.select(
            "source_record_id", "seq", "first_primary_topic_id", F.struct("w.doi", "w.title", "w.publication_year").alias("w"),
            *[F.col(f"p.{c}") for c in columns], "stage",
        ))
    return _PAPERS[key].filter("stage is null").drop("stage")


def process_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of loading every pending work: processed, or failed at a stage with a rule name."""
    outcomes = loaded_children(spark, tables_dir)["outcomes"]
    return outcomes.select("source_record_id", "processed_status", "failed_stage", "process_error")


def record_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log row per processed or failed work of a processing run."""
    o = process_works(spark, tables_dir)
    ok = F.col("processed_status") == "processed"
    return o.select(
        F.lit("work").alias("source_entity"),
        "source_record_id",
        F.when(ok, F.lit("INFO")).otherwise(F.lit("ERROR")).alias("log_level"),
        F.when(ok, F.lit("work processed"))
        .otherwise(F.format_string("work failed at stage %d: %s", F.col("failed_stage"), F.col("process_error")))
        .alias("message"),
        F.when(~ok, F.col("process_error")).alias("error_detail"),
    )


def merge_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The papers table after loading all works: one row per work ID (never by
    DOI), the last version overwriting, with the primary topic its mapping kept
    from the first sighting and the load order of the work."""
    ranked = global_rank(loaded_papers(spark, tables_dir).drop("w"), [F.col("seq")], "load_order")
    return ranked.select(
        "source_record_id", "doi", "title", "publication_year", "cited_by_count", "page", "journal_source_id",
        F.col("first_primary_topic_id").alias("primary_topic_id"), F.col("load_order").cast("bigint").alias("load_order"),
    )


def merge_journal_stubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals as loaded works name them: ten stub columns from the last work naming each venue."""
    stubs = loaded_children(spark, tables_dir)["journals"]
    cols = [
        "journal_name", "type_code", "issn_l", "issn_print", "issn_electronic", "host_organization_name",
        "is_open_access", "is_in_doaj", "is_core",
    ]
    return stubs.groupBy("venue_id").agg(
        F.max_by(F.struct(*cols), "seq").alias("x"), F.countDistinct("source_record_id").alias("works_naming")
    ).select("venue_id", *[f"x.{c}" for c in cols], "works_naming")


def merge_author_stubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors as loaded works' authorships make them: the last sighting's five stub columns."""
    a = projections.author_stub_columns(loaded_children(spark, tables_dir)["authors"])
    last = F.struct(F.col("stub_display_name").alias("display_name"), "orcid", "raw_author_names")
    return a.groupBy("author_id").agg(
        F.max_by(last, F.struct("seq", "author_order")).alias("x"),
        F.countDistinct("source_record_id").alias("works_linked"),
    ).select("author_id", "x.display_name", "x.orcid", "x.raw_author_names", "works_linked")


def merge_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords with an ID and a name from loaded works; the latest entry names each."""
    k = loaded_children(spark, tables_dir)["keywords"]
    return k.groupBy("keyword_id").agg(
        F.max_by("keyword_name", F.struct("seq", "position")).alias("keyword_name"),
        F.countDistinct("source_record_id").alias("works_linked"),
    ).select("keyword_id", "keyword_name", normalized_name(F.col("keyword_name")).alias("normalized_name"), "works_linked")


def link_paper_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper-author links of loaded works; an author listed twice keeps its first link."""
    a = loaded_children(spark, tables_dir)["authors"]
    vals = ["author_order", "author_position", "raw_author_name", "is_corresponding"]
    return a.groupBy("source_record_id", "author_id").agg(
        F.min_by(F.struct(*vals), "author_order").alias("x")
    ).select("source_record_id", "author_id", *[f"x.{c}" for c in vals])


def link_paper_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper-keyword links of loaded works; the first entry of a keyword sets the score."""
    k = loaded_children(spark, tables_dir)["keywords"]
    return k.groupBy("source_record_id", "keyword_id").agg(
        F.min_by("score", "position").alias("score")
    ).select("source_record_id", "keyword_id", q.score_decimal(F.col("score")).alias("score"))


def _resolved_topics(spark: SparkSession, tables_dir: str):
    t = loaded_children(spark, tables_dir)["topics"].withColumn(
        "_order", F.struct("first_seq", "source_record_id", "position")
    )
    return taxonomy.build_topic_hierarchy(t, "_order", materialize=materialize)


def link_paper_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper-topic links of loaded works with their score; aliases of one topic
    node collapse to the link of their first entry."""
    resolved, _, _ = _resolved_topics(spark, tables_dir)
    t = resolved.filter(F.col("topic_key").isNotNull())
    return t.groupBy("source_record_id", "topic_key").agg(
        F.min_by(F.struct("topic_id", "topic_name", "score"), "position").alias("x")
    ).select(
        "source_record_id", "topic_key", F.col("x.topic_id").alias("topic_id"), F.col("x.topic_name").alias("topic_name"),
        q.score_decimal(F.col("x.score")).alias("score"),
    )


def build_topic_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved taxonomy of loaded works: one row per node of the four
    levels with its parent, name and the source IDs mapped to it."""
    _, nodes, maps = _resolved_topics(spark, tables_dir)
    ids = maps.groupBy("level", "node_key").agg(F.sort_array(F.collect_set("source_record_id")).alias("source_ids"))
    out = None
    for level in taxonomy.LEVELS:
        n = nodes[level].select(
            F.lit(level).alias("level"), "node_key", "parent_key", "name", "normalized_name"
        )
        out = n if out is None else out.unionByName(n)
    return out.join(ids, ["level", "node_key"], "left").withColumn(
        "source_ids", F.coalesce("source_ids", F.array().cast("array<string>"))
    )


def resolve_taxonomy_level(spark: SparkSession, tables_dir: str, level: str = "domain") -> DataFrame:
    """One taxonomy level resolved for the loaded works' topics (domain by
    default): every occurrence with the node it resolves to."""
    resolved, _, _ = _resolved_topics(spark, tables_dir)
    return resolved.select(
        "source_record_id", "position", F.col(f"{level}_id").alias("source_id"),
        F.col(f"{level}_name").alias("name"), F.col(f"{level}_key").alias("node_key"),
    )


def merge_journal_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue types: the ten seeds plus every code seen in current works and venue details."""
    works = current_works(spark, tables_dir)
    seen_works = works.select(type_code(F.col("w.primary_location.source.type")).alias("type_code"))
    det = FE.parse_fetches(landed(spark, tables_dir, "venue_fetches"), "venue").filter(
        (F.col("http_status") == 200) & F.col("parse_ok")
    )
    seen = seen_works.unionByName(det.select(type_code(F.col("d.type")).alias("type_code")))
    seeds = spark.createDataFrame(
        [(c, label, True, i) for i, (c, label) in enumerate(cat.SEED_TYPES)],
        "type_code string, display_name string, is_seed boolean, _o int",
    )
    new = seen.filter(F.col("type_code").isNotNull()).distinct().join(seeds.select("type_code"), "type_code", "left_anti")
    new = new.select("type_code", type_label(F.col("type_code")).alias("display_name"), F.lit(False).alias("is_seed"))
    return seeds.drop("_o").unionByName(new)


def core_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of papers, authors, journals and paper-author links after loading all works."""
    parts = [
        ("papers", merge_papers(spark, tables_dir)),
        ("authors", merge_author_stubs(spark, tables_dir)),
        ("journals", merge_journal_stubs(spark, tables_dir)),
        ("paper_authors", link_paper_authors(spark, tables_dir)),
    ]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def check_row_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, enum and length violations of the rows a load would write."""
    works = current_works(spark, tables_dir)
    papers = projections.project_papers(works)
    auth = projections.explode_authorships(works, keep=())
    kw = projections.explode_keywords(works, keep=())
    stubs = projections.project_journal_stubs(works)
    return q.check_row_constraints(papers, auth, kw, stubs)


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that lose on a unique key: keywords on normalized name, paper-author pairs."""
    works = loaded_children(spark, tables_dir)["works"]
    kw = projections.explode_keywords(works, keep=("seq", "first_seq"))
    auth = projections.explode_authorships(works)
    return q.check_unique_keys(kw, auth, merge_keywords(spark, tables_dir))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign keys of the loaded core rows without a parent row; empty after a good load."""
    papers = merge_papers(spark, tables_dir)
    journals = merge_journal_stubs(spark, tables_dir)
    authors = merge_author_stubs(spark, tables_dir)
    keywords = merge_keywords(spark, tables_dir)
    pa = link_paper_authors(spark, tables_dir)
    pk = link_paper_keywords(spark, tables_dir)
    link_key = lambda other: F.concat_ws("|", "source_record_id", other)
    children = [
        ("papers", "journal_source_id", papers.withColumn("child_key", F.col("source_record_id")), "child_key", journals, "venue_id"),
        ("paper_authors", "source_record_id", pa.withColumn("child_key", link_key("author_id")), "child_key", papers, "source_record_id"),
        ("paper_authors", "author_id", pa.withColumn("child_key", link_key("author_id")), "child_key", authors, "author_id"),
        ("paper_keywords", "source_record_id", pk.withColumn("child_key", link_key("keyword_id")), "child_key", papers, "source_record_id"),
        ("paper_keywords", "keyword_id", pk.withColumn("child_key", link_key("keyword_id")), "child_key", keywords, "keyword_id"),
    ]
    return q.check_references(children)

