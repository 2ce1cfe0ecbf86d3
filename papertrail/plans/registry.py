"""Jobs over landed DOI-registry exchanges: scans, summaries, the follow-up of
unchecked papers, its verdicts, mappings and re-checks.

The follow-up selects papers with a DOI, classifies the landed agency and work
answers of their lookup DOI, and compares each fetched answer with the most
recently loaded paper that stores that DOI. Every step is a join on a DOI key;
per-key choices are ``max_by`` reductions.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions import lookup_doi, non_empty, partial_date, partial_date_year, py_strip, record_url, wall_time
from papertrail.functions import contributor_names as contributor_list
from papertrail.operators import projections
from papertrail.operators import reconcile as RC
from papertrail.operators.ranking import top_ranked
from papertrail.plans.common import DEFAULT_RUN_TS, current_works, landed, papers_for_matching
from papertrail.sources import registry as R

REGISTRY_SOURCE = "Crossref"


def _responses(spark, tables_dir):
    return landed(spark, tables_dir, "registry_responses")


def scan_registry_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed registry exchange keyed by the lookup DOI."""
    return R.scan_registry_responses(_responses(spark, tables_dir))


def project_registry_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of each readable registry work answer."""
    return projections.project_registry_summaries(R.readable_work_responses(_responses(spark, tables_dir))).select(
        "response_id", "doi", "title", "publication_year", "publication_date", "contributors", "license_urls",
        "link_urls", "reference_count", "container_title",
    )


def resolve_partial_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and date of each readable registry work answer from its partial date parts."""
    parts = projections.registry_date_parts(F.col("r"))
    return R.readable_work_responses(_responses(spark, tables_dir)).select(
        "response_id", partial_date_year(parts).alias("year"), partial_date(parts).alias("pub_date")
    )


def contributor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered contributor names of each readable registry work answer."""
    return R.readable_work_responses(_responses(spark, tables_dir)).select(
        "response_id", contributor_list(F.col("r.message.author")).alias("names")
    )


def registry_side(responses: DataFrame) -> DataFrame:
    """Readable work answers with a DOI: the fields the comparison reads."""
    r = F.col("r")
    parts = projections.registry_date_parts(r)
    return R.readable_work_responses(responses).select(
        "response_id",
        "fetched_at",
        F.lower(py_strip(r["message"]["DOI"])).alias("response_doi"),
        projections.registry_title(r).alias("r_title"),
        partial_date_year(parts).alias("r_year"),
        r["message"]["URL"].alias("r_url"),
    ).filter(non_empty(F.col("response_doi")))


def match_by_doi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each readable registry work answer, the most recently loaded paper
    storing that DOI, or NULL (which fails the record)."""
    papers = papers_for_matching(current_works(spark, tables_dir))
    latest = RC.latest_paper_per_doi(papers).withColumnRenamed("stored_doi", "response_doi")
    side = registry_side(_responses(spark, tables_dir))
    return side.join(latest, "response_doi", "left").select("response_id", "response_doi", "source_record_id")


def reconcile_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matched registry answer compared with its paper on DOI, title and year."""
    papers = papers_for_matching(current_works(spark, tables_dir))
    latest = RC.latest_paper_per_doi(papers).withColumnRenamed("stored_doi", "response_doi")
    side = registry_side(_responses(spark, tables_dir))
    pairs = side.join(latest, "response_doi").join(
        papers.select("source_record_id", "stored_doi", "title", "publication_year"), "source_record_id"
    )
    issues, confidence, status = RC.compare(
        F.col("stored_doi"), F.col("title"), F.col("publication_year"), F.col("response_doi"), F.col("r_title"), F.col("r_year")
    )
    return pairs.select(
        "response_id", "source_record_id", issues.alias("issues"), confidence.alias("confidence"), status.alias("match_status")
    )


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per lookup DOI, the latest agency and work answer by ``(fetched_at, response_id)``."""
    p = R.parse_registry(responses).filter(F.col("lookup_doi").isNotNull())
    row = F.struct(
        "response_id", "http_status", "parse_ok",
        F.lower(py_strip(F.col("r.message.agency.id"))).alias("agency"),
        F.col("r.message.URL").alias("url"),
    )
    order = F.struct("fetched_at", "response_id")
    is_a, is_w = F.col("kind") == "agency", F.col("kind") == "work"
    return p.groupBy("lookup_doi").agg(
        F.max_by(F.when(is_a, row), F.when(is_a, order)).alias("agency_row"),
        F.max_by(F.when(is_w, row), F.when(is_w, order)).alias("work_row"),
    )


def stage2_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers loaded by a processing run (their paper stage committed)."""
    from papertrail.plans.catalog import loaded_papers

    return papers_for_matching(loaded_papers(spark, tables_dir))


def followup_verdicts(
    papers: DataFrame, responses: DataFrame, skip_agency_check: bool = False, candidates: DataFrame | None = None
) -> DataFrame:
    """One verdict per candidate paper with a lookup DOI: ``matched``,
    ``conflict``, ``not_crossref``, ``not_found`` or ``error``.

    A fetched answer is compared with the most recent paper storing its DOI; a
    candidate that is not that paper (an older paper sharing the DOI, or a DOI
    form no answer matches) gets no verdict. ``candidates`` are those of the
    ``papers`` to check, all if None.
    """
    cands = (papers if candidates is None else candidates).filter(non_empty(F.col("stored_doi")) & F.col("lookup_doi").isNotNull())
    answers = latest_answers(responses)
    c = cands.join(answers, "lookup_doi", "left").withColumn(
        "outcome", RC.classify(F.col("agency_row"), F.col("work_row"), skip_agency_check, readable=True)
    )
    failed = c.filter(F.col("outcome") != "fetched").select(
        "source_record_id", "lookup_doi", F.col("outcome").alias("match_status"),
        F.lit(0).cast("decimal(5,4)").alias("confidence"), F.array().cast("array<string>").alias("issues"),
    )
    side = registry_side(responses)
    fetched = c.filter(F.col("outcome") == "fetched").join(
        side.select(F.col("response_id").alias("_rid"), "response_doi", "r_title", "r_year"),
        F.col("work_row.response_id") == F.col("_rid"),
    )
    latest = RC.latest_paper_per_doi(papers).select(
        F.col("stored_doi").alias("response_doi"), F.col("source_record_id").alias("_matched")
    )
    pairs = fetched.join(latest, "response_doi").filter(F.col("_matched") == F.col("source_record_id"))
    issues, confidence, status = RC.compare(
        F.col("stored_doi"), F.col("title"), F.col("publication_year"), F.col("response_doi"), F.col("r_title"), F.col("r_year")
    )
    compared = pairs.select(
        "source_record_id", "lookup_doi", status.alias("match_status"), confidence.alias("confidence"), issues.alias("issues")
    )
    return failed.unionByName(compared)


def registry_followup(spark: SparkSession, tables_dir: str, skip_agency_check: bool = False) -> DataFrame:
    """Verdicts of checking every loaded paper with a DOI against the landed registry answers."""
    return followup_verdicts(stage2_papers(spark, tables_dir), _responses(spark, tables_dir), skip_agency_check)


def registry_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers the registry agrees or disagrees with, on which fields and how confidently."""
    return registry_followup(spark, tables_dir).filter(F.col("match_status").isin("matched", "conflict"))


def followup_candidates(
    spark: SparkSession, tables_dir: str, limit: int | None = None, include_checked: bool = False
) -> DataFrame:
    """The ``limit`` most recent papers with a non-blank DOI and no final verdict
    (all when None), newest first."""
    papers = papers_for_matching(current_works(spark, tables_dir)).filter(non_empty(F.col("stored_doi")))
    if not include_checked:
        final = registry_followup(spark, tables_dir).filter(F.col("match_status").isin(*RC.FINAL))
        papers = papers.join(final.select("source_record_id"), "source_record_id", "left_anti")
    ranked = top_ranked(papers, [F.col("seq").desc(), F.col("source_record_id")], limit)
    return ranked.select("source_record_id", "stored_doi", "rank")


def classify_registry_outcomes(spark: SparkSession, tables_dir: str, skip_agency_check: bool = False) -> DataFrame:
    """Each follow-up candidate labelled fetched, not_crossref, not_found or error
    from the latest landed answers for its lookup DOI."""
    cands = followup_candidates(spark, tables_dir).withColumn("lookup_doi", lookup_doi(F.col("stored_doi")))
    cands = cands.filter(F.col("lookup_doi").isNotNull())
    answers = latest_answers(_responses(spark, tables_dir))
    return cands.join(answers, "lookup_doi", "left").select(
        "source_record_id", "lookup_doi", RC.classify(F.col("agency_row"), F.col("work_row"), skip_agency_check).alias("outcome")
    )


def merge_source_checks(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The check table after the follow-up: the latest verdict per paper and DOI,
    first checked in this run and not yet updated."""
    v = registry_followup(spark, tables_dir)
    return v.select(
        "source_record_id", "lookup_doi", "match_status", F.lit("doi").alias("match_method"), "confidence",
        wall_time(run_ts or DEFAULT_RUN_TS).alias("checked_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


def merge_registry_mappings(spark: SparkSession, tables_dir: str, add_mapping: bool = True) -> DataFrame:
    """Opt-in DOI-to-paper mappings of matched verdicts; the first matched paper keeps the DOI."""
    responses = _responses(spark, tables_dir)
    papers = stage2_papers(spark, tables_dir)
    v = followup_verdicts(papers, responses).filter(F.col("match_status") == "matched")
    if not add_mapping:
        v = v.filter(F.lit(False))
    v = v.join(papers.select("source_record_id", "seq"), "source_record_id")
    m = v.groupBy("lookup_doi").agg(F.max_by("source_record_id", F.struct("seq", "source_record_id")).alias("source_record_id"))
    answers = latest_answers(responses).select("lookup_doi", F.col("work_row.url").alias("_url"))
    return m.join(answers, "lookup_doi", "left").select(
        "lookup_doi", "source_record_id", record_url(F.col("_url"), F.col("lookup_doi")).alias("record_url")
    )


def duplicate_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External IDs mapped more than once among paper mappings of either source; should be empty."""
    from papertrail.plans.catalog import merge_papers

    works = merge_papers(spark, tables_dir).select("source_record_id")
    dois = merge_registry_mappings(spark, tables_dir).select(F.col("lookup_doi").alias("source_record_id"))
    return works.unionByName(dois).groupBy("source_record_id").agg(F.count(F.lit(1)).alias("mappings")).filter(
        F.col("mappings") > 1
    )
