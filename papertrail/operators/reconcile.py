"""Matching registry answers to papers and scoring their agreement.

* :func:`latest_paper_per_doi` keeps, per stored DOI, the most recently loaded
  paper (a ``max_by`` reduced map-side, so a DOI shared by many works is cheap);
* :func:`compare` lists the fields that differ and scores the agreement;
* :func:`classify` turns the latest agency and work answers of a DOI into the
  follow-up outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.functions import non_empty, title_key

# Confidence lost per disagreeing field.
PENALTY = {"doi": 0.50, "title": 0.25, "year": 0.15}
FINAL = ("matched", "not_crossref", "not_found")


def latest_paper_per_doi(papers: DataFrame) -> DataFrame:
    """``stored_doi -> source_record_id`` of the paper with the greatest ``seq``;
    NULL and '' DOIs never match."""
    keyed = papers.filter(non_empty(F.col("stored_doi")))
    return keyed.groupBy("stored_doi").agg(
        F.max_by("source_record_id", F.struct("seq", "source_record_id")).alias("source_record_id")
    )


def compare(p_doi: Column, p_title: Column, p_year: Column, r_doi: Column, r_title: Column, r_year: Column) -> tuple[Column, Column, Column]:
    """``(issues, confidence, match_status)`` of one paper against one registry answer.

    A field is compared only when both sides are non-empty and non-zero; titles
    compare on their a-z0-9 key, so a title without such characters is not compared.
    """
    def clean(c):
        return F.lower(F.trim(c))

    doi_off = non_empty(clean(p_doi)) & non_empty(clean(r_doi)) & (clean(p_doi) != clean(r_doi))
    pk, rk = title_key(p_title), title_key(r_title)
    title_off = non_empty(pk) & non_empty(rk) & (pk != rk)
    year_off = (
        p_year.isNotNull() & r_year.isNotNull() & (p_year != 0) & (r_year != 0) & (p_year.cast("int") != r_year.cast("int"))
    )
    flags = [("doi", doi_off), ("title", title_off), ("year", year_off)]
    issues = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in flags]))
    score = F.lit(1).cast("decimal(5,4)")
    for n, c in flags:
        score = score - F.when(F.coalesce(c, F.lit(False)), F.lit(PENALTY[n]).cast("decimal(5,4)")).otherwise(F.lit(0).cast("decimal(5,4)"))
    confidence = F.greatest(score, F.lit(0).cast("decimal(5,4)")).cast("decimal(5,4)")
    status = F.when(F.size(issues) > 0, F.lit("conflict")).otherwise(F.lit("matched"))
    return issues, confidence, status


def classify(agency: Column, work: Column, skip_agency_check: bool = False, readable: bool = False) -> Column:
    """Follow-up outcome from the latest agency and work answers (structs with
    ``http_status``, ``parse_ok`` and ``agency``; NULL when absent):
    ``not_crossref``, ``not_found``, ``error`` or ``fetched``. With ``readable``, a
    work answer whose body can't be read is an ``error``."""
    a_status, w_status = agency["http_status"], work["http_status"]
    a_id = agency["agency"]
    if skip_agency_check:
        a_status = F.lit(None).cast("int")
        a_id = F.lit(None).cast("string")
    other_agency = (a_status == 200) & non_empty(a_id) & (a_id != "crossref")
    return (
        F.when(F.coalesce(other_agency, F.lit(False)), F.lit("not_crossref"))
        .when(F.coalesce(a_status == 404, F.lit(False)) | F.coalesce(w_status == 404, F.lit(False)), F.lit("not_found"))
        .when(a_status.isNotNull() & ~a_status.isin(200, 404), F.lit("error"))
        .when(w_status.isNull() | (w_status != 200), F.lit("error"))
        .when(F.lit(readable) & ~F.coalesce(work["parse_ok"], F.lit(False)), F.lit("error"))
        .otherwise(F.lit("fetched"))
    )
