"""Inputs shared by the jobs: landed tables, current works and run parameters.

Every job takes ``(spark, tables_dir)``: the directory holding one Parquet
dataset per landed table. Jobs never read the clock; a run's time arrives as a
``run_ts`` argument (a UTC instant) and defaults to :data:`DEFAULT_RUN_TS`.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions import lookup_doi, stored_doi
from papertrail.sources import pages as P
from papertrail.sources.landing import read_landed

# The six keywords a sync covers when none are requested.
SEED_KEYWORDS = [
    "artificial intelligence",
    "machine learning",
    "deep learning",
    "computer vision",
    "natural language processing",
    "data mining",
]

# Default run instant: Monday 2026-01-05 02:00 in UTC+7, the weekly slot after
# the landed history ends.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 4, 19, 0, tzinfo=dt.timezone.utc)


def run_date(run_ts: dt.datetime | None) -> dt.date:
    """The UTC+7 calendar date of a run instant ("today" of a run)."""
    ts = run_ts or DEFAULT_RUN_TS
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts.astimezone(dt.timezone.utc) + dt.timedelta(hours=7)).date()


def landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_landed(spark, tables_dir, name)


def sightings(spark: SparkSession, tables_dir: str, fingerprint: bool = False) -> DataFrame:
    """Work sightings of every readable page (copies of a page kept, see
    :func:`papertrail.sources.pages.work_sightings`)."""
    return P.work_sightings(landed(spark, tables_dir, "work_pages"), with_fingerprint=fingerprint)


def current_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed row per work: its last sighting by ``seq``.

    Columns: ``source_record_id, seq, first_seq, first_primary_topic_id,
    payload, scope_value, landed_at, w`` (parsed document) and ``keys`` (its
    top-level keys).
    """
    return P.parse_works(P.current_works(sightings(spark, tables_dir)))


def papers_for_matching(works: DataFrame) -> DataFrame:
    """Papers as the registry check sees them: a work ID and a title that is
    neither NULL nor '', with the stored and lookup DOI forms and recency."""
    w = F.col("w")
    return works.filter(w["title"].isNotNull() & (w["title"] != "")).select(
        "source_record_id",
        "seq",
        stored_doi(w["doi"]).alias("stored_doi"),
        w["title"].alias("title"),
        w["publication_year"].alias("publication_year"),
    ).withColumn("lookup_doi", lookup_doi(F.col("stored_doi")))
