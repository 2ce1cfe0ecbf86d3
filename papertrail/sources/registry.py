"""Landed DOI-registry exchanges: agency and work answers keyed by the requested DOI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail import schemas
from papertrail.functions import lookup_doi, py_strip
from papertrail.functions.json import is_json_object
from papertrail.sources.landing import spread


def parse_registry(responses: DataFrame) -> DataFrame:
    """Add ``lookup_doi``, ``r`` (the parsed body) and ``parse_ok``."""
    parsed = spread(responses).withColumn("lookup_doi", lookup_doi(F.col("requested_doi"))).withColumn(
        "r", F.from_json("body", schemas.REGISTRY, schemas.CORRUPT)
    )
    return parsed.withColumn("parse_ok", is_json_object(F.col("body"), F.col("r")))


def scan_registry_responses(responses: DataFrame) -> DataFrame:
    """One row per landed response with the lookup DOI, the agency named by an
    agency answer and the DOI returned by a work answer."""
    p = parse_registry(responses)
    agency = F.when((F.col("kind") == "agency") & F.col("parse_ok"), F.lower(py_strip(F.col("r.message.agency.id"))))
    doi = F.when((F.col("kind") == "work") & F.col("parse_ok"), F.lower(py_strip(F.col("r.message.DOI"))))
    return p.select(
        "response_id", "lookup_doi", "kind", "http_status", "fetched_at",
        agency.alias("agency"), doi.alias("response_doi"),
    )


def readable_work_responses(responses: DataFrame) -> DataFrame:
    """Parsed work answers with status 200 and a readable body."""
    return parse_registry(responses).filter((F.col("kind") == "work") & (F.col("http_status") == 200) & F.col("parse_ok"))
