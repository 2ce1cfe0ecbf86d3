"""Landed author and venue detail fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail import schemas
from papertrail.functions import non_empty, short_id
from papertrail.functions.json import is_json_object
from papertrail.sources.landing import spread

DETAIL_SCHEMAS = {"author": schemas.AUTHOR_DETAIL, "venue": schemas.VENUE_DETAIL}


def parse_fetches(fetches: DataFrame, entity: str) -> DataFrame:
    """Add ``record_id`` (short requested ID), ``d`` (parsed body), ``parse_ok``
    (the body is a JSON object) and ``entity_id`` (short ``id`` of the body)."""
    if entity not in DETAIL_SCHEMAS:
        raise ValueError(f"unknown entity kind {entity!r}; expected one of {sorted(DETAIL_SCHEMAS)}")
    p = spread(fetches).withColumn("record_id", short_id(F.col("requested_id"))).withColumn(
        "d", F.from_json("body", DETAIL_SCHEMAS[entity], schemas.CORRUPT)
    )
    p = p.withColumn("parse_ok", is_json_object(F.col("body"), F.col("d")))
    return p.withColumn("entity_id", F.when(F.col("parse_ok"), short_id(F.col("d.id"))))


def scan_entity_fetches(fetches: DataFrame, entity: str) -> DataFrame:
    """One row per fetch: requested ID, status, whether the body reads, and the ID it names."""
    p = parse_fetches(fetches, entity)
    return p.select(
        "fetch_id",
        F.col("record_id").alias("requested_id"),
        "http_status",
        "landed_at",
        F.col("parse_ok"),
        F.col("entity_id").alias(f"{entity}_id"),
    )


def is_good(entity: str):
    """A usable detail: status 200, readable, a non-empty ``id`` (venues also a name)."""
    cond = (F.col("http_status") == 200) & F.col("parse_ok") & F.col("entity_id").isNotNull()
    if entity == "venue":
        cond = cond & non_empty(F.col("d.display_name"))
    return cond


def latest_fetch(fetches: DataFrame, entity: str, where=None) -> DataFrame:
    """Per requested ID, the latest fetch by ``(landed_at, fetch_id)`` that passes ``where``."""
    p = parse_fetches(fetches, entity)
    if where is not None:
        p = p.filter(where)
    cols = [c for c in p.columns if c != "record_id"]
    return (
        p.groupBy("record_id")
        .agg(F.max_by(F.struct(*cols), F.struct("landed_at", "fetch_id")).alias("x"))
        .select("record_id", "x.*")
    )


def latest_readable(fetches: DataFrame, entity: str) -> DataFrame:
    """Per requested ID, the latest status-200 fetch whose body parses."""
    return latest_fetch(fetches, entity, (F.col("http_status") == 200) & F.col("parse_ok"))
