"""The two DOI forms: the one stored on a paper and the one used to look it up."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertrail.functions.ids import py_strip

RESOLVER = "https://doi.org/"


def stored_doi(c: Column) -> Column:
    """Remove every ``https://doi.org/`` (case-sensitive), then lower-case and strip."""
    return py_strip(F.lower(F.replace(c, F.lit(RESOLVER), F.lit(""))))


def lookup_doi(c: Column) -> Column:
    """Strip and lower-case, drop the prefixes ``https://doi.org/``, ``http://doi.org/``
    and ``doi:`` in that order, strip again, drop trailing slashes; '' gives NULL."""
    v = F.lower(py_strip(c))
    v = F.regexp_replace(v, r"^(https://doi\.org/)?(http://doi\.org/)?(doi:)?", "")
    v = F.regexp_replace(py_strip(v), "/+$", "")
    return F.when(v != F.lit(""), v)


def record_url(url: Column, doi: Column) -> Column:
    """The registry record URL: the response's own URL, else the resolver URL of the DOI."""
    return F.when(url.isNotNull() & (url != F.lit("")), url).otherwise(F.concat(F.lit(RESOLVER), doi))
