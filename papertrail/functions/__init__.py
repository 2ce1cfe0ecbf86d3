"""Column expressions shared by every job (IDs, DOIs, text, dates, JSON)."""

from papertrail.functions.ids import short_id, short_id_list, non_empty, empty_to_null, py_strip
from papertrail.functions.dois import stored_doi, lookup_doi, record_url
from papertrail.functions.text import (
    abstract_tokens,
    abstract_text,
    page_range,
    normalized_title,
    title_key,
    normalized_name,
    type_code,
    type_label,
    utf16_length,
    contributor_names,
)
from papertrail.functions.dates import partial_date_year, partial_date
from papertrail.functions.json import fingerprint, json_text, normalized_json_text
from papertrail.functions.keys import surrogate_key, wall_time

__all__ = [
    "short_id", "short_id_list", "non_empty", "empty_to_null", "py_strip",
    "stored_doi", "lookup_doi", "record_url",
    "abstract_tokens", "abstract_text", "page_range", "normalized_title", "title_key",
    "normalized_name", "type_code", "type_label", "utf16_length", "contributor_names",
    "partial_date_year", "partial_date", "fingerprint", "json_text", "normalized_json_text",
    "surrogate_key", "wall_time",
]
