"""Small landed tables built by the tests. Every document here is made up for the tests."""

import datetime as dt
import json

T0 = dt.datetime(2024, 1, 1, 2, 0)

PAGE_SCHEMA = (
    "page_id bigint, scope_type string, scope_value string, page_no int, per_page int, cursor_in string, "
    "landed_at timestamp_ntz, http_status int, body string"
)
FETCH_SCHEMA = "fetch_id bigint, requested_id string, landed_at timestamp_ntz, http_status int, body string"
REGISTRY_SCHEMA = (
    "response_id bigint, requested_doi string, kind string, http_status int, body string, fetched_at timestamp_ntz"
)
CRAWL_SCHEMA = (
    "watermark_id bigint, scope_type string, scope_value string, last_started_at timestamp_ntz, "
    "last_success_at timestamp_ntz, last_cursor string, last_from_updated_date timestamp_ntz, "
    "last_to_updated_date timestamp_ntz, last_processed_record_id string"
)
LEDGER_SCHEMA = (
    "job_run_id bigint, job_name string, job_type string, status string, scope_value string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, records_in int, records_out int, records_failed int, error_message string"
)
SYNC_SCHEMA = "request_id bigint, requested_at timestamp_ntz, keywords string, per_page int, max_pages int"


def work(wid, title="A study of graphs", **kw):
    """A made-up work document."""
    doc = {
        "id": f"https://ids.example.org/{wid}",
        "doi": kw.pop("doi", f"https://doi.org/10.1/{wid.lower()}"),
        "title": title,
        "publication_year": kw.pop("year", 2020),
        "publication_date": "2020-05-01",
        "updated_date": "2024-01-01T00:00:00",
        "cited_by_count": 3,
        "referenced_works_count": 2,
        "is_retracted": False,
        "biblio": {"volume": "1", "issue": "2", "first_page": "10", "last_page": "12"},
        "open_access": {"is_oa": True},
        "referenced_works": ["https://ids.example.org/W9", "https://ids.example.org/W8/"],
        "primary_location": {"source": {"id": "https://ids.example.org/S1", "display_name": "Journal One", "type": " Journal ",
                                        "issn": ["1111-1111", "2222-2222"], "issn_l": "1111-1111"}},
        "authorships": [
            {"author": {"id": "https://ids.example.org/A1", "display_name": "Ann"}, "author_position": "first",
             "raw_author_name": "Ann R.", "is_corresponding": True},
        ],
        "keywords": [{"id": "https://ids.example.org/keywords/graphs", "display_name": "Graphs", "score": 0.5}],
        "topics": [{"id": "https://ids.example.org/T1", "display_name": "Graph theory", "score": 0.9,
                    "subfield": {"id": "https://ids.example.org/SF1", "display_name": "Math"},
                    "field": {"id": "https://ids.example.org/F1", "display_name": "Science"},
                    "domain": {"id": "https://ids.example.org/D1", "display_name": "Physical"}}],
        "primary_topic": {"id": "https://ids.example.org/T1"},
        "abstract_inverted_index": {"graphs": [1], "study": [0]},
    }
    doc.update(kw)
    return doc


def page_body(works, next_cursor=None):
    return json.dumps({"meta": {"count": len(works), "per_page": 10, "next_cursor": next_cursor}, "results": works})


class Landing:
    """Writes landed tables for one test into a folder of its own."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root

    def write(self, name, rows, schema):
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{name}.parquet")
        return self

    def pages(self, pages):
        """``pages``: tuples (page_id, scope, landed_at, status, body)."""
        rows = [(pid, "keyword", scope, 1, 10, None, at, status, body) for pid, scope, at, status, body in pages]
        return self.write("work_pages", rows, PAGE_SCHEMA)

    def fetches(self, name, rows):
        return self.write(name, rows, FETCH_SCHEMA)

    def registry(self, rows):
        return self.write("registry_responses", rows, REGISTRY_SCHEMA)

    def crawl(self, rows):
        return self.write("crawl_state", rows, CRAWL_SCHEMA)

    def ledger(self, rows):
        return self.write("job_ledger", rows, LEDGER_SCHEMA)

    def sync(self, rows):
        return self.write("sync_requests", rows, SYNC_SCHEMA)

    def empty_rest(self):
        """Empty tables for every landed table not written yet."""
        import os

        for name, schema in (("author_fetches", FETCH_SCHEMA), ("venue_fetches", FETCH_SCHEMA),
                             ("registry_responses", REGISTRY_SCHEMA), ("crawl_state", CRAWL_SCHEMA),
                             ("job_ledger", LEDGER_SCHEMA), ("sync_requests", SYNC_SCHEMA)):
            if not os.path.exists(f"{self.root}/{name}.parquet"):
                self.write(name, [], schema)
        return self


def at(days=0, minutes=0):
    return T0 + dt.timedelta(days=days, minutes=minutes)


def rows(df, *cols, key=None):
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=key or (lambda t: tuple("" if v is None else str(v) for v in t)))
