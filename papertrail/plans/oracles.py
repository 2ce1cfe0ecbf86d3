"""Reference SQL for DuckDB stating what some queries return.

Each statement reads the landed tables registered as views under their own
names and returns the same columns as the query of that name. The tests run
both and compare; the SQL is a second, independent statement of the rule.
"""

# Readable current works: the last sighting by (landed_at, page_id, position)
# of every result element with an ID, over pages with status 200 and a JSON body.
CURRENT_WORKS = """
WITH pages AS (
    SELECT DISTINCT ON (page_id) page_id, landed_at, body FROM work_pages
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), docs AS (
    SELECT page_id, landed_at, unnest(l) AS doc, generate_subscripts(l, 1) - 1 AS position
    FROM (SELECT page_id, landed_at, json_extract(body, '$.results[*]') AS l FROM pages)
), ided AS (
    SELECT *, nullif(regexp_extract(rtrim(json_extract_string(doc, '$.id'), '/'), '[^/]*$'), '') AS source_record_id
    FROM docs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_record_id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
    FROM ided WHERE source_record_id IS NOT NULL
)
SELECT source_record_id, doc FROM ranked WHERE rn = 1
"""

RECENT_JOB_RUNS = """
SELECT job_run_id, job_name, job_type, status, started_at, finished_at, records_in, records_out, records_failed,
       error_message
FROM job_ledger ORDER BY started_at DESC, job_run_id DESC LIMIT 20
"""

WATERMARK_REPORT = """
SELECT scope_type, scope_value, last_started_at, last_success_at, last_cursor, last_from_updated_date,
       last_to_updated_date, greatest(last_started_at, last_success_at) AS updated
FROM crawl_state
"""

JOB_RUN_TOTALS = """
WITH r AS (
    SELECT job_run_id, job_type, status, coalesce(records_in, 0) AS i, coalesce(records_failed, 0) AS f
    FROM job_ledger WHERE finished_at IS NOT NULL
), d AS (
    SELECT *, CASE
        WHEN job_type = 'process' THEN CASE WHEN i = 0 THEN 'skipped' WHEN f > 0 THEN 'failed' ELSE 'success' END
        WHEN job_type IN ('enrich', 'reprocess') THEN CASE WHEN i = 0 THEN 'skipped' ELSE 'success' END
        WHEN job_type = 'followup' THEN 'success'
        WHEN job_type = 'ingest' THEN CASE WHEN f > 0 THEN 'failed' ELSE 'success' END
    END AS derived_status FROM r
)
SELECT job_run_id, derived_status, CAST(CASE WHEN job_type = 'reprocess' THEN 0 ELSE f END AS INTEGER)
       AS records_failed_reported, coalesce(derived_status = status, false) AS agrees
FROM d
"""


def _detail_scan(table: str, id_col: str) -> str:
    return f"""
SELECT fetch_id,
       nullif(regexp_extract(rtrim(requested_id, '/'), '[^/]*$'), '') AS requested_id,
       http_status, landed_at,
       coalesce(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS parse_ok,
       CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
            THEN nullif(regexp_extract(rtrim(json_extract_string(body, '$.id'), '/'), '[^/]*$'), '') END AS {id_col}
FROM {table}
"""


SCAN_AUTHOR_DETAILS = _detail_scan("author_fetches", "author_id")
SCAN_VENUE_DETAILS = _detail_scan("venue_fetches", "venue_id")

SCAN_REGISTRY_RESPONSES = """
WITH p AS (
    SELECT *, coalesce(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok,
           nullif(rtrim(trim(regexp_replace(lower(trim(requested_doi)),
                  '^(https://doi\\.org/)?(http://doi\\.org/)?(doi:)?', '')), '/'), '') AS lookup_doi
    FROM registry_responses
)
SELECT response_id, lookup_doi, kind, http_status, fetched_at,
       CASE WHEN kind = 'agency' AND ok THEN lower(trim(json_extract_string(body, '$.message.agency.id'))) END AS agency,
       CASE WHEN kind = 'work' AND ok THEN lower(trim(json_extract_string(body, '$.message.DOI'))) END AS response_doi
FROM p
"""

FORMAT_PAGE_RANGES = f"""
WITH cur AS ({CURRENT_WORKS}), b AS (
    SELECT source_record_id, json_extract_string(doc, '$.biblio.first_page') AS f,
           json_extract_string(doc, '$.biblio.last_page') AS l FROM cur
)
SELECT source_record_id, CASE
    WHEN coalesce(f, '') <> '' AND coalesce(l, '') <> '' THEN f || '-' || l
    WHEN coalesce(f, '') <> '' THEN f
    WHEN coalesce(l, '') <> '' THEN l
END AS page FROM b
"""

SPLIT_ISSNS = f"""
WITH cur AS ({CURRENT_WORKS})
SELECT source_record_id,
       json_extract_string(doc, '$.primary_location.source.issn[0]') AS issn_print,
       json_extract_string(doc, '$.primary_location.source.issn[1]') AS issn_electronic
FROM cur
WHERE nullif(regexp_extract(rtrim(json_extract_string(doc, '$.primary_location.source.id'), '/'), '[^/]*$'), '')
      IS NOT NULL
"""

NORMALIZE_DOIS = f"""
WITH cur AS ({CURRENT_WORKS}), d AS (SELECT source_record_id, json_extract_string(doc, '$.doi') AS raw_doi FROM cur)
SELECT source_record_id, raw_doi,
       trim(lower(replace(raw_doi, 'https://doi.org/', ''))) AS stored_doi,
       nullif(rtrim(trim(regexp_replace(lower(trim(raw_doi)), '^(https://doi\\.org/)?(http://doi\\.org/)?(doi:)?', '')), '/'), '')
           AS lookup_doi
FROM d
"""

EXPLODE_KEYWORDS = f"""
WITH cur AS ({CURRENT_WORKS}), l AS (
    SELECT source_record_id, json_extract(doc, '$.keywords[*]') AS ks FROM cur
), k AS (
    SELECT source_record_id, unnest(ks) AS kw, generate_subscripts(ks, 1) - 1 AS position FROM l
), ided AS (
    SELECT *, nullif(regexp_extract(rtrim(json_extract_string(kw, '$.id'), '/'), '[^/]*$'), '') AS keyword_id FROM k
)
SELECT source_record_id, CAST(position AS INTEGER) AS position, keyword_id,
       json_extract_string(kw, '$.display_name') AS keyword_name,
       lower(trim(json_extract_string(kw, '$.display_name'))) AS normalized_name,
       CAST(json_extract(kw, '$.score') AS DOUBLE) AS score
FROM ided WHERE keyword_id IS NOT NULL
"""

EXPLODE_AUTHORSHIPS = f"""
WITH cur AS ({CURRENT_WORKS}), l AS (
    SELECT source_record_id, json_extract(doc, '$.authorships[*]') AS xs FROM cur
), a AS (
    SELECT source_record_id, unnest(xs) AS x, generate_subscripts(xs, 1) AS author_order FROM l
), ided AS (
    SELECT *, nullif(regexp_extract(rtrim(json_extract_string(x, '$.author.id'), '/'), '[^/]*$'), '') AS author_id FROM a
)
SELECT source_record_id, CAST(author_order AS INTEGER) AS author_order, author_id,
       json_extract_string(x, '$.author_position') AS author_position,
       json_extract_string(x, '$.raw_author_name') AS raw_author_name,
       CAST(json_extract(x, '$.is_corresponding') AS BOOLEAN) AS is_corresponding,
       json_extract_string(x, '$.author.display_name') AS display_name,
       json_extract_string(x, '$.author.orcid') AS orcid
FROM ided WHERE author_id IS NOT NULL
"""

ORACLE_SQL = {
    "scan_author_details": SCAN_AUTHOR_DETAILS,
    "scan_venue_details": SCAN_VENUE_DETAILS,
    "scan_registry_responses": SCAN_REGISTRY_RESPONSES,
    "format_page_ranges": FORMAT_PAGE_RANGES,
    "split_issns": SPLIT_ISSNS,
    "normalize_dois": NORMALIZE_DOIS,
    "explode_keywords": EXPLODE_KEYWORDS,
    "explode_authorships": EXPLODE_AUTHORSHIPS,
}
