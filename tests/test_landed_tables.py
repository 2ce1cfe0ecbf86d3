"""Every query over the smallest landed scale: output columns, unique keys and plan shape."""

import pytest

from papertrail.plans import catalog, crawl, details, registry, works

# query -> (function, output columns, key columns)
QUERIES = {
    "scan_work_pages": (works.scan_work_pages, "page_id position scope_value landed_at next_cursor source_record_id payload", "page_id position"),
    "scan_author_details": (details.scan_author_details, "fetch_id requested_id http_status landed_at parse_ok author_id", "fetch_id"),
    "scan_venue_details": (details.scan_venue_details, "fetch_id requested_id http_status landed_at parse_ok venue_id", "fetch_id"),
    "scan_registry_responses": (registry.scan_registry_responses, "response_id lookup_doi kind http_status fetched_at agency response_doi", "response_id"),
    "search_works": (works.search_works, "source_record_id keyword", "source_record_id keyword"),
    "filter_updated_window": (works.filter_updated_window, "scope_value source_record_id updated_date", "scope_value source_record_id"),
    "validate_required": (works.validate_required, "kind record_key is_valid reason", "kind record_key"),
    "expand_keyword_scopes": (crawl.expand_keyword_scopes, "request_id position keyword", "request_id position"),
    "take_scope_budget": (crawl.take_scope_budget, "scope_value taken last_taken complete next_cursor", "scope_value"),
    "project_papers": (works.project_papers, "source_record_id doi title abstract publication_year publication_date cited_by_count reference_count volume issue page is_open_access is_retracted journal_source_id primary_topic_id referenced_works", "source_record_id"),
    "project_journal_stubs": (works.project_journal_stubs, "source_record_id venue_id journal_name type_code issn_l issn_print issn_electronic host_organization_name is_open_access is_in_doaj is_core", "source_record_id"),
    "explode_authorships": (works.explode_authorships, "source_record_id author_order author_id author_position raw_author_name is_corresponding display_name orcid", "source_record_id author_order"),
    "explode_author_stubs": (works.explode_author_stubs, "author_id display_name orcid raw_author_names works_seen", "author_id"),
    "explode_keywords": (works.explode_keywords, "source_record_id position keyword_id keyword_name normalized_name score", "source_record_id position"),
    "explode_topics": (works.explode_topics, "source_record_id position topic_id topic_name score subfield_id subfield_name field_id field_name domain_id domain_name", "source_record_id position"),
    "project_author_details": (details.project_author_details, "author_id display_name orcid works_count cited_by_count h_index i10_index two_year_mean_citedness raw_author_names source_updated_date", "author_id"),
    "project_journal_details": (details.project_journal_details, "venue_id journal_name type_code issn_print issn_electronic country_code works_count oa_works_count cited_by_count h_index i10_index two_year_mean_citedness first_publication_year last_publication_year is_open_access", "venue_id"),
    "project_registry_summaries": (registry.project_registry_summaries, "response_id doi title publication_year publication_date contributors license_urls link_urls reference_count container_title", "response_id"),
    "combine_journal_topics": (details.combine_journal_topics, "venue_id topic_id works_count topic_share topic_name", "venue_id topic_id"),
    "normalize_record_ids": (works.normalize_record_ids, "source_record_id raw_id reference_ids", "source_record_id"),
    "normalize_dois": (works.normalize_dois, "source_record_id raw_doi stored_doi lookup_doi", "source_record_id"),
    "reconstruct_abstracts": (works.reconstruct_abstracts, "source_record_id abstract n_words", "source_record_id"),
    "title_match_keys": (works.title_match_keys, "side record_key normalized match_key", "side record_key"),
    "resolve_partial_dates": (registry.resolve_partial_dates, "response_id year pub_date", "response_id"),
    "contributor_names": (registry.contributor_names, "response_id names", "response_id"),
    "normalize_names": (works.normalize_names, "kind raw normalized label", "kind raw"),
    "fingerprint_payloads": (works.fingerprint_payloads, "page_id position source_record_id fingerprint", "page_id position"),
    "encode_nested_columns": (works.encode_nested_columns, "source_record_id referenced_works_json related_works_json counts_by_year_json abstract_index_json is_retracted", "source_record_id"),
    "assign_keys_and_stamps": (works.assign_keys_and_stamps, "kind source_record_id surrogate_key created_at", "kind source_record_id"),
    "resolve_source_ids": (works.resolve_source_ids, "source_record_id is_new first_mapped_at", "source_record_id"),
    "lookup_entity_details": (details.lookup_entity_details, "kind record_id fetch_id found failed", "kind record_id"),
    "followup_candidates": (registry.followup_candidates, "source_record_id stored_doi rank", "source_record_id"),
    "match_by_doi": (registry.match_by_doi, "response_id response_doi source_record_id", "response_id"),
    "classify_registry_outcomes": (registry.classify_registry_outcomes, "source_record_id lookup_doi outcome", "source_record_id"),
    "reconcile_papers": (registry.reconcile_papers, "response_id source_record_id issues confidence match_status", "response_id"),
    "merge_journal_types": (catalog.merge_journal_types, "type_code display_name is_seed", "type_code"),
    "merge_journal_stubs": (catalog.merge_journal_stubs, "venue_id journal_name type_code issn_l issn_print issn_electronic host_organization_name is_open_access is_in_doaj is_core works_naming", "venue_id"),
    "merge_papers": (catalog.merge_papers, "source_record_id doi title publication_year cited_by_count page journal_source_id primary_topic_id load_order", "source_record_id"),
    "merge_author_stubs": (catalog.merge_author_stubs, "author_id display_name orcid raw_author_names works_linked", "author_id"),
    "merge_keywords": (catalog.merge_keywords, "keyword_id keyword_name normalized_name works_linked", "keyword_id"),
    "merge_author_details": (details.merge_author_details, "author_id display_name orcid h_index works_count cited_by_count", "author_id"),
    "merge_journal_details": (details.merge_journal_details, "venue_id journal_name type_code h_index works_count first_publication_year", "venue_id"),
    "link_paper_authors": (catalog.link_paper_authors, "source_record_id author_id author_order author_position raw_author_name is_corresponding", "source_record_id author_id"),
    "link_paper_keywords": (catalog.link_paper_keywords, "source_record_id keyword_id score", "source_record_id keyword_id"),
    "merge_journal_topics": (details.merge_journal_topics, "venue_id topic_id works_count topic_share", "venue_id topic_id"),
    "merge_source_checks": (registry.merge_source_checks, "source_record_id lookup_doi match_status match_method confidence checked_at updated_at", "source_record_id lookup_doi"),
    "merge_registry_mappings": (registry.merge_registry_mappings, "lookup_doi source_record_id record_url", "lookup_doi"),
    "author_refresh_queue": (details.author_refresh_queue, "author_id rank", "author_id"),
    "journal_refresh_queue": (details.journal_refresh_queue, "venue_id rank", "venue_id"),
    "core_table_counts": (catalog.core_table_counts, "table_name row_count", "table_name"),
    "duplicate_mappings": (registry.duplicate_mappings, "source_record_id mappings", "source_record_id"),
    "ingest_run_totals": (crawl.ingest_run_totals, "scope_value run_date records_fetched records_inserted records_failed status", "scope_value run_date"),
    "record_audit_log": (catalog.record_audit_log, "source_entity source_record_id log_level message error_detail", "source_record_id"),
    "check_row_constraints": (catalog.check_row_constraints, "table_name record_key rules", "table_name record_key"),
    "check_unique_keys": (catalog.check_unique_keys, "table_name key_value record_id", "table_name key_value record_id"),
    "check_references": (catalog.check_references, "child_table fk_column child_key missing_value", "child_table fk_column child_key"),
    "next_crawl_windows": (crawl.next_crawl_windows, "scope_value mode request_from request_to saved_last_to cursor", "scope_value"),
    "advance_watermarks": (crawl.advance_watermarks, "scope_value last_started_at last_success_at last_cursor last_from_updated_date last_to_updated_date last_processed_record_id", "scope_value"),
    "process_works": (catalog.process_works, "source_record_id processed_status failed_stage process_error", "source_record_id"),
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_columns_keys_and_plan(spark, sf_small, name):
    fn, columns, key = QUERIES[name]
    df = fn(spark, sf_small)
    assert df.columns == columns.split()
    keys = key.split()
    assert df.groupBy(*keys).count().filter("count > 1").count() == 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_checks_are_empty_after_a_load(spark, sf_small):
    assert catalog.check_references(spark, sf_small).count() == 0
    assert registry.duplicate_mappings(spark, sf_small).count() == 0
    counts = {r["table_name"]: r["row_count"] for r in catalog.core_table_counts(spark, sf_small).collect()}
    assert set(counts) == {"papers", "authors", "journals", "paper_authors"} and counts["papers"] > 0
