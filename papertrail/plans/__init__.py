"""End-to-end jobs: ingest, process, enrich, registry follow-up and reprocess."""
