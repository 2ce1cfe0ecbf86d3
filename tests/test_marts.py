"""Reports over loaded works, on made-up landings and against their sums."""

import random

from pyspark.sql import functions as F
from tests.builders import at, page_body, rows, work
from papertrail.plans import catalog, marts


def ref(*ids):
    return [f"https://ids.example.org/{i}" for i in ids]


def test_duplicates_join_through_papers_without_a_doi(spark, landing):
    doi = lambda w, d, title="Same, title!", year=2020: work(w, title=title, doi=d, year=year, keywords=[])
    lp = landing.pages([(1, "x", at(0), 200, page_body([
        doi("W1", "10.1/a"), doi("W2", "https://doi.org/10.1/A/", "Other"), doi("W3", None, "same   TITLE"), doi("W4", "10.1/b"),
        doi("W5", "10.1/c", "Shared"), doi("W6", "10.1/d", "Shared"), doi("W7", None, year=2021), doi("W8", None, "論文"), doi("W9", "", "論文"),
    ]))]).empty_rest()
    assert rows(marts.merge_duplicate_papers(spark, lp.root), "source_record_id", "canonical_id", "group_size") == [
        *[(w, "W4", 4) for w in ("W1", "W2", "W3", "W4")], *[(f"W{i}", f"W{i}", 1) for i in range(5, 10)],
    ]


def test_citations_topics_and_journals(spark, landing):
    node = lambda i, name: {"id": i and f"https://ids.example.org/{i}", "display_name": name}
    topic = lambda i, field, name="T": {**node(i, name), "score": 0.5, "subfield": node(None, None), "field": node(field, "F"), "domain": node("D1", name)}
    in_journal = lambda s: {"source": {"id": f"https://ids.example.org/{s}", "display_name": "J"}}
    plain = {"keywords": [], "cited_by_count": 5}
    works = [
        work("W1", referenced_works=ref("W2", "W2/", "W1", "X9"), topics=[topic("T1", "F1"), topic("T2", "F1", "New")], **plain),
        work("W2", referenced_works=ref("X9"), topics=[topic("T1", "F2", "Renamed")], **plain),
        work("W3", year=2022, referenced_works=[], topics=[], open_access={"is_oa": None}, **plain),
        work("W4", year=2021, primary_location=in_journal("S2"), referenced_works=ref("W1"), topics=[], authorships=[], **plain),
        work("W5", year=2022, primary_location=in_journal("S2"), referenced_works=[], topics=[], keywords=[], cited_by_count=None),
    ]
    lp = landing.pages([(1, "x", at(0), 200, page_body(works))]).empty_rest()
    assert rows(marts.citation_network(spark, lp.root), "work_id", "is_loaded", "cited_by_papers", "references_made", "references_loaded") == [
        ("W1", True, 1, 2, 1), ("W2", True, 1, 1, 0), ("W3", True, 0, 0, 0), ("W4", True, 0, 1, 1), ("W5", True, 0, 0, 0), ("X9", False, 2, None, None),
    ]
    assert rows(marts.topic_trends(spark, lp.root), "level", "node_id", "publication_year", "papers", "citations", "year_share") == [
        ("domain", "D1", 2020, 2, 10, 1.0), ("field", "F1", 2020, 1, 5, 0.5), ("field", "F2", 2020, 1, 5, 0.5),
        ("topic", "T1", 2020, 2, 10, 1.0), ("topic", "T2", 2020, 1, 5, 0.5),
    ]
    report = marts.journal_yearly_report(spark, lp.root)
    assert rows(report, "venue_id", "publication_year", "papers", "citations", "open_access_papers", "authors", "papers_change") == [
        ("S1", 2020, 2, 10, 2, 1, 2), ("S1", 2022, 1, 5, 0, 1, 1), ("S2", 2021, 1, 5, 1, 0, 1), ("S2", 2022, 1, 0, 1, 1, 0),
    ]


def test_sources_keep_their_first_row(spark, landing):
    lp = landing.pages([(1, "x", at(0), 200, page_body([])), (1, "x", at(0), 200, page_body([])), (2, "x", at(1), 500, None)]).empty_rest()
    asked = [("Crossref", "https://other.example.org"), ("New", None), ("New", "https://late.example.org"), ("new", "https://n.example.org")]
    got = marts.register_sources(spark, lp.root, asked)
    assert rows(got, "source_name", "base_url", "landed_rows") == [
        ("Crossref", "https://api.crossref.org", 0), ("New", "", 0), ("OpenAlex", "https://api.openalex.org", 2), ("new", "https://n.example.org", 0),
    ]
    keys = rows(got, "source_name", "source_key")
    assert len({k for _, k in keys}) == 4 and keys == rows(marts.register_sources(spark, lp.root, asked * 2), "source_name", "source_key")


def test_sums_over_landed_tables_agree(spark, sf_small):
    network = marts.citation_network(spark, sf_small).agg(
        F.sum("cited_by_papers"), F.sum("references_made"), F.sum(F.when(F.col("is_loaded"), F.col("cited_by_papers"))), F.sum("references_loaded")
    ).first()
    assert network[0] == network[1] > 0 and network[2] == network[3]
    papers = catalog.merge_papers(spark, sf_small)
    dated = papers.filter("journal_source_id is not null and publication_year is not null").count()
    assert marts.journal_yearly_report(spark, sf_small).agg(F.sum("papers")).first()[0] == dated
    groups = marts.merge_duplicate_papers(spark, sf_small)
    assert groups.count() == papers.count()
    assert groups.filter("source_record_id = canonical_id").agg(F.sum("group_size")).first()[0] == papers.count()
