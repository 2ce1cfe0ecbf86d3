"""Crawl windows, budgets, scope lists, the ledger reports and detail documents on made-up rows."""

import datetime as dt
import json
from decimal import Decimal

from tests.builders import at, page_body, rows, work

from papertrail.plans import crawl, details

D = dt.date


def crawl_rows():
    t = dt.datetime
    return [
        (1, "keyword", "fresh", None, None, None, None, None, None),
        (2, "keyword", "again", t(2025, 1, 1), t(2025, 1, 1), None, None, t(2025, 3, 6), "W9"),
        (3, "keyword", "resumed", t(2025, 1, 1), None, "W2", None, None, None),
        (4, "keyword", "windowed", t(2025, 1, 1), None, "W2", t(2024, 5, 1), None, None),
        (5, "keyword", "blank cursor", None, None, "", None, t(2025, 2, 1), None),
    ]


def test_windows_follow_the_stored_bookmark(spark, landing):
    lp = landing.crawl(crawl_rows()).empty_rest()
    w = crawl.next_crawl_windows(spark, lp.root, today=D(2026, 1, 5), keywords=["fresh", "new one"])
    assert rows(w, "scope_value", "mode", "request_from", "request_to", "saved_last_to", "cursor") == [
        ("again", "incremental", D(2025, 3, 6), D(2026, 1, 5), D(2026, 1, 5), None),
        ("blank cursor", "incremental", D(2025, 2, 1), D(2026, 1, 5), D(2026, 1, 5), None),
        ("fresh", "initial", None, None, D(2026, 1, 5), None),
        ("new one", "initial", None, None, D(2026, 1, 5), None),
        ("resumed", "resume", None, None, D(2026, 1, 5), "W2"),
        ("windowed", "resume", D(2024, 5, 1), D(2026, 1, 5), D(2026, 1, 5), "W2"),
    ]


def budget_landing(landing):
    ws = [work(f"W{i}", title=f"graphs part {i}") for i in range(1, 6)]
    landing.pages([(1, "graphs", at(0), 200, page_body(ws))])
    return landing.crawl(
        [(1, "keyword", "graphs", None, None, "W1", None, None, "W0"), (2, "keyword", "absent", None, None, None, None, None, None)]
    ).empty_rest()


def test_budget_takes_after_the_cursor_and_marks_completion(spark, landing):
    lp = budget_landing(landing)
    two = crawl.take_scope_budget(spark, lp.root, per_page=2, max_pages=1)
    assert rows(two, "scope_value", "taken", "last_taken", "complete", "next_cursor") == [
        ("absent", 0, None, True, None), ("graphs", 2, "W3", False, "W3"),
    ]
    four = crawl.take_scope_budget(spark, lp.root, per_page=2, max_pages=2)
    assert rows(four, "scope_value", "taken", "complete") == [("absent", 0, True), ("graphs", 4, True)]
    unlimited = crawl.take_scope_budget(spark, lp.root, per_page=2, max_pages=None)
    assert rows(unlimited, "scope_value", "taken", "last_taken", "complete") == [
        ("absent", 0, None, True), ("graphs", 4, "W5", True)
    ]
    marks = crawl.advance_watermarks(spark, lp.root, today=D(2026, 1, 5), per_page=2, max_pages=1)
    m = {r["scope_value"]: r for r in marks.collect()}
    assert m["graphs"]["last_cursor"] == "W3" and m["graphs"]["last_processed_record_id"] == "W3"
    assert m["absent"]["last_cursor"] is None and m["absent"]["last_processed_record_id"] is None
    assert m["absent"]["last_to_updated_date"] == D(2026, 1, 5)


def test_scope_lists_split_strip_and_default(spark, landing):
    lp = landing.sync(
        [(1, at(0), " a , ,B,a ", 10, 1), (2, at(0), None, 10, 1), (3, at(0), " , ", 10, None), (4, at(0), "", 5, 0)]
    ).empty_rest()
    got = crawl.expand_keyword_scopes(spark, lp.root)
    by = {}
    for r in got.collect():
        by.setdefault(r["request_id"], []).append((r["position"], r["keyword"]))
    assert sorted(by[1]) == [(0, "a"), (1, "B"), (2, "a")]
    assert len(by[2]) == 6 and len(by[4]) == 6 and 3 not in by


def venue_doc(vid, topics, shares, name="Journal"):
    """A made-up venue detail document."""
    return json.dumps({"id": f"https://ids.example.org/{vid}", "display_name": name, "type": "journal",
                       "first_publication_year": 1990, "topics": topics, "topic_share": shares})


def test_topic_counts_and_shares_combine_per_topic(spark, landing):
    topics = [{"id": "T1", "display_name": "One", "count": 5}, {"id": "T2", "display_name": "Two", "count": 3}]
    shares = [{"id": "T2", "display_name": "Two", "value": 0.4}, {"id": "T3", "display_name": "Three", "value": 0.1}]
    lp = landing.fetches("venue_fetches", [(1, "S1", at(0), 200, venue_doc("S1", topics, shares))]).empty_rest()
    got = details.combine_journal_topics(spark, lp.root)
    assert rows(got, "topic_id", "works_count", "topic_share", "topic_name") == [
        ("T1", 5, None, "One"), ("T2", 3, Decimal("0.4000000"), "Two"), ("T3", None, Decimal("0.1000000"), "Three"),
    ]


def test_later_fetches_overwrite_topics_that_remain_listed(spark, landing):
    first = venue_doc("S1", [{"id": "T1", "count": 5}, {"id": "T2", "count": 3}], [])
    later = venue_doc("S1", [{"id": "T1", "count": None}], [{"id": "T1", "value": 0.2}])
    broken = venue_doc("S1", None, [])
    lp = landing.fetches(
        "venue_fetches", [(1, "S1", at(0), 200, first), (2, "S1", at(5), 200, later), (3, "S1", at(9), 200, broken)]
    ).empty_rest()
    got = details.merge_journal_topics(spark, lp.root)
    assert rows(got, "topic_id", "works_count", "topic_share") == [("T1", None, Decimal("0.2000000")), ("T2", 3, None)]


def test_enrichment_outcomes(spark, landing):
    w = work("W1")
    w["authorships"] = [{"author": {"id": f"https://ids.example.org/{a}"}} for a in ("A1", "A2", "A3", "A4")]
    landing.pages([(1, "graphs", at(0), 200, page_body([w]))])
    good = json.dumps({"id": "https://ids.example.org/A1", "display_name": "", "summary_stats": {"h_index": 7}})
    lp = landing.fetches(
        "author_fetches",
        [(1, "A1", at(1), 200, good), (2, "https://ids.example.org/A2/", at(1), 404, None), (3, "A3", at(1), 200, "{bad")],
    ).empty_rest()
    got = details.enrich_authors(spark, lp.root)
    assert rows(got, "author_id", "outcome", "display_name", "h_index") == [
        ("A1", "enriched", "A1", 7), ("A2", "missing", None, None), ("A3", "failed", None, None), ("A4", "missing", None, None),
    ]
    queue = rows(details.author_refresh_queue(spark, lp.root), "author_id", "rank", key=lambda r: r[1])
    assert [a for a, _ in queue] == ["A2", "A3", "A4", "A1"]
