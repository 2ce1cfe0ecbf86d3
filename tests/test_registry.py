"""The registry follow-up on made-up papers and registry answers."""

import json
from decimal import Decimal

from tests.builders import at, page_body, rows, work

from papertrail.plans import registry as RG


def answer(rid, doi, kind, status, message=None, days=10):
    body = json.dumps({"status": "ok", "message": message}) if message is not None else None
    return (rid, doi, kind, status, body, at(days, rid))


def agency(rid, doi, name="crossref", status=200):
    return answer(rid, doi, "agency", status, {"DOI": doi, "agency": {"id": name}} if status == 200 else None)


def work_answer(rid, doi, title, year, status=200, url=None):
    msg = {"DOI": doi.upper(), "title": title, "published": {"date-parts": [[year, 3]]}, "URL": url}
    return answer(rid, doi, "work", status, msg if status == 200 else None)


def followup_landing(landing):
    papers = [
        work("P1", title="A study of graphs", doi="https://doi.org/10.1/p1"),
        work("P2", title="Another title", doi="10.1/p2", year=2020),
        work("P3", doi="10.1/p3"),
        work("P4", doi="10.1/p4"),
        work("P5", doi="10.1/p5"),
        work("P6", doi="doi:10.1/p6"),
        work("P7", doi="10.1/shared"),
        work("P8", doi="10.1/shared"),
        work("P9", doi=""),
    ]
    landing.pages([(1, "graphs", at(0), 200, page_body(papers[:7])), (2, "graphs", at(1), 200, page_body(papers[7:]))])
    return landing.registry(
        [
            agency(1, "10.1/p1", " CrossRef "), work_answer(2, "10.1/p1", ["A Study of Graphs."], 2020, url="https://x/p1"),
            agency(3, "10.1/p2"), work_answer(4, "10.1/p2", "A different title", 2021),
            agency(5, "10.1/p3", "DataCite"),
            agency(6, "10.1/p4"), work_answer(7, "10.1/p4", None, None, status=404),
            agency(8, "10.1/p5", status=500),
            agency(9, "10.1/p6"), work_answer(10, "10.1/p6", ["T"], 2020),
            work_answer(11, " 10.1/SHARED", ["A study of graphs"], 2020),
        ]
    ).empty_rest()


def test_each_candidate_gets_one_verdict(spark, landing):
    lp = followup_landing(landing)
    got = RG.registry_followup(spark, lp.root)
    assert rows(got, "source_record_id", "match_status", "confidence", "issues") == [
        ("P1", "matched", Decimal("1.0000"), []),
        ("P2", "conflict", Decimal("0.6000"), ["title", "year"]),
        ("P3", "not_crossref", Decimal("0.0000"), []),
        ("P4", "not_found", Decimal("0.0000"), []),
        ("P5", "error", Decimal("0.0000"), []),
        ("P8", "matched", Decimal("1.0000"), []),
    ]
    assert RG.registry_disagreements(spark, lp.root).count() == 3


def test_final_verdicts_are_not_selected_again(spark, landing):
    lp = followup_landing(landing)
    cands = RG.followup_candidates(spark, lp.root)
    assert rows(cands, "source_record_id", "rank") == [("P2", 4), ("P5", 3), ("P6", 2), ("P7", 1)]
    newest = rows(RG.followup_candidates(spark, lp.root, limit=1, include_checked=True), "source_record_id", "rank")
    assert newest == [("P8", 1)]


def test_matching_uses_the_most_recent_paper_and_the_stored_form(spark, landing):
    lp = followup_landing(landing)
    m = {r["response_id"]: r["source_record_id"] for r in RG.match_by_doi(spark, lp.root).collect()}
    assert m == {2: "P1", 4: "P2", 10: None, 11: "P8"}
    rec = rows(RG.reconcile_papers(spark, lp.root), "response_id", "match_status", key=lambda t: t[0])
    assert rec == [(2, "matched"), (4, "conflict"), (11, "matched")]


def test_skipping_the_agency_check(spark, landing):
    lp = followup_landing(landing)
    out = {r["source_record_id"]: r["outcome"] for r in RG.classify_registry_outcomes(spark, lp.root, True).collect()}
    assert out["P5"] == "error" and out["P2"] == "fetched" and out["P6"] == "fetched"
