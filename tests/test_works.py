"""Scans and projections of works on small made-up landed pages."""

import json

from tests.builders import at, page_body, rows, work

from papertrail.plans import works as WK


def landed_pages(landing):
    w1_old = work("W1", title="Old title")
    w1_new = work("W1", title="New title", cited_by_count=None)
    w2 = work("W2/", title="Machine Learning for graphs")
    w2.pop("cited_by_count")
    w2["authorships"] = [
        {"author": {"id": None}, "author_position": "first"},
        {"author": {"id": "https://ids.example.org/A2"}, "author_position": "last", "raw_author_name": "Bo"},
    ]
    nulls = work("W3", referenced_works=None, authorships=None, keywords=None, topics=None, abstract_inverted_index=None)
    no_id = work("W4")
    no_id["id"] = None
    return landing.pages(
        [
            (1, "graphs", at(0), 200, page_body([w1_old, w2], "W2")),
            (1, "graphs", at(0), 200, page_body([w1_old, w2], "W2")),  # the same page delivered twice
            (2, "graphs", at(7), 200, page_body([w1_new, nulls, no_id])),
            (3, "graphs", at(7), 500, None),
            (4, "graphs", at(8), 200, '{"meta": {"next_cursor": null}, "results": [{"id": "W5"'),  # cut off on purpose
        ]
    ).empty_rest()


def test_scan_reads_each_page_once_and_sets_bad_pages_aside(spark, landing):
    lp = landed_pages(landing)
    scan = WK.scan_work_pages(spark, lp.root)
    assert rows(scan, "page_id", "position", "source_record_id", "next_cursor") == [
        (1, 0, "W1", "W2"), (1, 1, "W2", "W2"), (2, 0, "W1", None), (2, 1, "W3", None), (2, 2, None, None),
    ]
    payload = scan.filter("page_id = 1 and position = 1").first()["payload"]
    assert json.loads(payload)["title"] == "Machine Learning for graphs"
    bad = WK.quarantined_pages(spark, lp.root)
    assert rows(bad, "page_id", "reason") == [(3, "http_status"), (4, "invalid_json")]


def test_papers_take_the_last_sighting_and_tell_absent_from_null(spark, landing):
    lp = landed_pages(landing)
    p = {r["source_record_id"]: r for r in WK.project_papers(spark, lp.root).collect()}
    assert set(p) == {"W1", "W2", "W3"}
    assert p["W1"]["title"] == "New title" and p["W1"]["cited_by_count"] is None
    assert p["W2"]["cited_by_count"] == 0
    assert p["W1"]["referenced_works"] == ["W9", "W8"] and p["W3"]["referenced_works"] == []
    assert p["W1"]["page"] == "10-12" and p["W1"]["doi"] == "10.1/w1"
    assert p["W1"]["abstract"] == "study graphs"


def test_authorships_keep_gaps_in_order(spark, landing):
    lp = landed_pages(landing)
    a = WK.explode_authorships(spark, lp.root)
    assert rows(a, "source_record_id", "author_order", "author_id") == [("W1", 1, "A1"), ("W2", 2, "A2")]


def test_abstract_rows_for_documents_with_an_index_key(spark, landing):
    lp = landed_pages(landing)
    ab = WK.reconstruct_abstracts(spark, lp.root)
    assert rows(ab, "source_record_id", "abstract", "n_words") == [("W1", "study graphs", 2), ("W2", "study graphs", 2), ("W3", None, 0)]


def test_search_tags_title_and_abstract_ignoring_case(spark, landing):
    lp = landed_pages(landing)
    hits = WK.search_works(spark, lp.root, ["Machine learning", " GRAPHS ", "", "graphs", "nothing here"])
    assert rows(hits, "source_record_id", "keyword") == [
        ("W1", "graphs"), ("W2", "graphs"), ("W2", "machine learning"), ("W3", "graphs")
    ]


def test_phrase_tagging_beyond_the_broadcast_bound_gives_the_same_pairs(spark, landing):
    from papertrail.operators.scopes import tag_by_phrases
    from papertrail.plans.common import current_works

    lp = landed_pages(landing)
    text = WK.search_text(current_works(spark, lp.root))
    phrases = spark.createDataFrame([("graphs",), ("ml",), ("machine learning",), ("zzz",)], "p string")
    small = rows(tag_by_phrases(text, phrases, "p"), "source_record_id", "p")
    large = rows(tag_by_phrases(text, phrases, "p", max_broadcast=0), "source_record_id", "p")
    assert small == large and ("W2", "machine learning") in small


def test_date_windows_beyond_the_broadcast_bound_give_the_same_pairs(spark):
    import datetime as dt

    from papertrail.operators.scopes import join_date_windows

    d = dt.date
    works = spark.createDataFrame(
        [("a", d(2024, 1, 1)), ("b", d(2024, 2, 1)), ("c", None)], "source_record_id string, updated_date date"
    )
    windows = spark.createDataFrame(
        [("open", None, None), ("from", d(2024, 1, 15), None), ("to", None, d(2024, 1, 1)), ("both", d(2024, 1, 2), d(2024, 3, 1))],
        "scope_value string, date_from date, date_to date",
    )
    small = rows(join_date_windows(works, "updated_date", windows), "scope_value", "source_record_id")
    large = rows(join_date_windows(works, "updated_date", windows, max_broadcast=0), "scope_value", "source_record_id")
    assert small == large == [
        ("both", "b"), ("from", "b"), ("open", "a"), ("open", "b"), ("open", "c"), ("to", "a")
    ]


def test_a_page_is_parsed_once(spark, landing):
    """However often the parsed page or a result's ID is used, the plan computes each once."""
    from papertrail.plans.common import sightings

    plan = sightings(spark, landed_pages(landing).root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(meta") == 1
    assert plan.count("get_json_object(") == 1
